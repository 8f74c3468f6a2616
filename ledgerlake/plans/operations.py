"""Operational reports that follow the daily job across the whole history.

* ``daily_feed_status``: for every active feed and day of the history, what the daily job
  made of that day: the batch it loaded, or why it loaded nothing.
* ``quarantine_summary``: how many inbox records broke each contract rule, per feed and
  batch day, to rank feeds by data quality.
* ``seller_dimension_build``: one row per seller with the first and last sale day, active
  days, sales and revenue, beside the product dimension.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.contract import violations
from ledgerlake.operators.payloads import classify_payloads, latest_per_batch, select_responses
from ledgerlake.operators.transforms import sales_facts
from ledgerlake.plans.reports import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from ledgerlake.plans.sql_fragments import SALES
from ledgerlake.sources.tables import read_table


def daily_feed_status(
    spark: SparkSession, tables: str, first_day: dt.date = HISTORY_FIRST_DAY, last_day: dt.date = HISTORY_LAST_DAY
) -> DataFrame:
    """Per active feed and day from ``first_day`` to ``last_day``: the latest response's id and
    the outcome of the daily job.

    ``status`` is ``loaded`` when the latest response for the day decodes, else its failure
    reason (``http_<code>``, ``empty``, ``malformed``, ``type_mismatch``), or ``no_response``
    when the feed has no response for the day.  Only response metadata is aggregated to pick
    the latest response; only the chosen bodies of active feeds are parsed.
    """
    feeds = read_table(spark, tables, "feeds").where(F.col("active"))
    start = F.greatest(F.lit(first_day), F.col("added_on"))
    days = feeds.where(start <= F.lit(last_day)).select(
        "feed_id", F.explode(F.sequence(start, F.lit(last_day), F.expr("interval 1 day"))).alias("day")
    )
    payloads = read_table(spark, tables, "feed_payloads")
    wanted = payloads.where(F.col("requested_for").between(first_day, last_day)).join(feeds, "feed_id", "left_semi")
    chosen = latest_per_batch(wanted.select("payload_id", "feed_id", "requested_for", "fetched_at"))
    picked = classify_payloads(select_responses(payloads, chosen))
    outcome = picked.select(
        "feed_id",
        F.col("requested_for").alias("day"),
        "payload_id",
        F.coalesce("reason", F.lit("loaded")).alias("status"),
        F.when(F.col("reason").isNull(), F.size("elements")).cast("bigint").alias("n_elements"),
    )
    joined = days.join(outcome, ["feed_id", "day"], "left")
    return joined.select("feed_id", "day", "payload_id", F.coalesce("status", F.lit("no_response")).alias("status"), "n_elements")


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed, batch day and contract rule: the number of inbox records breaking it."""
    records = read_table(spark, tables, "sale_records")
    broken = records.select("file_name", F.explode(violations()).alias("rule"))
    per_file = broken.groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("n"))
    files = read_table(spark, tables, "inbox_files").select("file_name", "feed_id", "batch_date")
    return (
        per_file.join(files, "file_name")
        .groupBy("feed_id", "batch_date", "rule")
        .agg(F.sum("n").cast("bigint").alias("n_records"))
    )


def seller_dimension_build(spark: SparkSession, tables: str) -> DataFrame:
    """Per seller with dated sales: first and last sale day, active days, sales and revenue."""
    facts = sales_facts(read_table(spark, tables, "sale_records"))
    dated = facts.where(F.col("seller_id").isNotNull() & F.col("sale_day").isNotNull())
    per_day = dated.groupBy("seller_id", "sale_day").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    return per_day.groupBy("seller_id").agg(
        F.min("sale_day").alias("first_day"),
        F.max("sale_day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("bigint").alias("n_sales"),
        F.sum("revenue").alias("revenue"),
    )


def _status_sql() -> str:
    from ledgerlake.plans.payloads import PARSED_PAYLOADS_SQL

    return (
        PARSED_PAYLOADS_SQL
        + """
, latest AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY feed_id, requested_for ORDER BY fetched_at DESC, payload_id DESC) = 1),
outcome AS (SELECT feed_id, requested_for AS day, payload_id,
                   CASE WHEN http_status <> 200 THEN 'http_' || http_status
                        WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty'
                        WHEN els IS NULL THEN 'malformed'
                        WHEN NOT well_typed THEN 'type_mismatch' ELSE 'loaded' END AS status,
                   CASE WHEN http_status = 200 AND els IS NOT NULL AND well_typed THEN len(els) END AS n_elements
            FROM latest),
days AS (SELECT f.feed_id, CAST(d.day AS DATE) AS day
         FROM feeds f, generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY) d(day)
         WHERE f.active AND f.added_on <= CAST(d.day AS DATE))
SELECT days.feed_id, days.day, o.payload_id, coalesce(o.status, 'no_response') AS status, o.n_elements::BIGINT AS n_elements
FROM days LEFT JOIN outcome o ON o.feed_id = days.feed_id AND o.day = days.day
"""
    )


DAILY_FEED_STATUS_SQL = _status_sql()


def _quarantine_sql() -> str:
    from ledgerlake.plans.sales import CONTRACT_CHECK_SQL

    return f"""
WITH c AS ({CONTRACT_CHECK_SQL}), r AS (SELECT file_name, unnest(violations) AS rule FROM c)
SELECT f.feed_id, f.batch_date, r.rule, count(*)::BIGINT AS n_records
FROM r JOIN inbox_files f USING (file_name) GROUP BY f.feed_id, f.batch_date, r.rule
"""


QUARANTINE_SUMMARY_SQL = _quarantine_sql()

SELLER_DIMENSION_BUILD_SQL = f"""
SELECT seller_id, min(sale_day) AS first_day, max(sale_day) AS last_day, count(DISTINCT sale_day)::BIGINT AS active_days,
       count(*)::BIGINT AS n_sales, sum(revenue) AS revenue
FROM ({SALES}) WHERE seller_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY seller_id
"""


def late_sales_by_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and month of the batch day: sales, sales dated before their file's batch day, share.

    A sale is late when its date is a real day earlier than the batch day of the inbox file
    it came in; records are first counted per (file, date text), so only those counts meet
    the file listing.
    """
    from ledgerlake.functions.validity import valid_day

    records = read_table(spark, tables, "sale_records")
    per_date = records.groupBy("file_name", "date").agg(F.count(F.lit(1)).alias("n"))
    files = read_table(spark, tables, "inbox_files").select("file_name", "feed_id", "batch_date")
    joined = per_date.join(files, "file_name")
    day = valid_day("date")
    late = day.isNotNull() & (day < F.col("batch_date"))
    out = joined.groupBy("feed_id", F.trunc("batch_date", "month").alias("month")).agg(
        F.sum("n").cast("bigint").alias("n_sales"),
        F.sum(F.when(late, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("n_late"),
    )
    return out.withColumn("late_share", F.col("n_late") / F.col("n_sales"))


def _late_sql() -> str:
    from ledgerlake.plans.sql_fragments import valid_day

    return f"""
SELECT f.feed_id, CAST(date_trunc('month', f.batch_date) AS DATE) AS month, count(*)::BIGINT AS n_sales,
       count(*) FILTER (WHERE {valid_day('r.date')} < f.batch_date)::BIGINT AS n_late,
       count(*) FILTER (WHERE {valid_day('r.date')} < f.batch_date) / count(*) AS late_share
FROM sale_records r JOIN inbox_files f USING (file_name) GROUP BY 1, 2
"""


LATE_SALES_BY_FEED_SQL = _late_sql()
