"""Jobs that keep sales tables complete over many runs and both delivery channels."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.audits import redelivered_files
from ledgerlake.operators.payloads import classify_payloads, explode_sales, select_responses
from ledgerlake.operators.transforms import clean_sales, sales_facts
from ledgerlake.plans.payloads import CLEANED_ELEMENTS_SQL, PARSED_PAYLOADS_SQL, TYPED_ELEMENTS_SQL
from ledgerlake.plans.reports import REDELIVERED_FILES_SQL
from ledgerlake.plans.sql_fragments import SALES
from ledgerlake.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from ledgerlake.sinks.batch_table import KEY, KEY_SCHEMA
from ledgerlake.sinks.loads import add_load, read_latest, read_rows, read_settled
from ledgerlake.sources.http import fetch_payloads
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

UNIFIED_COLUMNS = ["source", *KEY, *CLEAN_COLUMNS]


def unified_sales_build(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One clean sales table from HTTP responses and inbox files, each feed's day counted once.

    A day comes from its latest usable response with sales, else from its inbox files without
    redelivered copies.  The table is written to ``<out>/sales``, and the days that both
    channels delivered to ``<out>/delivered_twice``.
    """
    out = out or new_run_dir(spark, "unified")
    payloads = read_table(spark, tables, "feed_payloads").where(F.col("http_status") == 200)
    usable = classify_payloads(payloads).where(F.col("reason").isNull() & (F.size("elements") > 0))
    latest = F.max(F.struct("fetched_at", "payload_id")).getField("payload_id").alias("payload_id")
    answered = usable.groupBy("feed_id", F.col("requested_for").alias("batch_date")).agg(latest).checkpoint()
    bodies = classify_payloads(select_responses(payloads, answered)).withColumnRenamed("requested_for", "batch_date")
    fetched = clean_sales(explode_sales(bodies, keep=tuple(KEY)), keep=tuple(KEY))

    listing = read_table(spark, tables, "inbox_files")
    files = listing.join(answered, KEY, "left_anti")
    records = read_table(spark, tables, "sale_records")
    candidates = records.join(files.select("file_name"), "file_name", "left_semi")
    originals = files.join(redelivered_files(candidates, files).select("file_name"), "file_name", "left_anti")
    delivered = clean_sales(records.join(originals.select("file_name", *KEY), "file_name"), keep=tuple(KEY))

    answered.select(*KEY).join(listing, KEY, "left_semi").write.parquet(f"{out}/delivered_twice")
    both = fetched.withColumn("source", F.lit("response")).unionByName(delivered.withColumn("source", F.lit("inbox")))
    both.select(*UNIFIED_COLUMNS).write.parquet(f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("sale_day", T.DateType()),
        T.StructField("n_sales", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

FILE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def refresh_revenue_summary(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Add the files that the daily seller summary at ``root`` has not counted yet.

    Only their records are summed up, whichever days they belong to.  The sums are one load
    beside the earlier ones, so a run that stops early counts nothing, and the next takes up the
    same files.
    """
    counted = read_settled(spark, root, FILE_SCHEMA)
    new = records.select("file_name").distinct().join(counted, "file_name", "left_anti").checkpoint()
    if new.isEmpty():
        return
    sales = sales_facts(records.join(new, "file_name", "left_semi")).where(F.col("sale_day").isNotNull())
    sums = sales.groupBy("seller_id", "sale_day").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    add_load(sums, new, root)


def read_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary per seller and day; ``refreshed`` marks those that the last refresh changed."""
    loads = read_settled(spark, root, FILE_SCHEMA).select("load_id", "load_order").distinct()
    last = loads.agg(F.max_by("load_id", "load_order")).first()[0]
    return read_rows(spark, root, SUMMARY_SCHEMA).join(loads, "load_id", "left_semi").groupBy("seller_id", "sale_day").agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.bool_or(F.col("load_id") == F.lit(last)).alias("refreshed"),
    )


def revenue_summary_refresh(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The daily revenue per seller, first from the files already ingested, then with all others."""
    root = root or new_run_dir(spark, "summary")
    records = read_table(spark, tables, "sale_records")
    ingested = read_table(spark, tables, "ingest_log").where(F.col("state") == "committed").select("file_name")
    refresh_revenue_summary(spark, records.join(ingested, "file_name", "left_semi"), root)
    refresh_revenue_summary(spark, records, root)
    return read_revenue_summary(spark, root)


ANSWER_SCHEMA = T.StructType(
    KEY_SCHEMA.fields
    + [
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("run", T.LongType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(KEY_SCHEMA.fields + [T.StructField("run", T.LongType()), T.StructField("reason", T.StringType())])


def catch_up(
    spark: SparkSession, feeds: DataFrame, batches: DataFrame, root: str, handlers: tuple = (), max_concurrency: int = 8
) -> None:
    """Request every batch (``feed_id, batch_date``) that the sales table lacks, and load the answers.

    Only active feeds are asked, and no batch again once it is loaded.  All answers are landed
    raw in ``<root>/landing`` before they are decoded.  A failed one adds no sales; it is listed
    in ``<root>/outcomes``, and the next run asks again.
    """
    urls = feeds.where(F.col("active")).select("feed_id", "url")
    missing = batches.select(*KEY).distinct().join(read_settled(spark, f"{root}/sales", KEY_SCHEMA), KEY, "left_anti")
    day = F.date_format("batch_date", "yyyy-MM-dd")
    requests = missing.join(urls, "feed_id").select(*KEY, F.concat("url", F.lit("?date="), day).alias("url"))
    run = time.time_ns()
    answers = fetch_payloads(requests, handlers=handlers, max_concurrency=max_concurrency, keep_failures=True)
    answers.withColumn("run", F.lit(run)).select(*ANSWER_SCHEMA.names).write.mode("append").parquet(f"{root}/landing")

    # Feeds send no id with an answer; this one spreads the bodies for parsing.
    landed = spark.read.schema(ANSWER_SCHEMA).parquet(f"{root}/landing").where(F.col("run") == run)
    reason = F.when(F.col("http_status").isNull(), "unreachable").otherwise(F.col("reason"))
    # The landed bodies are not kept a second time beside what was parsed from them.
    judged = classify_payloads(landed.withColumn("payload_id", F.xxhash64(*KEY)))
    judged = judged.select(*KEY, "run", reason.alias("reason"), "elements").persist()
    try:
        judged.drop("elements").write.mode("append").parquet(f"{root}/outcomes")
        written = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{root}/outcomes").where(F.col("run") == run)
        usable = judged.where(F.col("reason").isNull())
        sales = clean_sales(explode_sales(usable, keep=tuple(KEY)), keep=tuple(KEY))
        add_load(sales, written.where(F.col("reason").isNull()).select(*KEY), f"{root}/sales")
    finally:
        judged.unpersist()


def read_caught_up(spark: SparkSession, root: str) -> DataFrame:
    """The sales that ``catch_up`` has loaded."""
    schema = T.StructType(KEY_SCHEMA.fields + CLEAN_SCHEMA.fields)
    return read_latest(spark, f"{root}/sales", schema, KEY_SCHEMA).select(*schema.names)


def still_missing(spark: SparkSession, root: str) -> DataFrame:
    """The batches that were requested but never loaded, with the reason of their last failure."""
    outcomes = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{root}/outcomes")
    last = outcomes.groupBy(*KEY).agg(F.max_by("reason", "run").alias("reason"))
    return last.where(F.col("reason").isNotNull())


UNIFIED_SALES_BUILD_SQL = (
    PARSED_PAYLOADS_SQL.replace("WITH j", "WITH copies AS (" + REDELIVERED_FILES_SQL + "), j", 1)
    + TYPED_ELEMENTS_SQL
    + f"""
, best AS (SELECT feed_id, requested_for AS batch_date, payload_id FROM q
           WHERE http_status = 200 AND els IS NOT NULL AND well_typed AND len(els) > 0
           QUALIFY row_number() OVER (PARTITION BY feed_id, requested_for ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT 'response' AS source, feed_id, requested_for AS batch_date, category, price, product_id, quantity, seller_id, status, revenue, datetime
FROM ({CLEANED_ELEMENTS_SQL}) WHERE payload_id IN (SELECT payload_id FROM best)
UNION ALL
SELECT 'inbox', f.feed_id, f.batch_date, category, price, product_id, quantity, seller_id, status, revenue, datetime
FROM ({SALES}) s JOIN inbox_files f USING (file_name)
WHERE file_name NOT IN (SELECT file_name FROM copies)
  AND NOT EXISTS (SELECT 1 FROM best b WHERE b.feed_id = f.feed_id AND b.batch_date = f.batch_date)
"""
)

REVENUE_SUMMARY_REFRESH_SQL = f"""
SELECT seller_id, sale_day, count(*) AS n_sales, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
       bool_or(file_name NOT IN (SELECT file_name FROM ingest_log WHERE state = 'committed')) AS refreshed
FROM ({SALES}) WHERE sale_day IS NOT NULL GROUP BY seller_id, sale_day
"""
