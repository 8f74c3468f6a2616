"""Jobs that correct what earlier loads and broken deliveries left behind.

Each writes its result and its reports under a run folder of its own and leaves the tables it
reads unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import corrections as ops
from ledgerlake.operators.legacy import retype_legacy
from ledgerlake.operators.payloads import BATCH_KEY, classify_payloads, spread_for_parsing
from ledgerlake.operators.transforms import exclude_status
from ledgerlake.plans.payloads import PARSED_PAYLOADS_SQL, TYPED_ELEMENTS_SQL
from ledgerlake.plans.sql_fragments import KEPT, valid_day
from ledgerlake.plans.tables import LEGACY_TARGET_RETYPE_SQL
from ledgerlake.schemas import INBOX_SCHEMA, SALE_FIELDS, TEXT_TARGET_SCHEMA
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir


def legacy_target_repair(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """A typed copy of the all-text target without cancelled sales and second appends.

    The repaired table is written to ``<out>/sales`` and the days that were appended twice to
    ``<out>/repeated_days``.
    """
    out = out or new_run_dir(spark, "repaired")
    counted = ops.count_rows_by_day(read_table(spark, tables, "loaded_rows").select(*TEXT_TARGET_SCHEMA.names))
    ops.days_appended_twice(counted).write.parquet(f"{out}/repeated_days")
    days = spark.read.parquet(f"{out}/repeated_days")
    once = exclude_status(ops.undo_second_append(counted, days))
    retype_legacy(once).write.parquet(f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


def sales_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """All inbox records, with missing prices and categories taken from the product's other sales."""
    return ops.fill_gaps(read_table(spark, tables, "sale_records").select(*INBOX_SCHEMA.names))


def refetch_change_feed(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per refetch of a batch, the sales it adds and removes against the usable response before it.

    Only batches with several HTTP 200 responses are parsed, each body once.
    """
    out = out or new_run_dir(spark, "changes")
    answered = read_table(spark, tables, "feed_payloads").where(F.col("http_status") == 200)
    again = answered.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    usable = classify_payloads(answered.join(again, BATCH_KEY, "left_semi")).where(F.col("reason").isNull())
    ops.count_sales(usable).write.parquet(f"{out}/counts")
    return ops.changes_between_fetches(spark.read.parquet(f"{out}/counts"))


SALVAGED_COLUMNS = ["feed_id", "batch_date", "payload_id", "position", *SALE_FIELDS]


def payload_salvage(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The intact sales of broken responses, for batches that no response delivered whole.

    Each batch uses its latest response that yields a sale.  ``<out>/quarantine`` receives the
    complete elements that are not well-typed sales, ``<out>/unrecovered`` the batches that
    stay empty.
    """
    out = out or new_run_dir(spark, "salvage")
    payloads = read_table(spark, tables, "feed_payloads")
    judged = classify_payloads(payloads).groupBy(*BATCH_KEY).agg(F.bool_or(F.col("reason").isNull()).alias("whole"))
    lost = judged.where(~F.col("whole")).select(*BATCH_KEY).checkpoint()
    broken = payloads.where(F.col("http_status") == 200).join(lost, BATCH_KEY, "left_semi")
    ops.salvage_elements(spread_for_parsing(broken)).write.parquet(f"{out}/elements")
    elements = spark.read.parquet(f"{out}/elements").withColumnRenamed("requested_for", "batch_date")

    intact = elements.where("intact")
    latest = F.max(F.struct("fetched_at", "payload_id")).getField("payload_id")
    used = intact.groupBy("feed_id", "batch_date").agg(latest.alias("payload_id"))
    elements.where("NOT intact").select("feed_id", "batch_date", "payload_id", "position", "element").write.parquet(f"{out}/quarantine")
    lost.withColumnRenamed("requested_for", "batch_date").join(used, ["feed_id", "batch_date"], "left_anti").write.parquet(f"{out}/unrecovered")
    return intact.join(used.select("payload_id"), "payload_id", "left_semi").select(*SALVAGED_COLUMNS)


_COUNTED_LEGACY = f"""
SELECT *, count(*) AS n, {valid_day('datetime[1:10]')} AS day FROM loaded_rows GROUP BY ALL
"""

LEGACY_TARGET_REPAIR_SQL = f"""
WITH counted AS ({_COUNTED_LEGACY}),
twice AS (SELECT day FROM counted WHERE day IS NOT NULL GROUP BY day HAVING 2 * count(*) FILTER (WHERE n % 2 = 0) > count(*)),
kept AS (SELECT * EXCLUDE (n, day), unnest(range(CASE WHEN day IN (FROM twice) THEN (n + 1) // 2 ELSE n END)) FROM counted WHERE {KEPT})
{LEGACY_TARGET_RETYPE_SQL.replace('FROM loaded_rows', 'FROM kept')}
"""

SALES_GAP_FILL_SQL = f"""
WITH v AS (SELECT *, {valid_day('date')} AS d, coalesce(price BETWEEN 0.01 AND 10000, false) AS price_ok,
                  coalesce(category IN ('Garden','Kitchen','Books','Sports','Beauty','Office','Pets','Décor'), false) AS category_ok
           FROM sale_records),
p AS (SELECT product_id, d, price, count(*) AS n FROM v WHERE price_ok AND d IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, d, price
      QUALIFY row_number() OVER (PARTITION BY product_id, d ORDER BY n DESC, price DESC) = 1),
c AS (SELECT product_id, d, category, count(*) AS n FROM v WHERE category_ok AND d IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, d, category
      QUALIFY row_number() OVER (PARTITION BY product_id, d ORDER BY n DESC, category DESC) = 1),
f AS (SELECT v.*, coalesce(p1.price, p2.price) AS new_price, coalesce(c1.category, c2.category) AS new_category
      FROM v ASOF LEFT JOIN p p1 ON v.product_id = p1.product_id AND v.d >= p1.d
             ASOF LEFT JOIN p p2 ON v.product_id = p2.product_id AND v.d <= p2.d
             ASOF LEFT JOIN c c1 ON v.product_id = c1.product_id AND v.d >= c1.d
             ASOF LEFT JOIN c c2 ON v.product_id = c2.product_id AND v.d <= c2.d)
SELECT file_name, seller_id, product_id, CASE WHEN category_ok THEN category ELSE coalesce(new_category, category) END AS category,
       quantity, CASE WHEN price_ok THEN price ELSE coalesce(new_price, price) END AS price, status, date, time,
       NOT price_ok AND new_price IS NOT NULL AS price_filled, NOT category_ok AND new_category IS NOT NULL AS category_filled
FROM f
"""

_SALE = ", ".join(SALE_FIELDS)

REFETCH_CHANGE_FEED_SQL = (
    PARSED_PAYLOADS_SQL
    + TYPED_ELEMENTS_SQL
    + f"""
, g AS (SELECT payload_id, feed_id, requested_for,
               lag(payload_id) OVER (PARTITION BY feed_id, requested_for ORDER BY fetched_at, payload_id) AS previous
        FROM q WHERE http_status = 200 AND els IS NOT NULL AND well_typed),
c AS (SELECT payload_id, {_SALE}, count(*) AS n FROM t GROUP BY ALL),
d AS (SELECT g.payload_id, {_SALE}, n FROM g JOIN c ON c.payload_id = g.payload_id WHERE previous IS NOT NULL
      UNION ALL SELECT g.payload_id, {_SALE}, -n FROM g JOIN c ON c.payload_id = g.previous),
x AS (SELECT payload_id, {_SALE}, sum(n) AS n FROM d GROUP BY ALL HAVING sum(n) <> 0)
SELECT feed_id, requested_for AS batch_date, payload_id, previous AS previous_payload_id,
       CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, {_SALE}, abs(n)::BIGINT AS n_sales
FROM x JOIN g USING (payload_id)
"""
)
