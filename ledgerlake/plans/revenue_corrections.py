"""Daily revenue per seller that follows refetched batches by signed changes.

A refetch can withdraw sales that are already counted.  The summary is therefore kept as changes:
a batch adds its sums per seller and day, and when a newer response replaces it, what it had
added is taken off again.  Only the refetched batches are read for that.  Money is summed in
decimals, so that taking off what was added leaves nothing behind.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.payloads import classify_payloads
from ledgerlake.plans.payloads import CLEANED_ELEMENTS_SQL, PARSED_PAYLOADS_SQL, TYPED_ELEMENTS_SQL
from ledgerlake.sinks.batch_table import APPLIED_SCHEMA, KEY, KEY_SCHEMA, newer_responses, sales_of
from ledgerlake.sinks.loads import add_load, read_rows, read_settled
from ledgerlake.sources.tables import read_table
from ledgerlake.workspace import new_run_dir

#: Holds any sum of prices with two decimals times a whole quantity, to the last digit.
MONEY = "decimal(38,10)"

#: Sums that can be taken off again; the counts tell whether a sum has any value left.
MEASURES = {"n_sales": "long", "units": "long", "n_units": "long", "revenue": MONEY, "n_revenue": "long"}

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("sale_day", T.DateType()),
        *[T.StructField(name, T.DecimalType(38, 10) if kind == MONEY else T.LongType()) for name, kind in MEASURES.items()],
        *KEY_SCHEMA.fields,
    ]
)


def _visible_changes(spark: SparkSession, root: str) -> DataFrame:
    loads = read_settled(spark, root, APPLIED_SCHEMA).select("load_id").distinct()
    return read_rows(spark, root, CHANGE_SCHEMA).join(loads, "load_id", "left_semi")


def correct_summary(spark: SparkSession, payloads: DataFrame, root: str) -> None:
    """Bring the summary at ``root`` up to the latest successful response of every batch.

    Batches whose latest response is counted already are not touched, so running it again
    changes nothing.  A run that stops early counts nothing.
    """
    count_responses(spark, payloads, newer_responses(payloads, read_settled(spark, root, APPLIED_SCHEMA)), root)


def count_responses(spark: SparkSession, payloads: DataFrame, chosen: DataFrame, root: str) -> None:
    """Let the ``chosen`` responses, successful ones and one per batch (``APPLIED_SCHEMA``), replace
    what the summary counts of their batches."""
    if chosen.isEmpty():
        return
    sales = sales_of(payloads, chosen).withColumn("sale_day", F.to_date("datetime")).where("sale_day is not null")
    amount = F.col("revenue").try_cast(MONEY)
    added = sales.groupBy("seller_id", "sale_day", *KEY).agg(
        F.count("*").alias("n_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.count("quantity").alias("n_units"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(amount).alias("n_revenue"),
    )
    counted = _visible_changes(spark, root).join(chosen.select(*KEY), KEY, "left_semi")
    withdrawn = counted.groupBy("seller_id", "sale_day", *KEY).agg(*[(-F.sum(m)).cast(kind).alias(m) for m, kind in MEASURES.items()])
    changes = added.unionByName(withdrawn).groupBy("seller_id", "sale_day", *KEY).agg(
        *[F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()]
    )
    unchanged = " and ".join(f"{m} = 0" for m in MEASURES)
    # The summary's own rows are read here, so the changes are settled before they join them.
    changes = changes.where(f"not ({unchanged})").select(*CHANGE_SCHEMA.names).checkpoint()
    # Clustered by batch, so that each adds few files however many tasks there are.
    add_load(changes.hint("rebalance", *KEY), chosen, root, KEY)


def read_corrected_summary(spark: SparkSession, root: str) -> DataFrame:
    """``n_sales``, ``units`` and ``revenue`` per seller and day that has sales left."""
    sums = _visible_changes(spark, root).groupBy("seller_id", "sale_day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.where("n_sales > 0").select(
        "seller_id",
        "sale_day",
        "n_sales",
        F.when(F.col("n_units") > 0, F.col("units")).alias("units"),
        F.when(F.col("n_revenue") > 0, F.col("revenue").cast("double")).alias("revenue"),
    )


def revenue_summary_corrections(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The summary built from every batch's first successful response, then corrected by later ones."""
    root = root or new_run_dir(spark, "corrected-summary")
    payloads = read_table(spark, tables, "feed_payloads")
    usable = classify_payloads(payloads).where(F.col("reason").isNull())
    first = F.min(F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "payload_id")).alias("first")
    chosen = usable.groupBy("feed_id", F.col("requested_for").alias("batch_date")).agg(first)
    count_responses(spark, payloads, chosen.select(*KEY, "first.*").checkpoint(), root)
    correct_summary(spark, payloads, root)
    return read_corrected_summary(spark, root)


REVENUE_SUMMARY_CORRECTIONS_SQL = (
    PARSED_PAYLOADS_SQL
    + TYPED_ELEMENTS_SQL
    + f"""
, last AS (SELECT payload_id FROM q WHERE http_status = 200 AND els IS NOT NULL AND well_typed
           QUALIFY row_number() OVER (PARTITION BY feed_id, requested_for ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT seller_id, CAST(datetime AS DATE) AS sale_day, count(*) AS n_sales, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM ({CLEANED_ELEMENTS_SQL}) WHERE payload_id IN (SELECT payload_id FROM last) AND datetime IS NOT NULL
GROUP BY seller_id, sale_day
"""
)
