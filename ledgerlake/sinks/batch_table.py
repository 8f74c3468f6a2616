"""A sales table keyed by batch, where each successful response replaces its batch.

Each application of responses is one load (``ledgerlake.sinks.loads``), with rows partitioned by
``feed_id`` and ``batch_date``.  Replacing batches takes effect at once and touches no other
batch, also when a new response holds no kept sales.  The table remembers the response behind
every batch and skips older ones, so applying all responses again, in any grouping, leaves it
unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.payloads import classify_payloads, explode_sales, select_responses
from ledgerlake.operators.transforms import clean_sales
from ledgerlake.schemas import CLEAN_SCHEMA
from ledgerlake.sinks.loads import add_load, read_latest, read_settled

KEY = ["feed_id", "batch_date"]

KEY_SCHEMA = T.StructType([T.StructField("feed_id", T.LongType()), T.StructField("batch_date", T.DateType())])

APPLIED_SCHEMA = T.StructType(
    KEY_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("payload_id", T.LongType())]
)

TABLE_SCHEMA = T.StructType([T.StructField("payload_id", T.LongType())] + CLEAN_SCHEMA.fields + KEY_SCHEMA.fields)


def newer_responses(payloads: DataFrame, applied: DataFrame) -> DataFrame:
    """The version (``APPLIED_SCHEMA``) of every batch's latest successful response, if it is newer
    than all that are ``applied``."""
    version = F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "payload_id")
    applied = applied.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "payload_id")).alias("applied"))
    fetched = payloads.select("payload_id", "feed_id", F.col("requested_for").alias("batch_date"), version.alias("version"))
    newer = fetched.join(applied, KEY, "left").where(F.col("applied").isNull() | (F.col("version") > F.col("applied")))
    # Only these are parsed.
    usable = classify_payloads(select_responses(payloads, newer)).where(F.col("reason").isNull())
    newest = usable.groupBy("feed_id", F.col("requested_for").alias("batch_date")).agg(F.max(version).alias("newest"))
    # One row per batch, fixed here: the choice reads the table that the load changes.
    return newest.select(*KEY, "newest.fetched_at", "newest.payload_id").checkpoint()


def sales_of(payloads: DataFrame, chosen: DataFrame) -> DataFrame:
    """The cleaned sales of the ``chosen`` responses, with their batch and ``payload_id``."""
    bodies = classify_payloads(select_responses(payloads, chosen)).withColumnRenamed("requested_for", "batch_date")
    return clean_sales(explode_sales(bodies, keep=(*KEY, "payload_id")), keep=(*KEY, "payload_id"))


def apply_responses(spark: SparkSession, payloads: DataFrame, root: str) -> None:
    """Apply fetched responses to the table at ``root``.

    Per batch, the latest successful response (by ``fetched_at``, then ``payload_id``) that
    is newer than the one already applied replaces the batch; failed responses change
    nothing.  Successful means HTTP 200 and a body that is a JSON array of objects with
    well-typed values; ``[]`` is successful and empties its batch.
    """
    winners = newer_responses(payloads, read_settled(spark, root, APPLIED_SCHEMA))
    # Rebalance clusters rows by batch; adaptive execution splits a batch holding many rows.
    add_load(sales_of(payloads, winners).select(*TABLE_SCHEMA.names).hint("rebalance", *KEY), winners, root, KEY)


def read_batch_table(spark: SparkSession, root: str) -> DataFrame:
    """The table's sales: ``feed_id, batch_date, payload_id`` and the cleaned sale columns."""
    return read_latest(spark, root, TABLE_SCHEMA, KEY_SCHEMA).select(*KEY, "payload_id", *CLEAN_SCHEMA.names)
