"""Seller activity sessions.

A sale joins its seller's current session when it comes less than the gap after the
session's previous sale, otherwise it opens a new session; a session ends one gap after its
last sale.  Sessions are built in two levels so that a seller holding a large share of the
sales is spread over many tasks:

1. sales are sessionized within (seller, hour) buckets, with windows over those small
   groups only;
2. sessions are stitched across bucket boundaries from one summary row per (seller,
   bucket): only a bucket's first local session can continue the previous non-empty
   bucket's last session, so the chain of roots is resolved by a window over bucket
   summaries, whose number is bounded by the calendar, not by the sales.

The result is exact for any bucket size, because the gap rule only looks at the previous
sale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros_between(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later)


def _root(local_id: Column) -> Column:
    """The key of a session: the bucket and local number of the local session that opened it."""
    return F.struct(F.col("bucket").alias("b"), local_id.cast("bigint").alias("k"))


def seller_sessions(sales: DataFrame, gap_seconds: int = 1800, bucket: str = "hour") -> DataFrame:
    """One row per seller session: start, end (last sale plus the gap), sales and revenue."""
    gap = gap_seconds * 1_000_000
    # One hash partitioning on (seller, bucket) serves the event aggregation, the window
    # within buckets, the local sessions and the bucket summaries.
    events = (
        sales.where(F.col("datetime").isNotNull() & F.col("seller_id").isNotNull())
        .select("seller_id", "datetime", "revenue", F.date_trunc(bucket, "datetime").cast("timestamp_ntz").alias("bucket"))
        .repartition("seller_id", "bucket")
        .groupBy("seller_id", "bucket", "datetime")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    )
    in_bucket = Window.partitionBy("seller_id", "bucket").orderBy("datetime")
    previous = F.lag("datetime").over(in_bucket)
    opens = (previous.isNull() | (_micros_between(previous, F.col("datetime")) >= gap)).cast("bigint")
    local = (
        events.withColumn("opens", opens)
        .withColumn("local_id", F.sum("opens").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("seller_id", "bucket", "local_id")
        .agg(
            F.min("datetime").alias("start"),
            F.max("datetime").alias("last"),
            F.sum("n").alias("n"),
            F.sum("revenue").alias("revenue"),
        )
    )

    buckets = local.groupBy("seller_id", "bucket").agg(
        F.min("start").alias("first_start"), F.max("last").alias("last_sale"), F.max("local_id").alias("n_local")
    )
    by_bucket = Window.partitionBy("seller_id").orderBy("bucket")
    prev_last = F.lag("last_sale").over(by_bucket)
    continues = prev_last.isNotNull() & (_micros_between(prev_last, F.col("first_start")) < gap)
    resolved = (
        buckets.withColumn("continues", continues)
        .withColumn("breaks", (F.col("n_local") > 1) | ~F.col("continues"))
        .withColumn(
            "root_of_last",
            F.last(F.when(F.col("breaks"), _root(F.col("n_local"))), ignorenulls=True).over(
                by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn(
            "root_of_first",
            F.when(F.col("continues"), F.lag("root_of_last").over(by_bucket)).otherwise(_root(F.lit(1))),
        )
        .select("seller_id", "bucket", "root_of_first")
    )

    joined = local.join(resolved, ["seller_id", "bucket"])
    session_root = F.when(F.col("local_id") == 1, F.col("root_of_first")).otherwise(_root(F.col("local_id")))
    sessions = joined.groupBy("seller_id", session_root.alias("root")).agg(
        F.min("start").alias("session_start"),
        F.max("last").alias("last"),
        F.sum("n").cast("bigint").alias("n_sales"),
        F.sum("revenue").alias("revenue"),
    )
    return sessions.select(
        "seller_id",
        "session_start",
        (F.col("last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        "n_sales",
        "revenue",
    )
