"""Audits of the inbox deliveries and of the existing target table.

These answer operational questions: which files hold late sales, which batches have an odd
size, which feed days never arrived, which files are redeliveries of earlier ones, and which
days of the legacy target were appended twice.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.validity import valid_day
from ledgerlake.schemas import SALE_FIELDS


def late_record_report(records: DataFrame, files: DataFrame) -> DataFrame:
    """Inbox files holding sales dated before the file's batch day.

    Records are first counted per (file, date text); only those counts meet the listing.
    """
    per_date = records.groupBy("file_name", "date").agg(F.count(F.lit(1)).alias("n"))
    joined = per_date.join(files.select("file_name", "feed_id", "batch_date"), "file_name")
    day = valid_day("date")
    late = day.isNotNull() & (day < F.col("batch_date"))
    per_file = joined.groupBy("file_name", "feed_id", "batch_date").agg(
        F.sum(F.when(late, F.col("n")).otherwise(F.lit(0))).alias("late_rows"),
        F.min(F.when(late, day)).alias("earliest_date"),
        F.sum("n").alias("total_rows"),
    )
    return per_file.where(F.col("late_rows") > 0).select(
        "file_name", "feed_id", "batch_date", F.col("late_rows").cast("bigint").alias("late_rows"), "earliest_date",
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def batch_size_anomalies(records: DataFrame, files: DataFrame, low: int = 1000, high: int = 5000) -> DataFrame:
    """Delivered files whose row count lies outside ``[low, high]``, empty files included."""
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    out = files.select("file_name", "feed_id", "batch_date").join(counts, "file_name", "left")
    out = out.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
    return out.where((F.col("n_rows") < low) | (F.col("n_rows") > high))


def missing_batch_days(feeds: DataFrame, files: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(feed, day) pairs in ``[first, last]`` where an active feed delivered no inbox file.

    Each active feed expands to its own calendar from ``max(first, added_on)``, so no
    cross product is formed; delivered (feed, day) pairs are removed with an anti join.
    """
    start = F.greatest(F.lit(first), F.col("added_on"))
    days = feeds.where(F.col("active") & (start <= F.lit(last))).select(
        "feed_id", F.explode(F.sequence(start, F.lit(last), F.expr("interval 1 day"))).alias("day")
    )
    delivered = files.select("feed_id", F.col("batch_date").alias("day")).distinct()
    return days.join(delivered, ["feed_id", "day"], "left_anti")


def feed_delivery_lag(files: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per feed: files, late files, the largest and the (lower) median lag in hours.

    The lag of a file is its arrival minus midnight after its batch day; negative when early.
    """
    # Both ends are zone-free wall clocks, so the difference has no daylight-saving jumps.
    micros = F.expr(
        "timestampdiff(MICROSECOND, cast(date_add(batch_date, 1) as timestamp_ntz), cast(arrived_at as timestamp_ntz))"
    )
    with_lag = files.withColumn("lag_hours", (micros / F.lit(3.6e9)).cast("double"))
    return with_lag.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("lag_hours") > late_hours).alias("n_late"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_hours)").cast("double").alias("median_lag_hours"),
    )


def loaded_day_duplicates(target: DataFrame) -> DataFrame:
    """Days of the all-text target appended more than once.

    ``day`` is the first ten characters of ``datetime`` read as a date.  A day was appended
    twice when it holds repeated rows and every distinct row occurs an even number of times.
    """
    cols = target.columns
    day = valid_day(F.substring("datetime", 1, 10))
    per_row = target.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(day.alias("day")).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.bool_and(F.col("n") % 2 == 0).alias("all_even"),
    ).select(
        "day", "n_rows", "n_distinct", ((F.col("n_rows") > F.col("n_distinct")) & F.col("all_even")).alias("appended_twice")
    )


def _row_hashes(fields: list) -> tuple:
    """Two independent 64-bit hashes of a row's fields.

    Spark's hash skips nulls, so which fields are null is hashed too: a value never counts
    the same in another field's place.
    """
    cols = [F.col(f) for f in fields] + [F.col(f).isNull() for f in fields]
    h1 = F.xxhash64(F.lit("ledgerlake-a"), *cols)
    h2 = F.xxhash64(F.lit("ledgerlake-b"), *cols)
    return h1, h2


def row_counts(records: DataFrame, fields: list = SALE_FIELDS) -> DataFrame:
    """How often each distinct row occurs in each file: ``file_name``, the fields and ``n``."""
    return records.groupBy("file_name", *fields).agg(F.count(F.lit(1)).alias("n"))


def file_fingerprints(records: DataFrame, fields: list = SALE_FIELDS) -> DataFrame:
    """Per file: row count and an order-free 128-bit fingerprint of its multiset of rows.

    The fingerprint sums two 64-bit hashes of every row as decimals (no overflow), so equal
    multisets always get equal fingerprints whatever the order of their rows, and it is a
    plain partial aggregation: one row per file and task reaches the shuffle.
    """
    h1, h2 = _row_hashes(fields)
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(h1.cast("decimal(20,0)")).alias("fp1"),
        F.sum(h2.cast("decimal(20,0)")).alias("fp2"),
    )


def _exact_same_content(counts: DataFrame, pairs: DataFrame, fields: list) -> DataFrame:
    """Of candidate (file_name, original_file_name) pairs, those whose row multisets are equal.

    Each candidate's per-row counts are matched with its original's on the null-safe row
    key; a pair with any unmatched (row, count) fails.  Row totals are equal already (they
    are part of the fingerprint group), so matching every row of the candidate suffices.
    """
    left = counts.join(pairs.select("file_name", "original_file_name"), "file_name")
    right = counts.withColumnRenamed("file_name", "original_file_name").withColumnRenamed("n", "n_orig")
    cond = [left["original_file_name"] == right["original_file_name"]] + [left[f].eqNullSafe(right[f]) for f in fields]
    matched = left.join(right, cond, "left").select(
        left["file_name"], (right["n_orig"].isNotNull() & (left["n"] == right["n_orig"])).alias("ok")
    )
    return matched.groupBy("file_name").agg(F.bool_and("ok").alias("same"))


def redelivered_files(records: DataFrame, files: DataFrame, fields: list = SALE_FIELDS) -> DataFrame:
    """Files that repeat an earlier file's content (same feed, batch day and row multiset).

    The original of a group of copies is the earliest arrival (ties: smaller name).  Files
    are grouped by fingerprint, so no pairs are formed within a group; each candidate is
    then verified row for row against its original only, counting rows per (file, row) for
    the files of candidate pairs alone.
    """
    fps = file_fingerprints(records, fields)
    listed = files.select("file_name", "feed_id", "batch_date", "arrived_at").join(fps, "file_name", "left")
    listed = listed.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    group = ["feed_id", "batch_date", "n_rows", "fp1", "fp2"]
    first = F.min(F.struct("arrived_at", "file_name")).over(Window.partitionBy(*group))
    ranked = listed.withColumn("orig", first)
    copies = ranked.where(F.col("orig.file_name") != F.col("file_name")).select(
        "file_name", F.col("orig.file_name").alias("original_file_name"), "n_rows"
    )
    # Row-level counts only for the files involved in a candidate pair.
    involved = copies.select("file_name").union(copies.select(F.col("original_file_name").alias("file_name"))).distinct()
    counts = row_counts(records.join(involved, "file_name", "left_semi"), fields)
    same = _exact_same_content(counts, copies, fields)
    verified = copies.join(same, "file_name", "left").where(F.coalesce("same", F.col("n_rows") == 0))
    return verified.select("file_name", "original_file_name", F.col("n_rows").cast("bigint").alias("n_rows"))
