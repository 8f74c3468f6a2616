"""Data-quality checks on sale records.

Feeds are supposed to send valid values and a fixed category and price per product, but
nothing upstream enforces either.  These operators make the breaks visible without
dropping rows: tagging, routing to a quarantine, and profiling.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.contract import DEFAULT_CONTRACT, FeedContract, violations
from ledgerlake.functions.status import CANCELLED, kept_status
from ledgerlake.operators.transforms import with_datetime, with_revenue
from ledgerlake.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, INBOX_SCHEMA


def check_contract(df: DataFrame, contract: FeedContract = DEFAULT_CONTRACT, name: str = "violations") -> DataFrame:
    """Append the names of the contract rules each row breaks (empty array when none)."""
    return df.withColumn(name, violations(contract))


def write_routed(df: DataFrame, root: str, contract: FeedContract = DEFAULT_CONTRACT) -> None:
    """Write inbox records that break the contract to the quarantine and the rest, cleaned, to
    the sales, in one pass over ``df``.

    Each is a Parquet folder of its own under ``root``, which is replaced.  Every input row goes
    to exactly one side, duplicates included; valid cancelled sales are then left out.
    """
    broken = F.size("reasons") > 0
    tagged = check_contract(df, contract, name="reasons").withColumn("routed_to", F.when(broken, "quarantine").otherwise("sales"))
    routed = tagged.where(broken | kept_status("status", CANCELLED, False))
    # With a writer open for each side, tasks need not sort their rows by side first.
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, str(max(2, int(before))))
    try:
        with_datetime(with_revenue(routed)).write.mode("overwrite").partitionBy("routed_to").parquet(root)
    finally:
        conf.set(writers, before)


def _read_routed(spark: SparkSession, root: str, side: str) -> DataFrame:
    schema = T.StructType(INBOX_SCHEMA.fields + CLEAN_SCHEMA.fields[-2:])
    schema = schema.add("reasons", T.ArrayType(T.StringType())).add("routed_to", T.StringType())
    return spark.read.schema(schema).parquet(root).where(F.col("routed_to") == side)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined records written by ``write_routed``, unchanged, with their ``reasons``."""
    return _read_routed(spark, root, "quarantine").select(*INBOX_SCHEMA.names, "reasons")


def read_valid_sales(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned sales written by ``write_routed``, with their ``file_name``."""
    return _read_routed(spark, root, "sales").select("file_name", *CLEAN_COLUMNS)


def find_conflicts(df: DataFrame, key: str = "product_id", attributes: tuple = ("category", "price")) -> DataFrame:
    """Keys whose rows carry more than one distinct combination of ``attributes``.

    A null attribute is a value of its own and text compares exactly.  Repeated rows add no
    variants.  Distinct (key, variant) pairs are found with a partial aggregation before the
    shuffle, so a key holding a large share of the rows costs no more than one row per
    variant per task.
    """
    variants = df.where(F.col(key).isNotNull()).select(key, *attributes).distinct()
    return (
        variants.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )


def status_profile(df: DataFrame) -> DataFrame:
    """Every distinct raw status with its count and whether each filter mode keeps it."""
    return (
        df.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "status",
            "n_rows",
            F.coalesce(kept_status("status", CANCELLED, False), F.lit(False)).alias("kept_default"),
            F.coalesce(kept_status("status", CANCELLED, True), F.lit(False)).alias("kept_exact"),
        )
    )


def field_profile(df: DataFrame, columns: list | None = None) -> DataFrame:
    """One row per column: row count, nulls and distinct non-null values.

    All counts come from a single aggregation over the input; Spark expands the distinct
    counts and de-duplicates map-side before the shuffle.
    """
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"distinct__{c}"))
    wide = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("n_rows").alias("n_rows"),
                    F.col(f"null__{c}").alias("n_null"),
                    F.col(f"distinct__{c}").alias("n_distinct"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(stacked)


def conflict_alerts(records: DataFrame, files: DataFrame, key: str = "product_id", attributes: tuple = ("category", "price")) -> DataFrame:
    """The first arriving file after which each product has shown two variants.

    Files are ordered by ``arrived_at`` (ties: file name).  Each (product, variant) gets the
    first file it appeared in, from a partial aggregation.  Over a product's variants sorted
    by that first file, a running count (peers included) gives the number of variants seen up
    to each file; the alert file is the first whose count reaches two.  The window streams
    through sorted variant rows, so no product's variants are ever held in memory at once.
    """
    seen = records.where(F.col(key).isNotNull()).select(key, *attributes, "file_name").distinct()
    arrivals = files.select("file_name", F.struct("arrived_at", "file_name").alias("order"))
    first = seen.join(arrivals, "file_name").groupBy(key, *attributes).agg(F.min("order").alias("first"))
    upto = Window.partitionBy(key).orderBy("first").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = first.withColumn("n_seen", F.count(F.lit(1)).over(upto)).where(F.col("n_seen") >= 2)
    alert = counted.groupBy(key).agg(F.min(F.struct("first", "n_seen")).alias("alert"))
    return alert.select(
        key,
        F.col("alert.first.file_name").alias("alert_file_name"),
        F.col("alert.n_seen").cast("bigint").alias("n_variants"),
    )
