"""File sinks: CSV staging folders and partitioned Parquet tables.

CSV staging is lossy with Spark's defaults (it trims white space, turns empty text into
null and splits values at embedded newlines).  ``LOSSLESS_CSV`` turns those behaviours off
so that a frame written and read back with the same schema is unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options under which CSV round-trips every value: nulls as \N (so empty text stays
# empty), no trimming, quoting of every value, and multi-line values on read.
LOSSLESS_CSV = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# Read-side options matching LOSSLESS_CSV.
LOSSLESS_CSV_READ = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


#: A CSV file with multi-line values can't be split, so one task reads all of it.
ROWS_PER_FILE = 200_000


def _map_text(df: DataFrame, change) -> DataFrame:
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: change(df[name]) for name in text}) if text else df


def _escape_null_mark(value: Column) -> Column:
    r"""Text that reads \N, or that with more backslashes, gets one more: only null is \N."""
    return F.when(value.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), value)).otherwise(value)


def _restore_null_mark(value: Column) -> Column:
    return F.when(value.rlike(r"\A\\{2,}N\z"), F.substring(value, 2, 2**31 - 1)).otherwise(value)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", lossless: bool = True) -> None:
    """Write ``df`` as CSV with a header line in every file.

    No file has more than ``ROWS_PER_FILE`` rows.
    ``mode="overwrite"`` replaces the folder's previous contents.  ``lossless=False`` uses
    Spark's defaults, as a plain ``df.write.csv(header=True)`` would.
    """
    if lossless:
        writer = _map_text(df, _escape_null_mark).write.options(**LOSSLESS_CSV)
    else:
        writer = df.write.option("header", "true")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, lossless: bool = True) -> DataFrame:
    """Read a CSV folder with names from the header.

    Without a schema every column is text (no inference pass over the data); with one, the
    values come back typed.
    """
    reader = spark.read
    if lossless:
        reader = reader.options(**LOSSLESS_CSV_READ)
    else:
        reader = reader.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    staged = reader.csv(path)
    return _map_text(staged, _restore_null_mark) if lossless else staged


def replace_partitions(df: DataFrame, path: str, partition_cols: list) -> None:
    """Write ``df`` into a Parquet table partitioned by ``partition_cols``.

    Only the partitions present in ``df`` are replaced (dynamic partition overwrite);
    every other partition of the table is left as it was.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_parquet(df: DataFrame, path: str, partition_cols: list | None = None) -> None:
    """Append ``df`` to a Parquet table; existing rows are never touched."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
