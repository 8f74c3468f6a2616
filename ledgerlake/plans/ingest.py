"""Incremental ingest of inbox files, driven by a log of processed files.

The inbox is a listing of delivered files (``inbox_files``) and their records
(``sale_records``).  The ingest log records, per file and run, ``started`` when a run takes a
file up and ``committed`` once its rows are written.  A run processes every listed file that
has no ``committed`` entry, so:

* a rerun with no new files appends nothing;
* a run after new files arrive appends only their rows;
* a run that stopped partway is resumed by the next run, which redoes exactly the files it
  never committed.

Rows written by a run are tagged with its ``load_id`` and the log names the ``load_id`` that
committed each file; readers keep only rows of committed (file, load) pairs, so rows written
by a run that stopped before committing never show, and a resumed run cannot duplicate them.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.audits import redelivered_files
from ledgerlake.operators.transforms import clean_sales
from ledgerlake.schemas import CLEAN_COLUMNS
from ledgerlake.sinks.files import append_parquet
from ledgerlake.sources.tables import read_if_exists, read_table
from ledgerlake.workspace import new_run_dir

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("load_id", T.StringType()),
    ]
)

INGESTED_COLUMNS = ["file_name", *CLEAN_COLUMNS]

# Largest file list sent to every executor: a million names is some tens of megabytes.
MAX_BROADCAST_FILES = 1_000_000


def _log_entries(files: DataFrame, run_id: int, state: str, load_id: str) -> DataFrame:
    return files.select(
        "file_name",
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(state).alias("state"),
        F.localtimestamp().alias("logged_at"),
        F.lit(load_id).alias("load_id"),
    )


def ingest_new_files(
    spark: SparkSession,
    records: DataFrame,
    files: DataFrame,
    target: str,
    log: str,
    prior_log: DataFrame | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Clean and append every listed file not yet committed; return the rows this run added.

    ``log`` is the run log table this job appends to; ``prior_log`` is an earlier log to
    resume from (for example one kept by another system), read as well as ``log``.
    """
    run_id = run_id or int(dt.date.today().strftime("%Y%m%d"))
    load_id = uuid.uuid4().hex
    history = read_if_exists(spark, log, LOG_SCHEMA)
    if history is None:
        history = spark.createDataFrame([], LOG_SCHEMA)
    if prior_log is not None:
        history = history.unionByName(prior_log, allowMissingColumns=True)
    done = history.where(F.col("state") == "committed").select("file_name").distinct()
    # Fix the set of files this run takes up before the log changes under it.
    todo = files.select("file_name").distinct().join(done, "file_name", "left_anti").checkpoint()

    append_parquet(_log_entries(todo, run_id, "started", load_id), log)
    # The file list is bounded by the number of files, not of sales: broadcast it when it is
    # small enough, so the records are filtered where they are read instead of shuffled.
    if todo.count() <= MAX_BROADCAST_FILES:
        todo = F.broadcast(todo)
    rows = records.join(todo, "file_name", "left_semi")
    cleaned = clean_sales(rows, keep=("file_name",)).withColumn("load_id", F.lit(load_id))
    append_parquet(cleaned, target)
    append_parquet(_log_entries(todo, run_id, "committed", load_id), log)
    return read_ingested(spark, target, log).where(F.col("load_id") == load_id).select(*INGESTED_COLUMNS)


def read_ingested(spark: SparkSession, target: str, log: str) -> DataFrame:
    """The target's rows whose file was committed by the load that wrote them."""
    rows = spark.read.parquet(target)
    committed = (
        spark.read.schema(LOG_SCHEMA).parquet(log).where(F.col("state") == "committed").select("file_name", "load_id").distinct()
    )
    return rows.join(committed, ["file_name", "load_id"], "left_semi")


def inbox_incremental_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """First run of the incremental ingest with an empty log: every inbox file, once."""
    out = out or new_run_dir(spark, "ingest")
    return ingest_new_files(
        spark, read_table(spark, tables, "sale_records"), read_table(spark, tables, "inbox_files"), f"{out}/sales", f"{out}/log"
    )


def inbox_ingest_resume(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Resume the ingest from the recorded log: files never committed are processed now."""
    out = out or new_run_dir(spark, "resume")
    return ingest_new_files(
        spark,
        read_table(spark, tables, "sale_records"),
        read_table(spark, tables, "inbox_files"),
        f"{out}/sales",
        f"{out}/log",
        prior_log=read_table(spark, tables, "ingest_log"),
    )


def redelivery_safe_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Clean the inbox while skipping files that only repeat an earlier file's content.

    Skipped copies, with the file each repeats, are written to ``<out>/skipped``.  Equal rows
    inside one file are separate sales and all stay.
    """
    out = out or new_run_dir(spark, "redelivery")
    records = read_table(spark, tables, "sale_records")
    copies = redelivered_files(records, read_table(spark, tables, "inbox_files"))
    copies.write.mode("overwrite").parquet(f"{out}/skipped")
    skipped = spark.read.parquet(f"{out}/skipped").select("file_name")
    return clean_sales(records.join(skipped, "file_name", "left_anti"), keep=("file_name",))


_CLEANED = """
SELECT file_name, category, price, product_id, quantity, seller_id, status, quantity * price AS revenue,
       CASE WHEN regexp_full_match(date, '(?:[0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_cast(date || ' ' || time AS TIMESTAMP) END AS datetime
FROM sale_records WHERE status IS NOT NULL AND lower(status) <> 'cancelled'
"""

INBOX_INCREMENTAL_INGEST_SQL = f"SELECT * FROM ({_CLEANED}) WHERE file_name IN (SELECT file_name FROM inbox_files)"

INBOX_INGEST_RESUME_SQL = f"""
SELECT * FROM ({_CLEANED})
WHERE file_name IN (SELECT file_name FROM inbox_files)
  AND file_name NOT IN (SELECT file_name FROM ingest_log WHERE state = 'committed')
"""


def _redelivery_sql() -> str:
    from ledgerlake.plans.reports import REDELIVERED_FILES_SQL

    return f"SELECT * FROM ({_CLEANED}) WHERE file_name NOT IN (SELECT file_name FROM ({REDELIVERED_FILES_SQL}))"


REDELIVERY_SAFE_INGEST_SQL = _redelivery_sql()
