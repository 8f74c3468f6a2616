"""Incremental inbox ingest: reference SQL, reruns, new files and resumed runs."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import ingest
from ledgerlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

CASES = {
    "inbox_incremental_ingest": (ingest.inbox_incremental_ingest, ingest.INBOX_INCREMENTAL_INGEST_SQL),
    "inbox_ingest_resume": (ingest.inbox_ingest_resume, ingest.INBOX_INGEST_RESUME_SQL),
    "redelivery_safe_ingest": (ingest.redelivery_safe_ingest, ingest.REDELIVERY_SAFE_INGEST_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_ingest_job_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same_rows(rows_of(job(spark, folder)), duck(folder, sql), f"{name}@{dataset}")


def test_rerun_adds_nothing_and_new_files_add_only_their_rows(spark, scratch):
    folder = data_dir("sf0.01")
    records = read_table(spark, folder, "sale_records")
    files = read_table(spark, folder, "inbox_files")
    first_files = files.where(F.col("batch_date") < F.lit("2025-10-01"))
    target, log = f"{scratch}/sales", f"{scratch}/log"

    first = ingest.ingest_new_files(spark, records, first_files, target, log)
    n_first = first.count()
    assert n_first > 0
    assert ingest.ingest_new_files(spark, records, first_files, target, log).count() == 0

    later = ingest.ingest_new_files(spark, records, files, target, log)
    later_files = {r.file_name for r in later.select("file_name").distinct().collect()}
    first_names = {r.file_name for r in first_files.select("file_name").collect()}
    assert later_files and not (later_files & first_names)
    total = ingest.read_ingested(spark, target, log)
    expected = duck(folder, ingest.INBOX_INCREMENTAL_INGEST_SQL)
    assert_same_rows(rows_of(total.select(*ingest.INGESTED_COLUMNS)), expected, "all runs")


def test_rows_of_an_uncommitted_run_stay_hidden(spark, scratch):
    folder = data_dir("sf0.001")
    records = read_table(spark, folder, "sale_records")
    files = read_table(spark, folder, "inbox_files")
    target, log = f"{scratch}/sales", f"{scratch}/log"
    # A run that wrote its rows but stopped before committing: rows exist, no commit entry.
    from ledgerlake.operators.transforms import clean_sales

    clean_sales(records, keep=("file_name",)).withColumn("load_id", F.lit("stopped")).write.parquet(target)
    assert ingest.ingest_new_files(spark, records, files, target, log).count() > 0
    expected = duck(folder, ingest.INBOX_INCREMENTAL_INGEST_SQL)
    assert_same_rows(rows_of(ingest.read_ingested(spark, target, log).select(*ingest.INGESTED_COLUMNS)), expected, "resumed")


def test_ingest_filters_the_same_rows_with_or_without_a_broadcast(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    records, files = read_table(spark, folder, "sale_records"), read_table(spark, folder, "inbox_files")
    with_broadcast = ingest.ingest_new_files(spark, records, files, f"{scratch}/a/sales", f"{scratch}/a/log").count()
    monkeypatch.setattr(ingest, "MAX_BROADCAST_FILES", 0)
    without = ingest.ingest_new_files(spark, records, files, f"{scratch}/b/sales", f"{scratch}/b/log").count()
    assert with_broadcast == without > 0
