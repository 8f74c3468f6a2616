"""What jobs write beside the table they return, from a few made-up rows."""

import datetime as dt

import pytest
from ledgerlake.plans import ingest
from ledgerlake.schemas import INBOX_SCHEMA

DAY, NOON = dt.date(2025, 8, 1), dt.datetime(2025, 8, 1, 12)


def sale(file="a", seller=1, product=2, category="Books", quantity=3, price=2.5, status="Shipped", date="2025-08-01", time="12:00:00"):
    return (file, seller, product, category, quantity, price, status, date, time)


@pytest.fixture
def store(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def response(number, feed, body, status=200, hour=6):
    return (number, feed, "http://shop.invalid", DAY, NOON.replace(hour=hour), status, body)


def test_skipped_copies_name_the_file_they_repeat(spark, store, scratch):
    # b repeats a; c differs from a in which field is null.
    rows = [sale("a", seller=None, product=5), sale("b", seller=None, product=5), sale("c", seller=5, product=None)]
    store("sale_records", rows, INBOX_SCHEMA)
    files = [("a", 1, DAY, NOON), ("b", 1, DAY, NOON.replace(hour=13)), ("c", 1, DAY, NOON.replace(hour=14))]
    store("inbox_files", files, "file_name string, feed_id long, batch_date date, arrived_at timestamp_ntz")
    found = ingest.redelivery_safe_ingest(spark, scratch, f"{scratch}/out")
    assert sorted(r["file_name"] for r in found.collect()) == ["a", "c"]
    skipped = spark.read.parquet(f"{scratch}/out/skipped")
    assert [set(r) & {"a", "b", "c"} for r in skipped.collect()] == [{"a", "b"}]
