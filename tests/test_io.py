"""Sources, sinks and replay sequences on inputs built here (made up for the tests)."""

import datetime as dt
import email.message
import io
import json
import os
import sys
import urllib.error
import urllib.request
import urllib.response

import pytest
from pyspark import cloudpickle

from ledgerlake.schemas import INBOX_SCHEMA, SALE_FIELDS, SALE_SCHEMA
from ledgerlake.sinks import batch_table
from ledgerlake.sinks.files import read_csv, write_csv
from ledgerlake.sources.json_files import read_json

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS = [
    {"seller_id": 7, "product_id": 12, "category": "Tools", "quantity": 2, "price": 20.25, "status": "Shipped", "date": "2025-07-01", "time": "09:05:00"},
    {"seller_id": 8, "product_id": None, "category": " Décor ", "quantity": 1, "price": 3.0, "status": "", "date": "2025-07-01", "time": "10:00:00"},
    {"seller_id": 7, "product_id": 12, "category": "Tools", "quantity": 2, "price": 20.25, "status": "Shipped", "date": "2025-07-01", "time": "09:05:00"},
]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_json_forms_give_equal_rows(spark, scratch):
    write(f"{scratch}/line/a.json", json.dumps(RECORDS, ensure_ascii=False))
    write(f"{scratch}/lines/a.json", "\n".join(json.dumps(r, ensure_ascii=False) for r in RECORDS) + "\n")
    write(f"{scratch}/pretty/a.json", json.dumps(RECORDS, indent=2, ensure_ascii=False))
    one_line = sorted(map(tuple, read_json(spark, f"{scratch}/line").collect()), key=str)
    lines = sorted(map(tuple, read_json(spark, f"{scratch}/lines", multi_line=False).collect()), key=str)
    pretty = sorted(map(tuple, read_json(spark, f"{scratch}/pretty").collect()), key=str)
    assert one_line == lines == pretty
    assert len(one_line) == 3


def test_empty_array_gives_empty_table_with_full_schema(spark, scratch):
    write(f"{scratch}/empty/a.json", "[]")
    df = read_json(spark, f"{scratch}/empty")
    assert df.count() == 0 and df.schema == SALE_SCHEMA


def test_inferred_schema_carries_extra_fields(spark, scratch):
    write(f"{scratch}/extra/a.json", json.dumps([dict(RECORDS[0], coupon="C1"), RECORDS[1]]))
    df = read_json(spark, f"{scratch}/extra", schema=None)
    assert df.columns == sorted(SALE_FIELDS + ["coupon"])
    assert dict(df.dtypes)["price"] == "double" and dict(df.dtypes)["quantity"] == "bigint"


def test_lossless_csv_round_trip_of_odd_strings(spark, scratch):
    odd = ["  padded  ", "", None, 'say "hi", twice', "line one\nline two", "tab\there", "x" * 4000, "\\N\\", "D\u00e9cor", "De\u0301cor"]
    rows = [(f"f{i}", i, None, s, i, 0.1 * i, s, "2025-07-01", None) for i, s in enumerate(odd)]
    df = spark.createDataFrame(rows + rows[:2], INBOX_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", INBOX_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_csv(df.limit(1), f"{scratch}/csv")
    assert read_csv(spark, f"{scratch}/csv", INBOX_SCHEMA).count() == 1


class FailingFeed(urllib.request.BaseHandler):
    """Answers every http request with HTTP 500 (a stubbed upstream failure)."""

    handler_order = 100

    def http_open(self, req):
        headers = email.message.Message()
        resp = urllib.response.addinfourl(io.BytesIO(b'{"detail": "upstream timeout"}'), headers, req.full_url, 500)
        resp.msg = "Internal Server Error"
        return resp


def responses(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id bigint, feed_id bigint, batch_date date, fetched_at timestamp_ntz, body string"
    )


def payloads(spark, rows):
    return spark.createDataFrame(
        [(p, f, "u", d, t, s, b) for p, f, d, t, s, b in rows],
        "payload_id bigint, feed_id bigint, url string, requested_for date, fetched_at timestamp_ntz, http_status int, body string",
    )


def test_batch_table_replacement_is_idempotent_and_order_free(spark, scratch):
    day = dt.date(2025, 7, 1)
    first = (1, 10, day, dt.datetime(2025, 7, 2, 1), 200, json.dumps(RECORDS))
    failed = (2, 10, day, dt.datetime(2025, 7, 2, 2), 500, '{"detail": "x"}')
    emptied = (3, 10, day, dt.datetime(2025, 7, 2, 3), 200, "[]")
    other = (4, 11, day, dt.datetime(2025, 7, 2, 1), 200, json.dumps(RECORDS[:1]))
    root = f"{scratch}/batches"
    batch_table.apply_responses(spark, payloads(spark, [first, other]), root)
    assert batch_table.read_batch_table(spark, root).count() == 4
    batch_table.apply_responses(spark, payloads(spark, [failed]), root)
    batch_table.apply_responses(spark, payloads(spark, [first, other]), root)
    assert batch_table.read_batch_table(spark, root).count() == 4
    batch_table.apply_responses(spark, payloads(spark, [emptied]), root)
    batch_table.apply_responses(spark, payloads(spark, [first]), root)
    rows = batch_table.read_batch_table(spark, root).collect()
    assert {r.payload_id for r in rows} == {4} and len(rows) == 1


class Memory(urllib.request.BaseHandler):
    """Answers with a megabyte and, as the id, the kilobytes that the fetching process holds."""

    handler_order = 100  # before the one that opens connections

    def http_open(self, req):
        headers = email.message.Message()
        with open("/proc/self/statm") as held:
            headers["X-Held"] = str(int(held.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") // 1024)
        resp = urllib.response.addinfourl(io.BytesIO(b"x" * 1_000_000), headers, req.full_url, 200)
        resp.msg = "OK"
        return resp


def test_no_csv_file_is_too_large_for_one_task(spark, scratch):
    write_csv(spark.range(450_000).coalesce(1), f"{scratch}/csv")
    assert len([name for name in os.listdir(f"{scratch}/csv") if name.endswith(".csv")]) == 3
    back = read_csv(spark, f"{scratch}/csv").selectExpr("count(distinct id)", "count(*)").first()
    assert tuple(back) == (450_000, 450_000)
