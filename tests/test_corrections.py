"""Jobs that correct earlier loads and broken deliveries (made-up sales and responses)."""

import datetime as dt
import json

import pytest

from ledgerlake.operators import corrections as ops
from ledgerlake.plans import corrections
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

CASES = {
    "legacy_target_repair": (corrections.legacy_target_repair, corrections.LEGACY_TARGET_REPAIR_SQL),
    "sales_gap_fill": (corrections.sales_gap_fill, corrections.SALES_GAP_FILL_SQL),
    "refetch_change_feed": (corrections.refetch_change_feed, corrections.REFETCH_CHANGE_FEED_SQL),
}

PAYLOADS = "payload_id bigint, feed_id bigint, url string, requested_for date, fetched_at timestamp_ntz, http_status int, body string"
DAY = dt.date(2025, 7, 1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same_rows(rows_of(job(spark, folder)), duck(folder, sql), f"{name}@{dataset}")


def test_rows_are_repeated_exactly(spark):
    times = [0, 1, ops.COPIES_AT_ONCE, ops.COPIES_AT_ONCE + 1, 2 * ops.COPIES_AT_ONCE]
    df = spark.createDataFrame([(n, n) for n in times], "id long, n long")
    assert dict(rows_of(ops.repeat_rows(df, "n").groupBy("id").count())) == {n: n for n in times if n}


def test_gaps_are_filled_from_the_nearest_date(spark):
    rows = [
        (1, "2025-07-01", 5.0, "Books"), (1, "2025-07-01", 6.0, "Books"), (1, "2025-07-02", None, "books"),
        (1, "2025-07-04", 9.0, "Pets"), (1, "2025-06-30", -1.0, None), (1, "2025-7-1", None, None),
        (None, "2025-07-01", None, "Books"), (2, "2025-07-01", None, None),
    ]
    df = spark.createDataFrame(rows, "product_id long, date string, price double, category string")
    assert_same_rows(rows_of(ops.fill_gaps(df)), [
        (1, "2025-07-01", 5.0, "Books", False, False), (1, "2025-07-01", 6.0, "Books", False, False),
        (1, "2025-07-02", 6.0, "Books", True, True), (1, "2025-07-04", 9.0, "Pets", False, False),
        (1, "2025-06-30", 6.0, "Books", True, True), (1, "2025-7-1", None, None, False, False),
        (None, "2025-07-01", None, "Books", False, False), (2, "2025-07-01", None, None, False, False),
    ])


def payload_table(spark, folder, rows):
    full = [(pid, feed, "u", DAY, dt.datetime(2025, 7, 2, hour), status, body) for pid, feed, hour, status, body in rows]
    spark.createDataFrame(full, PAYLOADS).write.parquet(f"{folder}/feed_payloads.parquet")


def test_changes_lead_from_the_first_usable_response_to_the_last(spark, scratch):
    a, b = {"seller_id": 1, "status": "Shipped"}, {"seller_id": 2, "coupon": "X"}
    payload_table(spark, scratch, [
        (1, 1, 1, 200, json.dumps([a, a, b])), (2, 1, 2, 500, None), (3, 1, 3, 200, "[]"), (4, 1, 4, 200, json.dumps([a])),
        (5, 2, 1, 200, json.dumps([a, b])), (6, 2, 2, 200, json.dumps([b, a])), (7, 3, 1, 200, json.dumps([a])),
    ])
    changes = corrections.refetch_change_feed(spark, scratch).select("payload_id", "previous_payload_id", "change", "seller_id", "n_sales")
    assert sorted(rows_of(changes)) == [(3, 1, "removed", 1, 2), (3, 1, "removed", 2, 1), (4, 3, "added", 1, 1)]


def test_intact_sales_of_broken_responses_are_recovered(spark, scratch):
    good, bad = '{"seller_id": 1, "price": 2, "status": "a]}"}', '{"seller_id": 1, "quantity": "x"}'
    payload_table(spark, scratch, [
        (1, 1, 1, 200, f"[{good}, {good}"), (2, 1, 2, 200, f" [{bad},\n{good}, {{\"seller_id\": 3"), (3, 1, 3, 200, f"[{bad}]"),
        (4, 1, 4, 500, f"[{good}]"), (5, 2, 1, 200, f"[{good}"), (6, 2, 2, 200, "[]"), (7, 3, 1, 200, '{"detail": 1}'), (8, 4, 1, 404, None),
        (9, 5, 1, 200, f"[{good}] trailing"),
    ])
    sales = corrections.payload_salvage(spark, scratch, f"{scratch}/out")
    assert sorted(rows_of(sales.select("feed_id", "payload_id", "position", "price", "status"))) == [(1, 2, 1, 2.0, "a]}"), (5, 9, 0, 2.0, "a]}")]
    assert sorted(rows_of(spark.read.parquet(f"{scratch}/out/quarantine").select("payload_id", "position", "element"))) == [(2, 0, bad), (3, 0, bad)]
    assert sorted(r.feed_id for r in spark.read.parquet(f"{scratch}/out/unrecovered").collect()) == [3, 4]


def test_elements_end_where_the_text_stops_being_json():
    def values(body):
        return [v for _, _, v in ops.complete_elements(body)]

    assert values('[1, {"a": 1}, NaN, {"b": 2}]') == [1, {"a": 1}]
    assert values('[{"a": 1} {"b": 2}]') == [{"a": 1}]
    assert values("[12") == values("") == values("[]") == values('{"a": 1}') == []
