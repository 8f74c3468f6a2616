"""Decoding of raw response bodies, on bodies built here (made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from ledgerlake.operators import payloads as ops
from ledgerlake.schemas import SALE_FIELDS

ELEMENT = '{"seller_id": 7, "product_id": 12, "category": "Tools", "quantity": 2, "price": 20.25, "status": "Shipped", "date": "2025-07-01", "time": "09:05:00"}'
OTHER = '{"seller_id": 8, "product_id": 13, "category": " Garden", "quantity": 1, "price": 20, "status": "Cancelled", "date": "2025-07-02", "time": "10:00:00"}'

BODIES = {
    1: f"[{ELEMENT}, {OTHER}]",
    2: f"[\n  {ELEMENT},\n  {OTHER}\n]",
    3: "[]",
    4: f"[{ELEMENT}, {{\"seller_id\": 1, \"quantit",
    5: '{"detail": "upstream timeout"}',
    6: None,
    7: "   \n",
    8: f'[{ELEMENT}, {{"seller_id": 1, "quantity": "x"}}]',
    9: f'[{ELEMENT.replace("}", ", \"coupon\": \"C1\"}")}, {{"seller_id": 3}}]',
    10: "[1, 2]",
    11: f'[{{"product_id": 5, "status": null, "quantity": 2.0}}]',
    12: f"[{ELEMENT}] trailing text",
    13: "[{'seller_id': 1}]",
    14: '[{"price": NaN}]',
}


def payload_frame(spark, bodies=BODIES, status=200):
    rows = [
        (pid, 100 + pid % 3, f"http://feed/{pid}", dt.date(2025, 7, 1), dt.datetime(2025, 7, 2, 0, pid), status, body)
        for pid, body in bodies.items()
    ]
    schema = "payload_id bigint, feed_id bigint, url string, requested_for date, fetched_at timestamp_ntz, http_status int, body string"
    return spark.createDataFrame(rows, schema)


def test_failure_reasons(spark):
    got = {r.payload_id: r.reason for r in ops.classify_payloads(payload_frame(spark)).collect()}
    assert got == {
        1: None,
        2: None,
        3: None,
        4: "malformed",
        5: "malformed",
        6: "empty",
        7: "empty",
        8: "type_mismatch",
        9: None,
        10: "malformed",
        11: "type_mismatch",
        12: "malformed",
        13: "malformed",
        14: "malformed",
    }
    failed = {r.payload_id: r.reason for r in ops.fetch_failures(payload_frame(spark, {1: BODIES[1]}, status=500)).collect()}
    assert failed == {1: "http_500"}


def test_one_line_and_pretty_arrays_decode_to_equal_rows(spark):
    good = payload_frame(spark, {1: BODIES[1], 2: BODIES[2], 3: BODIES[3]})
    rows = ops.explode_sales(ops.with_elements(good), keep=("payload_id",)).collect()
    by_payload = {}
    for r in rows:
        by_payload.setdefault(r.payload_id, []).append(tuple(r)[1:])
    assert sorted(by_payload[1]) == sorted(by_payload[2])
    assert 3 not in by_payload
    assert (8, 13, " Garden", 1, 20.0, "Cancelled", "2025-07-02", "10:00:00") in by_payload[1]


def test_explode_payloads_fails_on_any_bad_body(spark):
    good = payload_frame(spark, {1: BODIES[1], 3: BODIES[3]})
    assert ops.explode_payloads(good).count() == 2
    for bad in (4, 6, 8):
        with pytest.raises(PySparkException, match=f"payload {bad} is not"):
            ops.explode_payloads(payload_frame(spark, {1: BODIES[1], bad: BODIES[bad]})).collect()


def test_bodies_are_checked_once_before_they_are_exploded(spark):
    once = payload_frame(spark, {1: BODIES[1], 3: BODIES[3], 11: '[{"price": null}, {}]'})
    sales = ops.explode_payloads(once.union(once))
    assert sales._jdf.queryExecution().optimizedPlan().toString().count("raise_error") == 1
    assert sorted(r.payload_id for r in sales.collect()) == [1] * 4 + [11] * 4
    for action in ("collect", "count"):
        with pytest.raises(PySparkException, match="payload 6 is not"):
            getattr(ops.explode_payloads(payload_frame(spark, {6: BODIES[6]})), action)()


def test_element_contract_check_tags_only_the_bad_element(spark):
    out = {(r.payload_id, r.position): r.violations for r in ops.element_contract_check(payload_frame(spark, {8: BODIES[8]})).collect()}
    assert out[(8, 0)] == ["category"]
    assert out[(8, 1)] == ["product_id", "category", "quantity", "price", "status", "date", "time"]


def test_schema_drift_counts_extra_and_missing_fields(spark):
    out = {(r.field, r.kind): r.n_elements for r in ops.schema_drift(payload_frame(spark, {9: BODIES[9]})).collect()}
    missing = {f: 1 for f in ["product_id", "category", "quantity", "price", "status", "date", "time"]}
    assert out == {("coupon", "extra"): 1, **{(f, "missing"): n for f, n in missing.items()}}


def test_payload_summary_counts(spark):
    row = ops.payload_summary(payload_frame(spark, {1: BODIES[1]})).collect()[0]
    assert (row.n_elements, row.n_kept, row.n_cancelled, row.n_off_day) == (2, 1, 1, 1)
    assert row.revenue == 40.5


def test_values_are_read_once_for_all_their_rules(spark):
    """Odd elements, and two responses with one id (made up)."""
    body = '[null, {}, {"seller_id": 0, "price": "1", "status": null, "date": "2025-02-30", "time": "10:00:00"}]'
    one = payload_frame(spark, {1: body, 2: "[]", 3: None})
    found = ops.element_contract_check(one.union(one))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(element_at(") == len(SALE_FIELDS)
    odd = [f for f in SALE_FIELDS if f != "time"]
    wanted = [(1, 0, SALE_FIELDS), (1, 1, SALE_FIELDS), (1, 2, odd)]
    assert sorted((r.payload_id, r.position, r.violations) for r in found.collect()) == sorted(wanted * 2)


def test_refetch_consistency_compares_elements_as_maps(spark):
    same = '[{"price": 20.0, "seller_id": 7}, {"seller_id": 8}]'
    reordered = '[ {"seller_id":8}, {"seller_id": 7, "price": 20} ]'
    as_text = '[{"price": "20", "seller_id": 7}, {"seller_id": 8}]'
    rows = [
        (1, 1, same, dt.datetime(2025, 7, 2, 0, 1)),
        (2, 1, reordered, dt.datetime(2025, 7, 2, 0, 2)),
        (3, 2, same, dt.datetime(2025, 7, 2, 0, 3)),
        (4, 2, as_text, dt.datetime(2025, 7, 2, 0, 4)),
        (5, 3, same, dt.datetime(2025, 7, 2, 0, 5)),
        (6, 3, "[", dt.datetime(2025, 7, 2, 0, 6)),
    ]
    df = spark.createDataFrame(
        [(p, f, "u", dt.date(2025, 7, 1), t, 200, b) for p, f, b, t in rows],
        "payload_id bigint, feed_id bigint, url string, requested_for date, fetched_at timestamp_ntz, http_status int, body string",
    )
    out = {r.feed_id: (r.n_fetches, r.identical) for r in ops.refetch_consistency(df).collect()}
    assert out == {1: (2, True), 2: (2, False)}


def test_chosen_responses_are_the_same_with_or_without_a_broadcast(spark, monkeypatch):
    payloads = payload_frame(spark)
    chosen = spark.createDataFrame([(1,), (3,), (8,), (99,)], "payload_id bigint")
    broadcast = sorted(r.payload_id for r in ops.select_responses(payloads, chosen).collect())
    monkeypatch.setattr(ops, "MAX_BROADCAST_IDS", 0)
    shuffled = sorted(r.payload_id for r in ops.select_responses(payloads, chosen).collect())
    assert broadcast == shuffled == [1, 3, 8]


def test_bodies_are_parsed_where_they_are_spread_and_only_once(spark, scratch):
    rows = [(n, 200, json.dumps([{"seller_id": n}])) for n in range(3)]
    spark.createDataFrame(rows, "payload_id long, http_status int, body string").coalesce(1).write.parquet(f"{scratch}/landed")
    usable = ops.classify_payloads(spark.read.parquet(f"{scratch}/landed")).where("reason is null and size(elements) > 0")
    plan = usable._jdf.queryExecution().optimizedPlan().toString()
    parsed, spread = plan.split("RepartitionByExpression")
    assert parsed.count("from_json") == 2 and "from_json" not in spread  # the whole body, and its elements
    assert usable.count() == 3


def test_one_odd_value_among_many_makes_a_body_mistyped(spark):
    """A whole id next to fractions, numbers next to text, and elements that are null (made up)."""
    bodies = {
        1: '[{"price": 2.5}, {"price": 3}, {"price": 1e300}, {"price": null}, {}]',
        2: '[{"price": 2.5}, {"price": "3"}]',
        3: '[{"seller_id": 1}, {"seller_id": 2.0}]',
        4: '[{"seller_id": 1}, {"seller_id": 99999999999999999999}]',
        5: '[{"price": 1}, null]',
        6: '[{"date": {"day": 1}}, {"date": "2025-07-01"}]',
        7: '[{"extra": {"price": "x"}, "price": 1}]',
    }
    got = {r.payload_id: r.reason for r in ops.classify_payloads(payload_frame(spark, bodies)).collect()}
    assert got == {1: None, 2: "type_mismatch", 3: "type_mismatch", 4: "type_mismatch", 5: "type_mismatch", 6: "type_mismatch", 7: None}
