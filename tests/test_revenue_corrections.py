"""A revenue summary that follows refetched batches (made-up responses)."""

import datetime as dt
import json

import pytest

from ledgerlake.operators.payloads import classify_payloads
from ledgerlake.plans import revenue_corrections
from ledgerlake.sinks import batch_table
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

DAY = dt.date(2025, 7, 1)


def response(payload_id, feed_id, *sales):
    fields = ("seller_id", "quantity", "price")
    body = json.dumps([dict(zip(fields, s)) | {"status": "Shipped", "date": DAY.isoformat(), "time": "10:00:00"} for s in sales])
    return payload_id, feed_id, DAY, dt.datetime(2025, 7, 2, payload_id), 200, body


def summary(spark, scratch, responses):
    schema = "payload_id long, feed_id long, requested_for date, fetched_at timestamp_ntz, http_status int, body string"
    revenue_corrections.correct_summary(spark, spark.createDataFrame(responses, schema), scratch)
    return sorted(rows_of(revenue_corrections.read_corrected_summary(spark, scratch).drop("sale_day")), key=str)


def test_refetched_batches_take_back_what_they_had_added(spark, scratch):
    first = [response(1, 1, (7, 3, 0.1), (7, 1, 0.2), (8, None, 5.0)), response(2, 2, (7, 2, 1.1), (9, 1, None))]
    assert summary(spark, scratch, first) == [(7, 3, 6, pytest.approx(2.7)), (8, 1, None, None), (9, 1, 1, None)]
    # Feed 1 withdraws all sales of seller 7 and completes the one of seller 8.
    later = [*first, response(3, 1, (8, 2, 5.0))]
    expected = [(7, 1, 2, 2.2), (8, 1, 2, 10.0), (9, 1, 1, None)]
    assert summary(spark, scratch, later) == expected == summary(spark, scratch, later)
    assert summary(spark, scratch, [response(4, 1), response(5, 2, (None, 1, 1.0))]) == [(None, 1, 1, 1.0)]
    assert summary(spark, scratch, later) == [(None, 1, 1, 1.0)]  # older responses change nothing


def test_responses_that_are_counted_are_not_parsed_again(spark, scratch, monkeypatch):
    parsed = []

    def classify(payloads):
        parsed.append(sorted(r.payload_id for r in payloads.select("payload_id").collect()))
        return classify_payloads(payloads)

    first = [response(1, 1, (7, 3, 0.1)), response(2, 2, (7, 2, 1.1))]
    summary(spark, scratch, first)
    monkeypatch.setattr(batch_table, "classify_payloads", classify)
    assert summary(spark, scratch, [*first, response(3, 1, (8, 2, 5.0))]) == [(7, 1, 2, 2.2), (8, 1, 2, 10.0)]
    assert parsed == [[3], [3]]


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_job_matches_reference_sql(spark, scratch, dataset):
    folder = data_dir(dataset)
    found = rows_of(revenue_corrections.revenue_summary_corrections(spark, folder, scratch))
    assert_same_rows(found, duck(folder, revenue_corrections.REVENUE_SUMMARY_CORRECTIONS_SQL))
