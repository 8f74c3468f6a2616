"""Physical plan shapes: pruning and pushdown at the scan, JVM-only work, partial aggregation."""

import re

import pytest

from ledgerlake.plans import reports
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scan_reads_only_needed_columns_and_pushes_the_status_filter(spark):
    plan = plan_of(reports.hourly_sales_profile(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "file_name" not in schema and "seller_id" not in schema and "category" not in schema
    assert "IsNotNull(status)" in plan


def test_top_products_merges_per_task_top_k(spark):
    assert "TakeOrderedAndProject" in plan_of(reports.top_products_by_revenue(spark, data_dir("sf0.01")))


def test_chosen_responses_are_selected_with_a_broadcast_join(spark):
    from ledgerlake.operators.payloads import latest_per_batch, select_responses
    from ledgerlake.sources.tables import read_table

    payloads = read_table(spark, data_dir("sf0.01"), "feed_payloads")
    chosen = latest_per_batch(payloads.select("payload_id", "feed_id", "requested_for", "fetched_at"))
    plan = plan_of(select_responses(payloads, chosen))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
