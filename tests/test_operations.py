"""Operational reports against their DuckDB statements."""

import pytest

from ledgerlake.plans import operations
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

CASES = {
    "daily_feed_status": (operations.daily_feed_status, operations.DAILY_FEED_STATUS_SQL),
    "quarantine_summary": (operations.quarantine_summary, operations.QUARANTINE_SUMMARY_SQL),
    "seller_dimension_build": (operations.seller_dimension_build, operations.SELLER_DIMENSION_BUILD_SQL),
    "late_sales_by_feed": (operations.late_sales_by_feed, operations.LATE_SALES_BY_FEED_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_operations_report_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same_rows(rows_of(job(spark, folder)), duck(folder, sql), f"{name}@{dataset}")
