"""Tables kept complete over many runs (made-up feeds, answers and sales)."""

import datetime as dt
import json
import re
import sys

import pytest
from pyspark import cloudpickle

from ledgerlake.plans import history
from ledgerlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CASES = {
    "unified_sales_build": (history.unified_sales_build, history.UNIFIED_SALES_BUILD_SQL),
    "revenue_summary_refresh": (history.revenue_summary_refresh, history.REVENUE_SUMMARY_REFRESH_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same_rows(rows_of(job(spark, folder).select("*")), duck(folder, sql), f"{name}@{dataset}")


def test_a_refresh_without_new_files_changes_nothing(spark, scratch):
    folder = data_dir("odd")
    before = rows_of(history.revenue_summary_refresh(spark, folder, scratch))
    history.refresh_revenue_summary(spark, read_table(spark, folder, "sale_records"), scratch)
    assert_same_rows(rows_of(history.read_revenue_summary(spark, scratch)), before)
