"""The command-line entry point."""

from ledgerlake.__main__ import main
from ledgerlake.plans import reports
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_runs_a_job_and_writes_its_result(spark, scratch):
    out = f"{scratch}/hourly"
    assert main(["hourly_sales_profile", data_dir("sf0.01"), out]) == 0
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(reports.hourly_sales_profile(spark, data_dir("sf0.01"))))


def test_runs_the_daily_pipeline(spark, scratch):
    with open(f"{scratch}/shop?date=2025-07-01", "w") as body:
        body.write('[{"seller_id": 1, "status": "Shipped"}, {"seller_id": 2, "status": "Cancelled"}]')
    spark.createDataFrame([(1, f"file://{scratch}/shop", True)], "feed_id long, url string, active boolean").write.parquet(f"{scratch}/feeds")
    assert main(["daily", f"{scratch}/feeds", f"{scratch}/landing", f"{scratch}/sales", "--day", "2025-07-01"]) == 0
    assert [r.seller_id for r in spark.read.parquet(f"{scratch}/sales").collect()] == [1]
