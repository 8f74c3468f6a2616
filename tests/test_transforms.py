"""The sales transform's steps on small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake.operators import transforms
from ledgerlake.schemas import CLEAN_COLUMNS, INBOX_SCHEMA


def sale(status="Shipped", quantity=2, price=20.25, date="2025-07-01", time="09:05:00", file_name="f1"):
    return (file_name, 7, 12, "Tools", quantity, price, status, date, time)


def frame(spark, rows):
    return spark.createDataFrame(rows, INBOX_SCHEMA)


STATUS_CASES = [
    # (status, kept by default, kept case-sensitively)
    ("Shipped", True, True),
    ("Cancelled", False, True),
    ("CANCELLED", False, True),
    ("cancelled", False, False),
    (" cancelled", True, True),
    ("Cancelled ", True, True),
    ("", True, True),
    ("Can\u200bcelled", True, True),
    (None, False, False),
]


@pytest.mark.parametrize("case_sensitive", [False, True])
def test_status_filter_edge_rows(spark, case_sensitive):
    rows = [sale(status=s, file_name=str(i)) for i, (s, _, _) in enumerate(STATUS_CASES)]
    kept = transforms.exclude_status(frame(spark, rows), case_sensitive=case_sensitive)
    got = sorted(int(r.file_name) for r in kept.collect())
    want = [i for i, case in enumerate(STATUS_CASES) if case[2 if case_sensitive else 1]]
    assert got == want


def test_kept_and_dropped_rows_add_up_and_duplicates_stay(spark):
    rows = [sale(status=s) for s, _, _ in STATUS_CASES] * 3
    df = frame(spark, rows)
    kept = transforms.exclude_status(df).count()
    dropped = df.where(~F.coalesce(F.lower("status") != "cancelled", F.lit(False))).count()
    assert kept + dropped == len(rows)
    assert kept == 3 * sum(1 for c in STATUS_CASES if c[1])


REVENUE_CASES = [
    (2, 20.25, 40.5, Decimal("40.50")),
    (3, 0.1, 0.30000000000000004, Decimal("0.30")),
    (10, 1499.99, 14999.9, Decimal("14999.90")),
    (0, 19.99, 0.0, Decimal("0.00")),
    (-1, 19.99, -19.99, Decimal("-19.99")),
    (None, 19.99, None, None),
    (2, None, None, None),
]


EVENT_CASES = [
    ("2024-02-29", "23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2025-03-09", "02:30:00", dt.datetime(2025, 3, 9, 2, 30)),
    ("2025-11-02", "01:30:00", dt.datetime(2025, 11, 2, 1, 30)),
    ("2025-02-30", "10:00:00", None),
    ("2025-07-01", "24:00:00", None),
    ("2025-7-1", "1:02:03", None),
    ("2025/08/01", "10:00:00", None),
    ("2025-07-01", "7:05:09", None),
    ("2025-07-01", "01:02:03.5", None),
    ("2025-07-01", "12:30", None),
    ("2025-07-01", None, None),
    (None, "10:00:00", None),
    (None, None, None),
    ("2025-07-01\n", "10:00:00", None),
    (" 2025-07-01", "10:00:00", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_event_time_is_wall_clock_in_any_zone_and_mode(spark, zone, ansi):
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [sale(date=d, time=t, file_name=str(i)) for i, (d, t, _) in enumerate(EVENT_CASES)]
        out = transforms.with_datetime(frame(spark, rows))
        assert dict(out.dtypes)["datetime"] == "timestamp_ntz"
        got = {int(r.file_name): r.datetime for r in out.collect()}
        for i, (_, _, want) in enumerate(EVENT_CASES):
            assert got[i] == want, EVENT_CASES[i]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.ansi.enabled")


def test_event_time_raise_fails_on_invalid_and_passes_valid(spark):
    good = frame(spark, [sale(), sale(date="2024-02-29", time="00:00:00")])
    assert transforms.with_datetime(good, on_error="raise").count() == 2
    bad = frame(spark, [sale(), sale(time="24:00:00")])
    with pytest.raises(PySparkException, match="invalid event time"):
        transforms.with_datetime(bad, on_error="raise").collect()
    with pytest.raises(PySparkException, match="invalid event time"):
        transforms.with_datetime(bad, on_error="raise").count()


def test_drop_time_parts_keeps_other_columns_and_tolerates_absent_ones(spark):
    df = frame(spark, [sale()])
    assert transforms.drop_time_parts(df).columns == ["file_name", "seller_id", "product_id", "category", "quantity", "price", "status"]
    assert transforms.drop_time_parts(df.drop("time")).columns == transforms.drop_time_parts(df).columns


def test_clean_sales_columns_duplicates_and_union(spark):
    a = frame(spark, [sale(), sale(), sale(status="Cancelled"), sale(status="Delivered", time="25:00:00")])
    b = frame(spark, [sale(status="Pending", quantity=None), sale(status=" Cancelled")])
    cleaned = transforms.clean_sales(a)
    assert cleaned.columns == CLEAN_COLUMNS
    assert cleaned.count() == 3
    union_then_clean = sorted(map(tuple, transforms.clean_sales(a.unionByName(b)).collect()), key=str)
    clean_then_union = sorted(map(tuple, cleaned.unionByName(transforms.clean_sales(b)).collect()), key=str)
    assert union_then_clean == clean_then_union
    repartitioned = sorted(map(tuple, transforms.clean_sales(a.repartition(3)).collect()), key=str)
    assert repartitioned == sorted(map(tuple, cleaned.collect()), key=str)


def test_clean_sales_plan_is_one_narrow_stage(spark, scratch):
    path = f"{scratch}/records"
    frame(spark, [sale()] * 10).write.parquet(path)
    plan = transforms.clean_sales(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "IsNotNull(status)" in plan


def test_year_zero_is_not_a_real_day(spark):
    out = transforms.with_datetime(frame(spark, [sale(date="0000-01-01"), sale(date="0001-01-01")]))
    assert [r.datetime for r in out.collect()] == [None, dt.datetime(1, 1, 1, 9, 5)]
