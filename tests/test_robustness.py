"""Inputs that once lost, doubled or misread rows, with literal results."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerlake.operators.analytics import monthly_revenue_growth
from ledgerlake.operators.audits import file_fingerprints
from ledgerlake.operators.payloads import classify_payloads
from ledgerlake.schemas import SALE_SCHEMA
from ledgerlake.sinks.files import read_csv, write_csv

T0 = dt.datetime(2025, 7, 1, 6)


def test_text_that_looks_like_the_null_mark_survives_staging(spark, scratch):
    rows = [("\\N",), ("\\\\N",), ("N",), ("\\N ",), ("",), (None,)]
    write_csv(spark.createDataFrame(rows, "a string"), f"{scratch}/staged")
    assert sorted(map(str, read_csv(spark, f"{scratch}/staged").collect())) == sorted(
        map(str, spark.createDataFrame(rows, "a string").collect())
    )


def test_a_value_in_another_field_gives_another_fingerprint(spark):
    def row(name, seller, product):
        return (name, seller, product, "Books", 1, 2.0, "Shipped", "2025-07-01", "10:00:00")

    schema = "file_name string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALE_SCHEMA.fields)
    found = file_fingerprints(spark.createDataFrame([row("a", None, 5), row("b", 5, None), row("c", 5, None)], schema))
    prints = {r["file_name"]: (r["fp1"], r["fp2"]) for r in found.collect()}
    assert prints["a"] != prints["b"] == prints["c"]


def response(number, body):
    return (number, 1, "u", T0.date(), T0, 200, body)


def test_growth_compares_with_the_month_before_only(spark):
    facts = [(dt.date(2025, 7, 3), 10.0), (dt.date(2025, 8, 1), 15.0), (dt.date(2025, 10, 1), 5.0), (None, 9.0)]
    found = monthly_revenue_growth(spark.createDataFrame(facts, "sale_day date, revenue double"))
    assert [(r["month"].month, r["prev_revenue"], r["growth"]) for r in found.orderBy("month").collect()] == [
        (7, None, None), (8, 10.0, 0.5), (10, None, None)
    ]
    assert found.where(F.col("month").isNull()).count() == 0
