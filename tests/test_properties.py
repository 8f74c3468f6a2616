"""Generated inputs checked against brute-force Python versions of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions.validity import event_time, valid_day, valid_time

DIGIT = st.sampled_from("0123456789")
PIECES = st.one_of(
    st.text(DIGIT, min_size=1, max_size=4),
    st.sampled_from(["-", ":", " ", "/", ".", "T", "\n", "\t", "٣"]),
)


def fuzzy(template):
    near = st.builds(lambda parts: "".join(parts), st.lists(PIECES, min_size=1, max_size=8))
    exact = st.builds(
        lambda *nums: template.format(*nums),
        *[st.integers(0, 9999 if i == 0 and "{0:04d}" in template else 99) for i in range(3)],
    )
    return st.one_of(st.none(), near, exact)


DATES = fuzzy("{0:04d}-{1:02d}-{2:02d}")
TIMES = fuzzy("{0:02d}:{1:02d}:{2:02d}")


def python_event_time(date, time):
    if date is None or time is None:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) or not re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", time):
        return None
    try:
        return dt.datetime.strptime(f"{date} {time}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=30, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(DATES, TIMES), min_size=1, max_size=40))
def test_event_time_matches_strict_python_parsing(spark, pairs):
    df = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(pairs)], "i int, date string, time string")
    got = {
        r.i: (r.ts, r.day, r.ok)
        for r in df.select("i", event_time().alias("ts"), valid_day().alias("day"), valid_time().alias("ok")).collect()
    }
    for i, (d, t) in enumerate(pairs):
        want = python_event_time(d, t)
        if d is not None and python_event_time(d, "00:00:00") is not None and want is None and t is not None:
            assert not got[i][2]
        assert got[i][0] == want, (d, t)
        if d is not None:
            want_day = python_event_time(d, "00:00:00")
            assert got[i][1] == (want_day.date() if want_day else None), d


def python_violations(r):
    """The feed contract, written out in plain Python."""
    cats = {"Garden", "Kitchen", "Books", "Sports", "Beauty", "Office", "Pets", "Décor"}
    out = []
    if r["seller_id"] is None or not 1 <= r["seller_id"] <= 5000:
        out.append("seller_id")
    if r["product_id"] is None or not 1 <= r["product_id"] <= 20000:
        out.append("product_id")
    if r["category"] not in cats:
        out.append("category")
    if r["quantity"] is None or not 1 <= r["quantity"] <= 10:
        out.append("quantity")
    if r["price"] is None or not 0.01 <= r["price"] <= 10000:
        out.append("price")
    if r["status"] not in {"Pending", "Shipped", "Delivered", "Cancelled"}:
        out.append("status")
    if python_event_time(r["date"], "00:00:00") is None:
        out.append("date")
    if r["time"] is None or python_event_time("2000-01-01", r["time"]) is None:
        out.append("time")
    return out


RECORDS = st.fixed_dictionaries(
    {
        "seller_id": st.one_of(st.none(), st.integers(-2, 5002)),
        "product_id": st.one_of(st.none(), st.integers(-2, 20002)),
        "category": st.one_of(st.none(), st.sampled_from(["Garden", "garden", " Pets", "Décor", "Décor", "", "Toys"])),
        "quantity": st.one_of(st.none(), st.integers(-1, 12)),
        "price": st.one_of(st.none(), st.sampled_from([0.0, 0.009, 0.01, 9999.99, 10000.0, 10000.01, -1.0])),
        "status": st.one_of(st.none(), st.sampled_from(["Pending", "cancelled", "Cancelled ", "Delivered", "SHIPPED"])),
        "date": DATES,
        "time": TIMES,
    }
)


@settings(max_examples=20, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORDS, min_size=1, max_size=30))
def test_contract_check_matches_plain_python_rules(spark, records):
    from ledgerlake.operators.quality import check_contract
    from ledgerlake.schemas import SALE_FIELDS, SALE_SCHEMA

    df = spark.createDataFrame([tuple(r[f] for f in SALE_FIELDS) for r in records], SALE_SCHEMA)
    got = [list(r.violations) for r in check_contract(df).collect()]
    assert sorted(map(tuple, got)) == sorted(tuple(python_violations(r)) for r in records)
