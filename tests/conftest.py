import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "feeds",
    "feed_payloads",
    "sale_records",
    "inbox_files",
    "ingest_log",
    "loaded_rows",
]


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list:
    return [tuple(r) for r in df.collect()]


def _raw(v):
    if isinstance(v, (list, tuple)):
        return tuple(_raw(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _raw(x)) for k, x in v.items()))
    return v


def assert_same_rows(actual: list, expected: list, context: str = ""):
    """Equal as multisets; doubles equal within a relative 1e-9 (summation order may differ).

    Rows are ordered by a rounded key and then compared value by value on the raw values.
    """

    def ordered(rows):
        return [r for _, r in sorted(((tuple(_norm(x) for x in row), _raw(tuple(row))) for row in rows), key=lambda p: _key(p[0]))]

    a, e = ordered(actual), ordered(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            ok = len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
            assert ok, f"{context}: row {i} differs\n  got      {x}\n  expected {y}"


def _close(p, q):
    if isinstance(p, Decimal) and isinstance(q, Decimal):
        return p == q
    if isinstance(p, float) and isinstance(q, (float, int, Decimal)):
        return math.isclose(p, float(q), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(q, float) and isinstance(p, (int, Decimal)):
        return math.isclose(float(p), q, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(p, tuple) and isinstance(q, tuple):
        return len(p) == len(q) and all(_close(a, b) for a, b in zip(p, q))
    return p == q
