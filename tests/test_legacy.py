"""Typing the legacy all-text target, on rows built here."""

import datetime as dt

from ledgerlake.operators.legacy import retype_legacy
from ledgerlake.schemas import TEXT_TARGET_SCHEMA


def test_retype_parses_numbers_strictly_and_recovers_the_wall_clock(spark):
    rows = [
        ("Books", "20.25", "12", "2", "7", "Shipped", "40.5", "2025-05-01T20:01:41.000+02:00"),
        ("Books", "0.1", "12.0", "3", " 7", "Pending", "0.30000000000000004", "2025-05-01T22:22:53.000Z"),
        (None, "x", "1e3", "", "0x1F", None, None, None),
        ("Pets", "3.57", "+5", "-1", "07", "Cancelled", "-3.57", "2025-05-01T06:37:11.5"),
        ("Pets", "3.57", "5", "1", "7", "Shipped", "3.57", "2025-05-01 06:37:11"),
        ("Pets", "3.57", "5", "1", "7", "Shipped", "3.57", "2025-02-30T06:37:11Z"),
    ]
    out = retype_legacy(spark.createDataFrame(rows + rows[:1], TEXT_TARGET_SCHEMA)).collect()
    assert len(out) == 7
    got = [tuple(r) for r in out]
    assert got[0] == ("Books", 20.25, 12, 2, 7, "Shipped", 40.5, dt.datetime(2025, 5, 1, 20, 1, 41))
    assert got[1] == ("Books", 0.1, None, 3, 7, "Pending", 0.30000000000000004, dt.datetime(2025, 5, 1, 22, 22, 53))
    assert got[2] == (None, None, None, None, None, None, None, None)
    assert got[3] == ("Pets", 3.57, 5, -1, 7, "Cancelled", -3.57, dt.datetime(2025, 5, 1, 6, 37, 11, 500000))
    assert got[4][-1] is None and got[5][-1] is None
    assert got[6] == got[0]
