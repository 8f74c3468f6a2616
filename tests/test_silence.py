"""Alerts for silent feeds, with restarts between any two deliveries (made-up feeds)."""

import datetime as dt

import pytest

from ledgerlake.streaming import silence

START = dt.datetime(2025, 3, 28, 6)  # the clocks change in many zones two days later


def at(hours):
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("runs", [1, 4])
def test_each_silence_is_reported_once(spark, scratch, runs):
    feeds = [(1, True, dt.date(2025, 1, 1)), (2, True, dt.date(2025, 1, 1)), (3, False, dt.date(2025, 1, 1)), (4, True, dt.date(2025, 3, 31))]
    files = [(1, at(0)), (1, at(48)), (3, at(50)), (4, at(60)), (1, at(97)), (1, at(97)), (4, at(100)), (1, at(140)), (4, at(148)), (1, at(148))]
    silence.watch_feeds(spark.createDataFrame(feeds, "feed_id long, active boolean, added_on date"), START, f"{scratch}/in")
    for run in range(runs):
        part = files[len(files) * run // runs : len(files) * (run + 1) // runs]
        silence.add_deliveries(spark.createDataFrame(part, "feed_id long, arrived_at timestamp_ntz"), f"{scratch}/in")
        for _ in range(2):
            silence.run_silence_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
    found = sorted(map(tuple, silence.read_silence_alerts(spark, f"{scratch}/out").collect()))
    # Exactly 48 hours are in time; feed 2 never delivers; feed 4 is watched from its first day on.
    assert found == [(1, at(48), at(96)), (2, at(0), at(48))]
