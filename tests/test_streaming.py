"""Structured Streaming jobs on a small inbox built here (made-up sales)."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerlake.operators.transforms import clean_sales
from ledgerlake.sources.json_files import read_json


def sale(time, price=10.0, status="Shipped", date="2025-07-01", seller=1):
    return {"seller_id": seller, "product_id": 5, "category": "Pets", "quantity": 1, "price": price,
            "status": status, "date": date, "time": time}


FILES = [
    ("inbox/feed=1/date=2025-07-01/batch-1.jsonl", [sale("10:00:00"), sale("10:00:00"), sale("11:30:00", status="Cancelled")]),
    ("inbox/feed=1/date=2025-07-01/batch-2.jsonl", [sale("20:00:00", 5.0), sale("bad", 1.0)]),
    ("inbox/feed=2/date=2025-07-01/batch-3.jsonl", [sale("17:30:00", 7.0), sale("18:10:00", 1.0), sale("23:59:59", None)]),
    ("inbox/feed=2/date=2025-07-01/batch-3.retry1.jsonl", []),
    ("inbox/feed=3/date=2025-07-02/batch-4.jsonl", [sale("01:00:00", 2.0, date="2025-07-02"), sale("16:00:00", 3.0)]),
]


def build_inbox(root, files, start=0):
    for i, (name, rows) in enumerate(files, start=start):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.writelines(json.dumps(r) + "\n" for r in rows)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def batch_clean(spark, root):
    records = read_json(spark, root, multi_line=False, glob="*.jsonl")
    return sorted((tuple(r) for r in clean_sales(records).collect()), key=str)


def simulate_hourly(files, delay=dt.timedelta(hours=2)):
    """The watermark rule, file by file: drop a sale whose hour window ends at or before it."""
    watermark, seen_max, windows, dropped = None, None, {}, 0
    for _, rows in files:
        batch_max = None
        for r in rows:
            if r["status"] == "Cancelled":
                continue
            try:
                ts = dt.datetime.strptime(f"{r['date']} {r['time']}", "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            batch_max = ts if batch_max is None else max(batch_max, ts)
            start = ts.replace(minute=0, second=0)
            if watermark is not None and start + dt.timedelta(hours=1) <= watermark:
                dropped += 1
                continue
            n, rev = windows.get(start, (0, None))
            price = r["price"]
            windows[start] = (n + 1, rev if price is None else (rev or 0.0) + price * r["quantity"])
        if batch_max is not None:
            seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
            watermark = seen_max - delay
    return windows, dropped


def test_conflict_alert_stream_equals_the_batch_result(spark, scratch):
    from ledgerlake.operators.quality import conflict_alerts
    from ledgerlake.streaming import alerts

    def v(category, price, product=5):
        return {"seller_id": 1, "product_id": product, "category": category, "quantity": 1, "price": price,
                "status": "Cancelled", "date": "2025-07-01", "time": "10:00:00"}

    files = [
        ("inbox/a.jsonl", [v("Pets", 1.0), v("Pets", 1.0), v("Books", 2.0, product=6)]),
        ("inbox/b.jsonl", [v("Pets", 1.0), v(None, 2.0, product=6), v("Books", 2.0, product=6)]),
        ("inbox/c.jsonl", [v("Pets", 1.5), v("pets", 1.0), v(None, 2.0, product=6)]),
        ("inbox/d.jsonl", [v("Pets", 9.0), v("Toys", None, product=7), v("Toys", None, product=7)]),
    ]
    root = f"{scratch}/in"
    build_inbox(root, files[:2])
    alerts.run_conflict_alert_stream(spark, root, f"{scratch}/out", f"{scratch}/ckpt")
    build_inbox(root, files[2:], start=2)
    alerts.run_conflict_alert_stream(spark, root, f"{scratch}/out", f"{scratch}/ckpt")
    streamed = sorted(tuple(r) for r in alerts.read_alerts(spark, f"{scratch}/out").collect())
    records = read_json(spark, root, multi_line=False, glob="*.jsonl").withColumn(
        "file_name", F.regexp_extract("_metadata.file_path", r"(inbox/[^/]+)$", 1)
    )
    listing = spark.createDataFrame(
        [(name, dt.datetime(2025, 7, 1, i)) for i, (name, _) in enumerate(files)], "file_name string, arrived_at timestamp_ntz"
    )
    batch = sorted(tuple(r) for r in conflict_alerts(records, listing).collect())
    assert streamed == batch == [(5, "inbox/c.jsonl", 3), (6, "inbox/b.jsonl", 2)]
