"""Alerts for feeds that deliver nothing for too long.

A file that does not come is no event, so every feed has a timer in the stream's state: it is set
anew by each delivery and goes off when the clock of the stream passes it.  The clock is the latest
arrival of any feed (the watermark), so alerts depend on the deliveries and not on when the
stream runs.  State and timers are checkpointed: a restart neither loses nor repeats an alert.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

#: What the watched folder holds: deliveries, and for each watched feed a row with ``starts_at``.
DELIVERY_SCHEMA = "feed_id long, arrived_at timestamp_ntz, starts_at timestamp_ntz"
ALERT_SCHEMA = "feed_id long, silent_since timestamp_ntz, due_at timestamp_ntz"
#: The beginning of the feed's silence in microseconds, and whether it has been reported.
STATE_SCHEMA = "since long, reported boolean"

SILENCE_HOURS = 48
#: The watermark stays this far behind the clock, since rows that only equal it count as late.
SLACK_MS = 1000


def _instant(wall_clock: Column) -> Column:
    """A wall-clock time as if in UTC, whatever the session's zone."""
    return F.concat(wall_clock.cast("string"), F.lit("Z")).cast("timestamp")


def watch_feeds(feeds: DataFrame, first_arrival, folder: str) -> None:
    """Have the active ``feeds`` watched from ``first_arrival`` on, or from the day they were added.

    Must come before the deliveries that are to be watched.
    """
    begin = F.lit(str(first_arrival)).cast("timestamp_ntz")
    starts = F.greatest(begin, F.col("added_on").cast("timestamp_ntz")).alias("starts_at")
    feeds.where("active").select("feed_id", begin.alias("arrived_at"), starts).coalesce(1).write.mode("append").parquet(folder)


def add_deliveries(files: DataFrame, folder: str) -> None:
    """Add delivered files (``feed_id, arrived_at``) to the watched folder."""
    rows = files.select("feed_id", F.col("arrived_at").cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz").alias("starts_at"))
    rows.write.mode("append").parquet(folder)


def silence_alerts(deliveries: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Alerts from a stream of ``DELIVERY_SCHEMA``; feeds without a start are not watched."""
    allowed = hours * 3_600_000_000

    def on_feed(key, frames, state):
        import pandas as pd

        since, reported = state.get if state.exists else (None, False)
        silences = []
        if state.hasTimedOut:
            silences.append(since)
            reported = True
        else:
            rows = pd.concat(list(frames))
            starts = rows["starts"].dropna()
            if since is None and len(starts):
                since = int(starts.min())
            if since is None:
                return
            for arrived in sorted(set(rows.loc[rows["starts"].isna(), "arrived"].astype("int64"))):
                if arrived > since:
                    if not reported and arrived - since > allowed:
                        silences.append(since)
                    since, reported = arrived, False
        state.update((since, reported))
        if not reported:
            state.setTimeoutTimestamp(max((since + allowed) // 1000 - SLACK_MS, state.getCurrentWatermarkMs() + 1))
        if silences:
            begin = pd.to_datetime(pd.Series(silences), unit="us")
            yield pd.DataFrame({"feed_id": key[0], "silent_since": begin, "due_at": begin + pd.Timedelta(hours=hours)})

    timed = deliveries.select(
        "feed_id",
        _instant(F.col("arrived_at")).alias("clock"),
        F.unix_micros(_instant(F.col("arrived_at"))).alias("arrived"),
        F.unix_micros(_instant(F.col("starts_at"))).alias("starts"),
    ).withWatermark("clock", f"{SLACK_MS} milliseconds")
    return timed.groupBy("feed_id").applyInPandasWithState(
        on_feed, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def run_silence_alerts(spark: SparkSession, folder: str, out: str, checkpoint: str) -> None:
    """Take up all deliveries not seen yet, write the alerts they cause to ``out``, then stop."""
    alerts = silence_alerts(spark.readStream.schema(DELIVERY_SCHEMA).parquet(folder))
    writer = alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()


def read_silence_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


SILENT_FEED_ALERTS_SQL = """
WITH starts AS (SELECT feed_id, greatest((SELECT min(arrived_at) FROM inbox_files), CAST(added_on AS TIMESTAMP)) AS start FROM feeds WHERE active),
s AS (SELECT feed_id, start AS since FROM starts
      UNION SELECT feed_id, arrived_at FROM inbox_files JOIN starts USING (feed_id) WHERE arrived_at >= start),
n AS (SELECT *, lead(since) OVER (PARTITION BY feed_id ORDER BY since) AS next FROM s)
SELECT feed_id, since AS silent_since, since + INTERVAL 48 HOUR AS due_at FROM n
WHERE coalesce(next > since + INTERVAL 48 HOUR, true) AND since + INTERVAL 48 HOUR < (SELECT max(arrived_at) FROM inbox_files)
"""
