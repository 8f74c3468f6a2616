"""Streaming product-conflict alerts over the inbox.

Each product keeps a small piece of streaming state: the one (category, price) variant it
has shown so far, or a mark that it has already been alerted.  When a micro-batch (one
arriving file) shows a product a second variant, the product is alerted once, with that
file and the number of variants seen up to and including it, and its state shrinks to the
mark.  State lives in Spark's state store under the query checkpoint, keyed by product, so a
micro-batch only touches the products it contains and a restart resumes exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerlake.streaming.inbox import read_inbox_stream

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("alert_file_name", T.StringType()),
        T.StructField("n_variants", T.LongType()),
    ]
)

# The first variant seen (JSON text of [category, price]) and whether the product alerted.
STATE_SCHEMA = T.StructType([T.StructField("first_variant", T.StringType()), T.StructField("alerted", T.BooleanType())])


def conflict_alert_stream(stream: DataFrame) -> DataFrame:
    """Alerts from a stream of ``file_name, product_id, category, price`` rows."""

    def on_product(key, frames, state):
        import json
        import math

        import pandas as pd

        (product_id,) = key
        first, alerted = (state.get[0], state.get[1]) if state.exists else (None, False)
        if alerted:
            return
        seen = {first} if first is not None else set()
        alert_file = None
        for frame in frames:
            for category, price, file_name in zip(frame["category"], frame["price"], frame["file_name"]):
                cat = None if category is None or (isinstance(category, float) and math.isnan(category)) else category
                value = None if pd.isna(price) else repr(float(price) + 0.0)
                seen.add(json.dumps([cat, value]))
                if len(seen) >= 2 and alert_file is None:
                    alert_file = file_name
        if len(seen) >= 2:
            state.update((None, True))
            yield pd.DataFrame({"product_id": [product_id], "alert_file_name": [alert_file], "n_variants": [len(seen)]})
        elif seen:
            state.update((next(iter(seen)), False))

    rows = stream.where(F.col("product_id").isNotNull()).select("product_id", "category", "price", "file_name")
    return rows.groupBy("product_id").applyInPandasWithState(
        on_product, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_conflict_alert_stream(spark: SparkSession, root: str, out: str, checkpoint: str) -> None:
    """Process every inbox file not yet processed, one file per micro-batch, then stop."""
    alerts = conflict_alert_stream(read_inbox_stream(spark, root, 1))
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{out}/alerts")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts raised so far: ``product_id, alert_file_name, n_variants``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")
