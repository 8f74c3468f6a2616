"""The legacy all-text target table and how to type it.

The first loader read its staged CSV back without a schema, so every column of the target
holds text: numbers as decimal text, revenue as unrounded double text and the event time as
``yyyy-MM-ddTHH:mm:ss.SSS`` followed by the writer's zone offset (``+02:00`` or ``Z``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import CLEAN_COLUMNS

# yyyy-MM-ddTHH:mm:ss with an optional fraction, then an optional Z or +hh:mm / -hh:mm offset.
LEGACY_DATETIME_PATTERN = r"^((?:[0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def wall_clock_from_text(text="datetime"):
    """The local date and time written in the text, offset dropped, as ``timestamp_ntz``."""
    t = F.col(text) if isinstance(text, str) else text
    day = F.regexp_extract(t, LEGACY_DATETIME_PATTERN, 1)
    clock = F.regexp_extract(t, LEGACY_DATETIME_PATTERN, 2)
    return F.when(t.rlike(LEGACY_DATETIME_PATTERN), F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz"))


def retype_legacy(target: DataFrame) -> DataFrame:
    """Type the all-text target: numbers parsed (null when unparseable), wall clock recovered.

    One output row per input row; repeats are kept and revenue is not recomputed.
    """
    return target.select(
        F.col("category"),
        F.col("price").try_cast("double").alias("price"),
        F.col("product_id").try_cast("bigint").alias("product_id"),
        F.col("quantity").try_cast("bigint").alias("quantity"),
        F.col("seller_id").try_cast("bigint").alias("seller_id"),
        F.col("status"),
        F.col("revenue").try_cast("double").alias("revenue"),
        wall_clock_from_text("datetime").alias("datetime"),
    ).select(*CLEAN_COLUMNS)


def as_text_target(cleaned: DataFrame) -> DataFrame:
    """Cleaned sales as the all-text target stores them (every column cast to string)."""
    return cleaned.select(*[F.col(c).cast("string").alias(c) for c in CLEAN_COLUMNS])
