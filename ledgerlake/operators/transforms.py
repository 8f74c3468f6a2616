"""The sales transform and its steps.

Every step is a narrow ``DataFrame -> DataFrame`` function (no shuffle), so the steps fuse
into one generated-code stage, work on batch and streaming frames alike, and distribute
over ``UNION ALL``: cleaning a union of batches equals the union of the cleaned batches.
Equal rows are separate sales and are never deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import revenue as revenue_expr
from ledgerlake.functions.money import revenue_decimal as revenue_decimal_expr
from ledgerlake.functions.status import CANCELLED, kept_status
from ledgerlake.functions.validity import event_time
from ledgerlake.schemas import CLEAN_COLUMNS


def exclude_status(df: DataFrame, status: str = CANCELLED, case_sensitive: bool = False) -> DataFrame:
    """Keep rows whose status is not null and differs from ``status``.

    Case is ignored by default, which removes ``Cancelled`` as the daily job intends;
    ``case_sensitive=True`` removes only the exact text, as the legacy loader did.
    Nothing is trimmed: ``' Cancelled'`` is kept in both modes.
    """
    return df.where(kept_status("status", status, case_sensitive))


def with_revenue(df: DataFrame, decimal: bool = False, name: str = "revenue") -> DataFrame:
    """Append quantity times unit price; ``decimal=True`` gives exact ``decimal(18,2)`` money."""
    expr = revenue_decimal_expr() if decimal else revenue_expr()
    return df.withColumn(name, expr)


def with_datetime(df: DataFrame, on_error: str = "null", name: str = "datetime") -> DataFrame:
    """Append the wall-clock event time built from ``date`` and ``time``.

    ``on_error="null"`` leaves the event time null where the text is not a valid
    ``yyyy-MM-dd`` day and ``HH:mm:ss`` time.  ``on_error="raise"`` fails the job on the
    first such row instead, with a message naming the bad values.  Both behave the same
    whatever the session's time zone or ANSI setting.
    """
    ts = event_time("date", "time")
    if on_error == "null":
        return df.withColumn(name, ts)
    if on_error != "raise":
        raise ValueError("on_error must be 'null' or 'raise'")
    message = F.concat(
        F.lit("invalid event time: date="),
        F.coalesce(F.to_json(F.array(F.col("date"))), F.lit("null")),
        F.lit(" time="),
        F.coalesce(F.to_json(F.array(F.col("time"))), F.lit("null")),
        F.lit(" (a real calendar day written yyyy-MM-dd and a time written HH:mm:ss are required)"),
    )
    checked = F.when(ts.isNotNull(), ts).otherwise(F.raise_error(message).cast("timestamp_ntz"))
    # The guard sits in a filter as well as in the column, so a plan that prunes the
    # column (a count, say) still fails on invalid input.
    return df.where(checked.isNotNull()).withColumn(name, checked)


def drop_time_parts(df: DataFrame) -> DataFrame:
    """Drop the ``date`` and ``time`` text once the event time exists; absent columns are fine."""
    return df.drop("date", "time")


def clean_sales(
    df: DataFrame,
    case_sensitive: bool = False,
    decimal: bool = False,
    on_error: str = "null",
    keep: tuple = (),
) -> DataFrame:
    """The sales transform: drop cancelled sales, add revenue and event time, drop date and time.

    Output columns are ``keep`` (for example ``file_name``) followed by ``category, price,
    product_id, quantity, seller_id, status, revenue, datetime``.
    """
    out = exclude_status(df, case_sensitive=case_sensitive)
    out = with_revenue(out, decimal=decimal)
    out = with_datetime(out, on_error=on_error)
    out = drop_time_parts(out)
    return out.select(*keep, *CLEAN_COLUMNS)


def sales_facts(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Cleaned sales with ``sale_day``, the calendar day of the event time, for reporting.

    Columns: ``keep``, the cleaned columns and ``sale_day`` (null when the event time is).
    """
    return clean_sales(df, keep=keep).withColumn("sale_day", F.to_date("datetime"))
