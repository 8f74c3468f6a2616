"""Operators that repair sales which were stored twice, left incomplete or changed later.

None of them guesses at a sale that was never delivered: values are filled only from the same
product's other sales, broken responses give only their intact elements, and equal sales stay
separate sales.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.contract import DEFAULT_CONTRACT, FeedContract
from ledgerlake.functions.json_values import FIELD_KINDS, typed_sale
from ledgerlake.functions.validity import valid_day
from ledgerlake.operators.payloads import BATCH_KEY
from ledgerlake.schemas import SALE_FIELDS, SALE_SCHEMA

# Copies of a row that are made from one array.
COPIES_AT_ONCE = 4096


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    Copies are made in two steps, so no array grows with the number of copies of one row.
    """
    blocks = F.sequence(F.lit(0), F.floor((F.col(times) - 1) / COPIES_AT_ONCE).cast("int"))
    left = F.col(times) - F.col("_block") * F.lit(COPIES_AT_ONCE)
    copies = F.sequence(F.lit(1), F.least(F.lit(COPIES_AT_ONCE), left).cast("int"))
    blocked = df.where(F.col(times) > 0).withColumn("_block", F.explode(blocks))
    return blocked.withColumn("_copy", F.explode(copies)).drop(times, "_block", "_copy")


def count_rows_by_day(target: DataFrame) -> DataFrame:
    """The distinct rows of the all-text target with their number ``n`` and their ``day``."""
    day = valid_day(F.substring("datetime", 1, 10))
    return target.groupBy(*target.columns).agg(F.count(F.lit(1)).alias("n")).withColumn("day", day)


def days_appended_twice(counted: DataFrame) -> DataFrame:
    """Days of which more than half of the distinct rows occur an even number of times."""
    even = F.count_if(F.col("n") % 2 == 0)
    per_day = counted.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("n").alias("n_rows"), even.alias("n_even")
    )
    return per_day.where(F.col("n_even") * 2 > F.col("n_distinct"))


def undo_second_append(counted: DataFrame, days: DataFrame) -> DataFrame:
    """The target's rows with each row of ``days`` kept half as often, rounded up."""
    marked = counted.join(days.select("day", F.lit(True).alias("twice")), "day", "left")
    kept = F.when(F.col("twice"), F.ceil(F.col("n") / 2)).otherwise(F.col("n"))
    return repeat_rows(marked.withColumn("n", kept.cast("bigint")).drop("twice", "day"), "n")


def _most_frequent(counts: DataFrame, value: str, valid: Column) -> DataFrame:
    """Per product and date, the most frequent valid ``value``; of equally frequent ones the greatest."""
    per_value = counts.where(valid).groupBy("product_id", "date", value).agg(F.sum("n").alias("n"))
    best = F.max(F.struct("n", value)).getField(value)
    return per_value.groupBy("product_id", "date").agg(best.alias(value))


def fill_gaps(records: DataFrame, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """Fill missing or invalid prices and categories from the same product's other sales.

    The value comes from the sale's own date, else the nearest earlier date that has one, else
    the nearest later one.  A sale without a product or a real date stays as it is, as does one
    whose product never shows a valid value.  ``price_filled`` and ``category_filled`` mark what
    was replaced.

    Values are found among counts per product and date, and only the sales with a gap are
    joined with them.
    """
    price_ok = F.coalesce(F.col("price").between(*contract.price), F.lit(False))
    category_ok = F.coalesce(F.col("category").isin(*contract.categories), F.lit(False))
    placed = F.col("product_id").isNotNull() & valid_day("date").isNotNull()
    gap = F.coalesce(placed, F.lit(False)) & ~(price_ok & category_ok)

    counts = records.where(placed).groupBy("product_id", "date", "price", "category").agg(F.count(F.lit(1)).alias("n"))
    wanted = counts.where(~(price_ok & category_ok)).select("product_id", "date").distinct().withColumn("wanted", F.lit(True))
    known = wanted.unionByName(_most_frequent(counts, "price", price_ok), allowMissingColumns=True).unionByName(
        _most_frequent(counts, "category", category_ok), allowMissingColumns=True
    )
    # Rows of one date are peers, so each window ends with the sale's own date.
    until = Window.partitionBy("product_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.partitionBy("product_id").orderBy(F.desc("date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def nearest(value: str) -> Column:
        return F.coalesce(F.last(value, ignorenulls=True).over(until), F.last(value, ignorenulls=True).over(since))

    found = known.select("product_id", "date", "wanted", nearest("price").alias("_price"), nearest("category").alias("_category"))
    found = found.where("wanted").drop("wanted")

    price_filled = ~price_ok & F.col("_price").isNotNull()
    category_filled = ~category_ok & F.col("_category").isNotNull()
    filled = records.where(gap).join(found, ["product_id", "date"], "left").withColumns(
        {
            "price_filled": price_filled,
            "category_filled": category_filled,
            "price": F.when(price_filled, F.col("_price")).otherwise(F.col("price")),
            "category": F.when(category_filled, F.col("_category")).otherwise(F.col("category")),
        }
    )
    whole = records.where(~gap).withColumns({"price_filled": F.lit(False), "category_filled": F.lit(False)})
    columns = [*records.columns, "price_filled", "category_filled"]
    return whole.select(columns).unionByName(filled.select(columns))


def count_sales(usable: DataFrame) -> DataFrame:
    """The distinct sales of each usable response with their number ``n``.

    A response without sales keeps one row with ``n`` 0, so it still counts as a response.
    """
    keys = [*BATCH_KEY, "fetched_at", "payload_id"]
    rows = usable.select(*keys, F.explode_outer("elements").alias("e"))
    typed = rows.select(*keys, *typed_sale(F.col("e")), F.col("e").isNotNull().cast("int").alias("one"))
    return typed.groupBy(*keys, *SALE_FIELDS).agg(F.sum("one").alias("n"))


def changes_between_fetches(counted: DataFrame) -> DataFrame:
    """What each response adds to and removes from the one before it for the same batch.

    ``counted`` comes from ``count_sales``.  Every count is set against the next response's, so
    the sales are added up once and no two responses are joined.
    """
    order = Window.partitionBy(*BATCH_KEY).orderBy("fetched_at", "payload_id")
    fetches = counted.select(*BATCH_KEY, "fetched_at", "payload_id").distinct().select(
        *BATCH_KEY,
        "payload_id",
        F.lag("payload_id").over(order).alias("previous_payload_id"),
        F.lead("payload_id").over(order).alias("next_payload_id"),
    )
    fetches = fetches.where(F.col("previous_payload_id").isNotNull() | F.col("next_payload_id").isNotNull())
    own = F.when(F.col("previous_payload_id").isNotNull(), F.struct("payload_id", F.col("previous_payload_id").alias("previous"), F.col("n").alias("change")))
    against = F.when(
        F.col("next_payload_id").isNotNull(),
        F.struct(F.col("next_payload_id").alias("payload_id"), F.col("payload_id").alias("previous"), (-F.col("n")).alias("change")),
    )
    signed = counted.where(F.col("n") > 0).drop("fetched_at", *BATCH_KEY).join(fetches, "payload_id").select(
        *BATCH_KEY, *SALE_FIELDS, F.inline(F.array_compact(F.array(own, against)))
    )
    total = signed.groupBy(*BATCH_KEY, "payload_id", "previous", *SALE_FIELDS).agg(F.sum("change").alias("change"))
    return total.where(F.col("change") != 0).select(
        "feed_id",
        F.col("requested_for").alias("batch_date"),
        "payload_id",
        F.col("previous").alias("previous_payload_id"),
        F.when(F.col("change") > 0, "added").otherwise("removed").alias("change"),
        *SALE_FIELDS,
        F.abs("change").alias("n_sales"),
    )


def _refuse(text: str):
    raise ValueError(f"{text} is not JSON")


def _whole_number(text: str):
    # Longer numbers than this do not fit 64 bits.
    return int(text) if len(text) <= 20 else float(text)


def complete_elements(body: str):
    """(position, text, value) of each element that a JSON array holds before it breaks off."""
    decoder = json.JSONDecoder(parse_constant=_refuse, parse_int=_whole_number)

    def skip_space(at: int) -> int:
        while at < len(body) and body[at] in " \t\r\n":
            at += 1
        return at

    at = skip_space(0)
    separator = "["
    position = 0
    while body.startswith(separator, at):
        start = skip_space(at + 1)
        try:
            value, end = decoder.raw_decode(body, start)
        except (ValueError, RecursionError):
            return
        if end == len(body) and isinstance(value, (int, float)):
            return  # more digits may have followed
        yield position, body[start:end], value
        at, separator, position = skip_space(end), ",", position + 1


def _has_kind(value, kind: str) -> bool:
    if value is None:
        return True
    if kind == "string":
        return isinstance(value, str)
    if isinstance(value, bool):
        return False
    if kind == "integer":
        return isinstance(value, int) and -(2**63) <= value < 2**63
    return isinstance(value, (int, float))


def _storable(value):
    """Text with half of a surrogate pair, which JSON can spell but UTF-8 cannot, gets a ``?``."""
    return value.encode("utf-8", "replace").decode("utf-8") if isinstance(value, str) else value


SALVAGED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("requested_for", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("intact", T.BooleanType()),
        T.StructField("element", T.StringType()),
        *SALE_SCHEMA.fields,
    ]
)


def salvage_elements(responses: DataFrame) -> DataFrame:
    """Every complete element of bodies that are not valid as a whole.

    ``intact`` marks objects whose sale fields all have their declared JSON type; other
    elements carry their text in ``element`` instead of sale fields.  Spark's JSON parser gives
    nothing for a body that breaks off, so these bodies are read in Python, one at a time.
    """
    columns = ["feed_id", "requested_for", "fetched_at", "payload_id"]

    def read(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(SALVAGED_SCHEMA)
        for batch in batches:
            for response in batch.to_pylist():
                head = {name: response[name] for name in columns}
                rows = []
                for position, text, value in complete_elements(response["body"]):
                    intact = isinstance(value, dict) and all(_has_kind(value.get(f), kind) for f, kind in FIELD_KINDS.items())
                    sale = {f: _storable(value.get(f)) for f in SALE_FIELDS} if intact else {"element": _storable(text)}
                    if sale.get("price") is not None:
                        sale["price"] = float(sale["price"])
                    rows.append({**head, "position": position, "intact": intact, **sale})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    wanted = responses.select("feed_id", "requested_for", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "payload_id", "body")
    return wanted.where(F.col("body").isNotNull()).mapInArrow(read, SALVAGED_SCHEMA)
