"""Revenue reports over cleaned sales.

Inputs are ``sales_facts`` frames (cleaned sales with ``sale_day``).  Every report first
aggregates with Spark's partial (map-side) aggregation, so a product or seller holding a
large share of the rows adds one row per task to the shuffle, not one row per sale.
Windows only ever run over already aggregated rows (days per seller, sellers per day,
variants per product), whose size is bounded by the key domains, never by the sale count.
Joins with file listings happen after aggregation to one row per file and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.status import cancelled, kept_status
from ledgerlake.functions.validity import valid_day


def sales_measures() -> list:
    """The three standard measures: sales count, units and revenue."""
    return [
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    ]


def _by_file_then(facts: DataFrame, files: DataFrame, keys: list) -> DataFrame:
    """Aggregate sales to (file, keys), attach the file's feed, and re-aggregate by (feed, keys).

    The pre-aggregation shrinks the join input to one row per file and key, so the listing
    join is small whatever the sales volume.
    """
    per_file = facts.groupBy("file_name", *keys).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    feed_of = files.select("file_name", "feed_id")
    return per_file.join(feed_of, "file_name").groupBy("feed_id", *keys).agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def daily_revenue_by_feed(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Sales count, units and revenue per delivering feed and sale day."""
    dated = facts.where(F.col("sale_day").isNotNull())
    return _by_file_then(dated, files, ["sale_day"]).select("feed_id", "sale_day", "n_sales", "units", "revenue")


def daily_revenue_by_category(facts: DataFrame) -> DataFrame:
    """Sales count, units and revenue per sale day and exact category text."""
    return facts.where(F.col("sale_day").isNotNull()).groupBy("sale_day", "category").agg(*sales_measures())


def seller_daily_revenue(facts: DataFrame) -> DataFrame:
    """Sales count, units and revenue per seller and sale day."""
    return (
        facts.where(F.col("sale_day").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("seller_id", "sale_day")
        .agg(*sales_measures())
    )


def top_products_by_revenue(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties broken by the smaller product id.

    The top-k is taken per partition and merged (``TakeOrderedAndProject``), so only ``k``
    rows per task reach the final step.
    """
    per_product = (
        facts.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
        .where(F.col("revenue").isNotNull())
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())).cast("int")
    )
    return ranked.select("rank", "product_id", "revenue", "n_sales")


def _seller_day_revenue(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("sale_day").isNotNull() & F.col("seller_id").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("seller_id", "sale_day")
        .agg(F.sum("revenue").alias("revenue"))
    )


def seller_revenue_rank_by_day(facts: DataFrame, top: int = 3) -> DataFrame:
    """Per day, the sellers ranked 1 to ``top`` by revenue; ties share a rank."""
    per = _seller_day_revenue(facts)
    w = Window.partitionBy("sale_day").orderBy(F.col("revenue").desc())
    return (
        per.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("sale_day", "seller_id", "revenue", "rank")
    )


def running_revenue_by_seller(facts: DataFrame) -> DataFrame:
    """Each seller's revenue per day and the running total up to and including that day."""
    per = _seller_day_revenue(facts).withColumnRenamed("revenue", "day_revenue")
    w = Window.partitionBy("seller_id").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative_revenue", F.sum("day_revenue").over(w)).select(
        "seller_id", "sale_day", "day_revenue", "cumulative_revenue"
    )


def category_revenue_share(facts: DataFrame) -> DataFrame:
    """Each category's revenue and its share of the day's total revenue."""
    per = (
        facts.where(F.col("sale_day").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("sale_day", "category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    day_total = F.sum("revenue").over(Window.partitionBy("sale_day"))
    share = F.when(day_total != 0, F.col("revenue") / day_total)
    return per.select("sale_day", "category", "revenue", share.alias("share"))


def hourly_sales_profile(facts: DataFrame) -> DataFrame:
    """Sales, units and revenue by wall-clock hour of the day over the whole history."""
    return (
        facts.where(F.col("datetime").isNotNull())
        .groupBy(F.hour("datetime").cast("int").alias("hour"))
        .agg(*sales_measures())
    )


def revenue_rollup_feed_category(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Revenue per (feed, category), per feed and overall, marked by ``level``.

    ``grouping_id`` tells subtotal rows from a genuine null category.
    """
    per = _by_file_then(facts, files, ["category"])
    rolled = per.rollup("feed_id", "category").agg(
        F.grouping_id().alias("gid"),
        F.sum("n_sales").alias("n_sales"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, "feed_category").when(F.col("gid") == 1, "feed").otherwise("all")
    return rolled.select(level.alias("level"), "feed_id", "category", "n_sales", "units", "revenue")


def cancellation_rate_by_seller(records: DataFrame) -> DataFrame:
    """Share of each seller's orders whose status is cancelled, ignoring case (untrimmed)."""
    return (
        records.where(F.col("seller_id").isNotNull() & F.col("status").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(cancelled("status")).alias("n_cancelled"))
        .withColumn("rate", F.col("n_cancelled") / F.col("n_orders"))
    )


def monthly_revenue_growth(facts: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the growth against it."""
    monthly = (
        facts.where(F.col("sale_day").isNotNull())
        .groupBy(F.trunc("sale_day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("revenue").alias("revenue"))
    )
    # One row per month: the window without a partition orders a handful of rows.
    before = F.lag(F.struct("month", "revenue")).over(Window.orderBy("month"))
    adjacent = F.add_months("before.month", 1) == F.col("month")
    out = monthly.withColumn("before", before).withColumn("prev_revenue", F.when(adjacent, F.col("before.revenue")))
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0), F.col("revenue") / F.col("prev_revenue") - 1)
    return out.select("month", "n_sales", "revenue", "prev_revenue", growth.alias("growth"))


def file_batch_summary(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: rows received, rows the clean step keeps, cancelled rows, revenue.

    Files without rows appear with zero counts and null revenue.
    """
    kept = kept_status("status")
    per_file = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(cancelled("status")).alias("n_cancelled"),
        F.sum(F.when(kept, F.col("quantity") * F.col("price"))).alias("revenue"),
    )
    return files.select("file_name", "feed_id", "batch_date").join(per_file, "file_name", "left").select(
        "file_name",
        "feed_id",
        "batch_date",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
        F.coalesce("n_cancelled", F.lit(0)).alias("n_cancelled"),
        "revenue",
    )


def product_dimension(records: DataFrame) -> DataFrame:
    """Current category and price of each product, with its first and last sale day.

    The current values come from the latest row by event time; ties go to the greater price
    and then the greater category (nulls lowest).  Rows are first reduced to one row per
    (product, category, price) variant with a hash aggregate over timestamps; since all rows
    of a variant share its price and category, the latest row of the product is the latest
    of its variants, which a ``max`` over a struct then picks from a handful of rows.
    """
    from ledgerlake.functions.validity import event_time

    rows = records.where(F.col("product_id").isNotNull()).withColumn("datetime", event_time())
    rows = rows.where(F.col("datetime").isNotNull())
    variants = rows.groupBy("product_id", "category", "price").agg(
        F.max("datetime").alias("last_ts"), F.min("datetime").alias("first_ts")
    )
    latest = F.max(F.struct("last_ts", "price", "category")).alias("latest")
    agg = variants.groupBy("product_id").agg(latest, F.min("first_ts").alias("first_ts"))
    return agg.select(
        "product_id",
        F.col("latest.category").alias("category"),
        F.col("latest.price").alias("price"),
        F.to_date("first_ts").alias("first_day"),
        F.to_date("latest.last_ts").alias("last_day"),
    )


def product_price_history(records: DataFrame) -> DataFrame:
    """One row per (product, category, price) seen, with the days it was in use.

    ``is_current`` marks the variant last seen most recently; ties go to more rows, then the
    greater price, then the greater category.  The choice is made over the variant rows
    (a handful per product), joined back on the product key.
    """
    rows = records.where(F.col("product_id").isNotNull()).withColumn("day", valid_day("date")).where(F.col("day").isNotNull())
    variants = rows.groupBy("product_id", "category", "price").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_rows")
    )
    best = variants.groupBy("product_id").agg(
        F.max(F.struct("last_day", "n_rows", "price", "category")).alias("best")
    )
    joined = variants.join(best, "product_id")
    is_current = (
        (F.col("last_day") == F.col("best.last_day"))
        & (F.col("n_rows") == F.col("best.n_rows"))
        & F.col("price").eqNullSafe(F.col("best.price"))
        & F.col("category").eqNullSafe(F.col("best.category"))
    )
    return joined.select("product_id", "category", "price", "first_day", "last_day", "n_rows", is_current.alias("is_current"))
