"""Approximate and heavy-hitter summaries of cleaned sales.

The distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and the quantiles
its Greenwald-Khanna summary (``percentile_approx``); both merge per-task sketches of fixed
size, so a hot seller or category costs no more memory than a cold one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_products_by_seller(facts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct products each seller sold (relative std. error ``rsd``).

    A map task keeps one sketch per seller it sees, so with many sellers the sketch size
    matters: at ``rsd=0.02`` a sketch is about 3 KB (4,096 six-bit registers), and 99% of
    estimates fall within about 5% of the true count.
    """
    return (
        facts.where(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"))
    )


def daily_distinct_sellers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct sellers per sale day."""
    return (
        facts.where(F.col("seller_id").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("sale_day")
        .agg(F.approx_count_distinct("seller_id", rsd).cast("double").alias("approx_sellers"))
    )


def revenue_quantiles_by_category(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale revenue per exact category.

    With ``accuracy`` 1,000 the rank error is at most 1/1,000 of the group's size, ten times
    inside a 1% rank tolerance, and each summary is about ten times smaller than at 10,000.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.where(F.col("revenue").isNotNull())
        .groupBy("category")
        .agg(q.alias("q"))
        .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitter_products(facts: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products with at least ``threshold`` of all sales, with their share.

    Counting per product is a partial aggregation whose output is one row per product, so the
    shares are exact at no more cost than a sketch; the total is the sum of those counts.
    """
    sales = facts.where(F.col("product_id").isNotNull())
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    share = F.col("n") / total
    return counts.select("product_id", share.alias("approx_share")).where(F.col("approx_share") >= threshold)
