"""Revenue reports over the cleaned inbox sales.

Every report starts from ``sales_facts`` of ``sale_records``: sales kept by the clean step
(status not null and not cancelled, ignoring case), all files and equal rows counted, with
revenue and the wall-clock sale day.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import analytics, approx, audits
from ledgerlake.operators.transforms import sales_facts
from ledgerlake.plans.sql_fragments import EVENT_TIME, SALES
from ledgerlake.sources.tables import read_table


def _facts(spark: SparkSession, tables: str, keep: tuple = ()) -> DataFrame:
    return sales_facts(read_table(spark, tables, "sale_records"), keep=keep)


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "inbox_files")


def daily_revenue_by_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sales count, units and revenue per delivering feed."""
    return analytics.daily_revenue_by_feed(_facts(spark, tables, ("file_name",)), _files(spark, tables))


def daily_revenue_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sales count, units and revenue per product category."""
    return analytics.daily_revenue_by_category(_facts(spark, tables))


def seller_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sales count, units and revenue per seller."""
    return analytics.seller_daily_revenue(_facts(spark, tables))


def top_products_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products with the highest total revenue."""
    return analytics.top_products_by_revenue(_facts(spark, tables), 10)


def seller_revenue_rank_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, the top three sellers by revenue, ties sharing a rank."""
    return analytics.seller_revenue_rank_by_day(_facts(spark, tables), 3)


def running_revenue_by_seller(spark: SparkSession, tables: str) -> DataFrame:
    """Each seller's revenue per day with its running total."""
    return analytics.running_revenue_by_seller(_facts(spark, tables))


def category_revenue_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each category's share of the day's revenue."""
    return analytics.category_revenue_share(_facts(spark, tables))


def hourly_sales_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Sales and revenue by hour of the day."""
    return analytics.hourly_sales_profile(_facts(spark, tables))


def revenue_rollup_feed_category(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per feed and category with feed subtotals and a grand total."""
    return analytics.revenue_rollup_feed_category(_facts(spark, tables, ("file_name",)), _files(spark, tables))


def cancellation_rate_by_seller(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each seller's orders that were cancelled."""
    return analytics.cancellation_rate_by_seller(read_table(spark, tables, "sale_records"))


def monthly_revenue_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly revenue with the change against the previous calendar month."""
    return analytics.monthly_revenue_growth(_facts(spark, tables))


def file_batch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: rows, kept rows, cancelled rows and revenue."""
    return analytics.file_batch_summary(read_table(spark, tables, "sale_records"), _files(spark, tables))


def product_dimension_build(spark: SparkSession, tables: str) -> DataFrame:
    """Each product's current category and price with its first and last sale day."""
    return analytics.product_dimension(read_table(spark, tables, "sale_records"))


def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each product's (category, price) variants with the days they were in use."""
    return analytics.product_price_history(read_table(spark, tables, "sale_records"))


def approx_distinct_products_by_seller(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct products per seller."""
    return approx.distinct_products_by_seller(_facts(spark, tables))


def approx_daily_distinct_sellers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct sellers per day."""
    return approx.daily_distinct_sellers(_facts(spark, tables))


def approx_revenue_quantiles_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate revenue percentiles per category."""
    return approx.revenue_quantiles_by_category(_facts(spark, tables))


def approx_heavy_hitter_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products holding at least one percent of all sales."""
    return approx.heavy_hitter_products(_facts(spark, tables))


def late_record_report(spark: SparkSession, tables: str) -> DataFrame:
    """Inbox files holding sales dated before the file's batch day."""
    return audits.late_record_report(read_table(spark, tables, "sale_records"), _files(spark, tables))


def batch_size_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered files with fewer than 1,000 or more than 5,000 records."""
    return audits.batch_size_anomalies(read_table(spark, tables, "sale_records"), _files(spark, tables))


# The feeds' sale history covers the second half of 2025.
HISTORY_FIRST_DAY = dt.date(2025, 7, 1)
HISTORY_LAST_DAY = dt.date(2025, 12, 31)


def missing_batch_days(
    spark: SparkSession, tables: str, first_day: dt.date = HISTORY_FIRST_DAY, last_day: dt.date = HISTORY_LAST_DAY
) -> DataFrame:
    """Days from ``first_day`` to ``last_day`` on which an active feed delivered no inbox file."""
    return audits.missing_batch_days(read_table(spark, tables, "feeds"), _files(spark, tables), first_day, last_day)


def feed_delivery_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How late each feed delivers its files relative to the day they cover."""
    return audits.feed_delivery_lag(_files(spark, tables))


def loaded_day_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Days of the existing target table that were appended more than once."""
    return audits.loaded_day_duplicates(read_table(spark, tables, "loaded_rows"))


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Inbox files repeating an earlier file's content under a new name."""
    return audits.redelivered_files(read_table(spark, tables, "sale_records"), _files(spark, tables))


_MEASURES = "count(*)::BIGINT AS n_sales, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue"

DAILY_REVENUE_BY_FEED_SQL = f"""
SELECT f.feed_id, s.sale_day, {_MEASURES}
FROM ({SALES}) s JOIN inbox_files f USING (file_name)
WHERE s.sale_day IS NOT NULL GROUP BY f.feed_id, s.sale_day
"""

DAILY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT sale_day, category, {_MEASURES} FROM ({SALES}) WHERE sale_day IS NOT NULL GROUP BY sale_day, category
"""

SELLER_DAILY_REVENUE_SQL = f"""
SELECT seller_id, sale_day, {_MEASURES} FROM ({SALES})
WHERE sale_day IS NOT NULL AND seller_id IS NOT NULL GROUP BY seller_id, sale_day
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue, n_sales
FROM (SELECT product_id, sum(revenue) AS revenue, count(*)::BIGINT AS n_sales FROM ({SALES})
      WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(revenue) IS NOT NULL)
ORDER BY revenue DESC, product_id LIMIT 10
"""

_SELLER_DAY = f"""
SELECT seller_id, sale_day, sum(revenue) AS revenue FROM ({SALES})
WHERE sale_day IS NOT NULL AND seller_id IS NOT NULL AND revenue IS NOT NULL GROUP BY seller_id, sale_day
"""

SELLER_REVENUE_RANK_BY_DAY_SQL = f"""
SELECT sale_day, seller_id, revenue, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY sale_day ORDER BY revenue DESC) AS INTEGER) AS rank FROM ({_SELLER_DAY}))
WHERE rank <= 3
"""

RUNNING_REVENUE_BY_SELLER_SQL = f"""
SELECT seller_id, sale_day, revenue AS day_revenue,
       sum(revenue) OVER (PARTITION BY seller_id ORDER BY sale_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM ({_SELLER_DAY})
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT sale_day, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY sale_day) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY sale_day) END AS share
FROM (SELECT sale_day, category, sum(revenue) AS revenue FROM ({SALES})
      WHERE sale_day IS NOT NULL AND revenue IS NOT NULL GROUP BY sale_day, category)
"""

HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(hour(datetime) AS INTEGER) AS hour, {_MEASURES} FROM ({SALES}) WHERE datetime IS NOT NULL GROUP BY 1
"""

REVENUE_ROLLUP_FEED_CATEGORY_SQL = f"""
SELECT CASE grouping(f.feed_id, s.category) WHEN 0 THEN 'feed_category' WHEN 1 THEN 'feed' ELSE 'all' END AS level,
       f.feed_id, s.category, {_MEASURES}
FROM ({SALES}) s JOIN inbox_files f USING (file_name)
GROUP BY ROLLUP (f.feed_id, s.category)
"""

CANCELLATION_RATE_BY_SELLER_SQL = """
SELECT seller_id, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE lower(status) = 'cancelled')::BIGINT AS n_cancelled,
       count(*) FILTER (WHERE lower(status) = 'cancelled') / count(*) AS rate
FROM sale_records WHERE seller_id IS NOT NULL AND status IS NOT NULL GROUP BY seller_id
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', sale_day) AS DATE) AS month, count(*)::BIGINT AS n_sales, sum(revenue) AS revenue
           FROM ({SALES}) WHERE sale_day IS NOT NULL GROUP BY 1)
SELECT m.month, m.n_sales, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN m.revenue / p.revenue - 1 END AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

FILE_BATCH_SUMMARY_SQL = """
SELECT f.file_name, f.feed_id, f.batch_date,
       count(r.file_name)::BIGINT AS n_rows,
       count(*) FILTER (WHERE r.status IS NOT NULL AND lower(r.status) <> 'cancelled')::BIGINT AS n_kept,
       count(*) FILTER (WHERE lower(r.status) = 'cancelled')::BIGINT AS n_cancelled,
       sum(CASE WHEN r.status IS NOT NULL AND lower(r.status) <> 'cancelled' THEN r.quantity * r.price END) AS revenue
FROM inbox_files f LEFT JOIN sale_records r USING (file_name)
GROUP BY f.file_name, f.feed_id, f.batch_date
"""

PRODUCT_DIMENSION_BUILD_SQL = f"""
WITH s AS (SELECT *, {EVENT_TIME} AS datetime FROM sale_records),
v AS (SELECT * FROM s WHERE product_id IS NOT NULL AND datetime IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY datetime DESC, price DESC NULLS LAST,
                                   category DESC NULLS LAST) AS rn FROM v),
a AS (SELECT product_id, CAST(min(datetime) AS DATE) AS first_day, CAST(max(datetime) AS DATE) AS last_day
      FROM v GROUP BY product_id)
SELECT r.product_id, r.category, r.price, a.first_day, a.last_day FROM r JOIN a USING (product_id) WHERE r.rn = 1
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH v AS (
  SELECT product_id, category, price, min(d) AS first_day, max(d) AS last_day, count(*)::BIGINT AS n_rows
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '(?:[0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS d FROM sale_records)
  WHERE product_id IS NOT NULL AND d IS NOT NULL GROUP BY product_id, category, price),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_day DESC, n_rows DESC,
        price DESC NULLS LAST, category DESC NULLS LAST) AS rn FROM v)
SELECT product_id, category, price, first_day, last_day, n_rows, rn = 1 AS is_current FROM r
"""

LATE_RECORD_REPORT_SQL = """
WITH j AS (SELECT r.file_name, f.feed_id, f.batch_date,
                  CASE WHEN regexp_full_match(r.date, '(?:[0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN try_cast(r.date AS DATE) END AS d
           FROM sale_records r JOIN inbox_files f USING (file_name))
SELECT file_name, feed_id, batch_date, count(*) FILTER (WHERE d < batch_date)::BIGINT AS late_rows,
       min(d) FILTER (WHERE d < batch_date) AS earliest_date, count(*)::BIGINT AS total_rows
FROM j GROUP BY file_name, feed_id, batch_date HAVING count(*) FILTER (WHERE d < batch_date) > 0
"""

BATCH_SIZE_ANOMALIES_SQL = """
SELECT f.file_name, f.feed_id, f.batch_date, count(r.file_name)::BIGINT AS n_rows
FROM inbox_files f LEFT JOIN sale_records r USING (file_name)
GROUP BY f.file_name, f.feed_id, f.batch_date HAVING count(r.file_name) < 1000 OR count(r.file_name) > 5000
"""

MISSING_BATCH_DAYS_SQL = """
SELECT f.feed_id, CAST(d.day AS DATE) AS day
FROM feeds f, generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY) d(day)
WHERE f.active AND f.added_on <= CAST(d.day AS DATE)
  AND NOT EXISTS (SELECT 1 FROM inbox_files i WHERE i.feed_id = f.feed_id AND i.batch_date = CAST(d.day AS DATE))
"""

FEED_DELIVERY_LAG_SQL = """
WITH l AS (SELECT feed_id, epoch_us(arrived_at - CAST(batch_date + 1 AS TIMESTAMP)) / 3.6e9 AS lag FROM inbox_files)
SELECT feed_id, count(*)::BIGINT AS n_files, count(*) FILTER (WHERE lag > 24)::BIGINT AS n_late,
       max(lag) AS max_lag_hours, quantile_disc(lag, 0.5) AS median_lag_hours
FROM l GROUP BY feed_id
"""

LOADED_DAY_DUPLICATES_SQL = """
WITH g AS (SELECT CASE WHEN regexp_full_match(substr(datetime, 1, 10), '(?:[0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
                       THEN try_cast(substr(datetime, 1, 10) AS DATE) END AS day, count(*) AS n
           FROM loaded_rows GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT day, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct, (sum(n) > count(*) AND bool_and(n % 2 = 0)) AS appended_twice
FROM g GROUP BY day
""".replace(
    "ALL_COLUMNS_PLACEHOLDER", "category, price, product_id, quantity, seller_id, status, revenue, datetime"
)

_ROW_TEXT = " || '|' || ".join(
    [f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in ("seller_id", "product_id", "quantity", "price")]
    + [f"coalesce(CAST(to_json({c}) AS VARCHAR), 'null')" for c in ("category", "status", "date", "time")]
)

REDELIVERED_FILES_SQL = f"""
WITH c AS (SELECT file_name, {_ROW_TEXT} AS row_text, count(*) AS n FROM sale_records GROUP BY ALL),
sig AS (SELECT f.file_name, f.feed_id, f.batch_date, f.arrived_at,
               coalesce((SELECT string_agg(row_text || '#' || n, '\n' ORDER BY row_text) FROM c WHERE c.file_name = f.file_name), '') AS s,
               (SELECT count(*) FROM sale_records r WHERE r.file_name = f.file_name)::BIGINT AS n_rows
        FROM inbox_files f),
o AS (SELECT *, first_value(file_name) OVER (PARTITION BY feed_id, batch_date, s ORDER BY arrived_at, file_name) AS original_file_name
      FROM sig)
SELECT file_name, original_file_name, n_rows FROM o WHERE file_name <> original_file_name
"""
