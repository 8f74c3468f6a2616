"""Monitoring jobs over the whole inbox: seller activity sessions and product conflict alerts.

Both give the final result a stream over the inbox would reach once every file has arrived:
sessions do not depend on arrival order (nothing is dropped as late), and conflict alerts
follow the files' arrival order from the inbox listing.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.quality import conflict_alerts
from ledgerlake.operators.sessions import seller_sessions
from ledgerlake.operators.transforms import sales_facts
from ledgerlake.plans.sql_fragments import SALES
from ledgerlake.sources.tables import read_table


def streaming_seller_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each seller's activity sessions, split by 30 minutes without a sale."""
    return seller_sessions(sales_facts(read_table(spark, tables, "sale_records")), 1800)


def streaming_product_conflict_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One alert per product at the first arriving file after which it shows two variants."""
    return conflict_alerts(read_table(spark, tables, "sale_records"), read_table(spark, tables, "inbox_files"))


# Sales at the same instant are collapsed first, so ties cannot split a session.
STREAMING_SELLER_SESSIONS_SQL = f"""
WITH s AS (SELECT seller_id, datetime, count(*) AS n, sum(revenue) AS revenue FROM ({SALES})
           WHERE datetime IS NOT NULL AND seller_id IS NOT NULL GROUP BY seller_id, datetime),
o AS (SELECT *, CASE WHEN lag(datetime) OVER w IS NULL OR datetime - lag(datetime) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM s WINDOW w AS (PARTITION BY seller_id ORDER BY datetime)),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY seller_id ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT seller_id, min(datetime) AS session_start, max(datetime) + INTERVAL 30 MINUTE AS session_end,
       sum(n)::BIGINT AS n_sales, sum(revenue) AS revenue
FROM g GROUP BY seller_id, sid
"""

STREAMING_PRODUCT_CONFLICT_ALERTS_SQL = """
WITH seen AS (SELECT DISTINCT r.product_id, r.category, r.price, r.file_name, f.arrived_at
              FROM sale_records r JOIN inbox_files f USING (file_name) WHERE r.product_id IS NOT NULL),
firsts AS (SELECT * FROM seen
           QUALIFY row_number() OVER (PARTITION BY product_id, category, price ORDER BY arrived_at, file_name) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY arrived_at, file_name) AS rn FROM firsts),
alert AS (SELECT product_id, arrived_at AS a_at, file_name AS alert_file_name FROM ranked WHERE rn = 2)
SELECT a.product_id, a.alert_file_name,
       (SELECT count(*) FROM firsts x WHERE x.product_id = a.product_id
          AND (x.arrived_at < a.a_at OR (x.arrived_at = a.a_at AND x.file_name <= a.alert_file_name)))::BIGINT AS n_variants
FROM alert a
"""
