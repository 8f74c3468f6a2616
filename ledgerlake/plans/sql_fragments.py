"""Shared pieces of the reference SQL that states, in DuckDB's dialect, what jobs return.

Each job module keeps a ``<NAME>_SQL`` constant beside its job; the test suite runs that
SQL with DuckDB over the same Parquet tables (registered as views under their table names)
and compares the results with the Spark job's.
"""

# A real day written exactly yyyy-MM-dd, as a DATE, else NULL.
VALID_DAY = "CASE WHEN regexp_full_match({d}, '(?:[0-9]{{3}}[1-9]|[0-9]{{2}}[1-9][0-9]|[0-9][1-9][0-9]{{2}}|[1-9][0-9]{{3}})-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({d} AS DATE) END"

# Wall-clock timestamp of a valid yyyy-MM-dd day and HH:mm:ss time, else NULL.
EVENT_TIME = (
    "CASE WHEN regexp_full_match(date, '(?:[0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') "
    "AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN try_cast(date || ' ' || time AS TIMESTAMP) END"
)

KEPT = "status IS NOT NULL AND lower(status) <> 'cancelled'"

# Cleaned sales with revenue, event time and sale day (all source columns kept).
SALES = (
    "SELECT *, quantity * price AS revenue, "
    f"{EVENT_TIME} AS datetime, CAST({EVENT_TIME} AS DATE) AS sale_day "
    f"FROM sale_records WHERE {KEPT}"
)


def valid_day(expr: str) -> str:
    return VALID_DAY.format(d=expr)
