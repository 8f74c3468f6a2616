"""ledgerlake: a Spark-native sales-feed ETL library.

Shops publish one day of sales at a time, either as an HTTP response holding a JSON
array or as JSON-lines files dropped into an inbox.  ledgerlake turns those raw
feeds into typed, analysis-ready tables with plain DataFrame operators:

* ``functions``  column expressions (validity of dates and times, revenue, status rules,
  JSON value typing) that stay inside Spark's generated code;
* ``operators``  DataFrame-to-DataFrame steps: the sales transform, contract checks,
  payload decoding, audits and reports;
* ``sources`` / ``sinks``  JSON, CSV, Parquet and JDBC readers and writers, plus an
  executor-side HTTP fetcher;
* ``plans``  job entry points that read a folder of tables and compose operators;
* ``streaming``  Structured Streaming versions of the ingest and monitoring jobs.
"""

from ledgerlake.schemas import CLEAN_COLUMNS, SALE_FIELDS, SALE_SCHEMA

__all__ = ["CLEAN_COLUMNS", "SALE_FIELDS", "SALE_SCHEMA"]
