"""JSON feed files: each file holds one response, a JSON array of sale objects.

Spark's JSON source turns every element of a top-level array into a row.  ``multiLine``
reads each file as one document, so one-line and pretty-printed arrays give the same rows
(a multi-line file is not split, so parallelism comes from having many files).  With a
declared schema there is no inference pass over the data and extra fields are dropped;
without one the schema is inferred and extra fields are carried through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.functions.json_values import STRICT_JSON
from ledgerlake.schemas import SALE_SCHEMA


def read_json(
    spark: SparkSession,
    path,
    schema: T.StructType | None = SALE_SCHEMA,
    multi_line: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Read feed files under ``path`` (a folder, file or list) into one row per array element.

    ``schema=None`` infers the schema (fields sorted by name, integral numbers as bigint,
    other numbers as double).  Files are read recursively; ``glob`` filters file names.
    """
    reader = spark.read.options(**STRICT_JSON).option("multiLine", str(multi_line).lower()).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.json(path)
