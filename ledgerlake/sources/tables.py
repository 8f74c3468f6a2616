"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table.

Reading through Spark's Parquet source keeps column pruning and filter pushdown: a job that
needs three columns of ``sale_records`` only decodes those three.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a Parquet table with ``schema``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
