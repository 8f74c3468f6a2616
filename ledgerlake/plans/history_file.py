"""Loading a sales history that arrives as one JSON array in a single file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.payloads import explode_payloads
from ledgerlake.operators.transforms import clean_sales
from ledgerlake.sources.large_json import read_large_array


def load_history_file(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Clean the sales of the array at ``path``, write them to ``out`` and return that table.

    ``position`` is a sale's place in the array, removed sales counted.  An element that is not a
    well-typed sale fails the load.
    """
    elements = read_large_array(spark, path)
    bodies = elements.select(F.col("position").alias("payload_id"), F.concat(F.lit("["), "element", F.lit("]")).alias("body"))
    sales = explode_payloads(bodies, keep=("payload_id",)).withColumnRenamed("payload_id", "position")
    clean_sales(sales, keep=("position",)).write.parquet(out)
    return spark.read.parquet(out)
