"""Schemas of the sale record and of the tables built from it."""

from pyspark.sql import types as T

# The eight fields of a sale record, in feed order.
SALE_FIELDS = ["seller_id", "product_id", "category", "quantity", "price", "status", "date", "time"]

SALE_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
    ]
)

# An inbox record: the sale plus the inbox file it was delivered in.
INBOX_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + SALE_SCHEMA.fields)

# Columns of a cleaned sale, in output order: the sale fields sorted by name (the order
# a JSON reader infers), then the two derived columns.
CLEAN_COLUMNS = [
    "category",
    "price",
    "product_id",
    "quantity",
    "seller_id",
    "status",
    "revenue",
    "datetime",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
)

# The legacy target table: every cleaned column stored as text.
TEXT_TARGET_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLEAN_COLUMNS])
