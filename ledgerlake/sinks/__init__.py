"""Writers: CSV staging, partitioned Parquet, the raw landing table, the batch-keyed sales
table and JDBC."""
