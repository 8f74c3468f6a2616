"""Readers: folders of Parquet tables, JSON feed files and feed endpoints fetched on the
executors."""
