"""Whole jobs over the raw tables.

Each job function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
one Parquet table per name (``<tables_dir>/<name>.parquet``) and returns a
DataFrame. The DataFrame-level steps are exposed separately so that batch
and streaming jobs share them.
"""
