"""End-to-end jobs.  Query functions take ``(spark, tables_dir)`` where
``tables_dir`` holds one Parquet table per name (``<tables_dir>/<name>.parquet``)."""
