"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` where ``data_dir`` holds
the feed tables as ``<name>.parquet``, and returns a lazy DataFrame."""
