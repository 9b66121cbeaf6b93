"""Named jobs. Each takes ``(spark, data_dir)``, reads the raw tables stored as
``<data_dir>/<table>.parquet`` and returns a DataFrame."""
