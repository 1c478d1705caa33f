"""Jobs over named tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""
