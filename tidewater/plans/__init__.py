"""Ready-made jobs over the price-monitoring tables.

Every function here takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet table per name (``listing_feed.parquet``, ``model_catalog.parquet``, ...),
and returns a DataFrame.  Batch functions return a lazy plan; streaming jobs run
to completion into a fresh folder under the shared checkpoint root and return
what their sink holds.
"""
