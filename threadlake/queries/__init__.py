"""Named queries: one function ``(spark, root) -> DataFrame`` per query, reading the lake
tables stored as ``<root>/<table>.parquet``, with reference SQL beside each."""
