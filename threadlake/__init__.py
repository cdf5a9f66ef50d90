"""threadlake: a Spark-native lake for social-media search data.

Search pages land as Bronze JSON lines, are flattened into Silver post and user
tables partitioned by batch date, and are summarised into Gold engagement reports
about tracked accounts. Every job is a chain of DataFrame transformations, so
Catalyst and adaptive execution plan the scans, shuffles and joins.

Layout:

- ``functions``: column expressions shared by the jobs (date rules, hashtags, URLs).
- ``sources``: table access, the Bronze page parser and the paged search data source.
- ``operators``: DataFrame -> DataFrame building blocks (engagement, activity, graphs, ...).
- ``sinks``: lake writers, tab-separated export and the database loader.
- ``plans``: the batch jobs that chain sources, operators and sinks.
- ``streaming``: incremental and streaming versions of the jobs.
- ``queries``: one function per named query, ``(spark, root) -> DataFrame``.
"""

__all__ = ["schemas"]
