"""Named queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take an
optional ``output`` directory, which defaults to a new one under the cluster's shared directory. Each
``*_sql`` module provides DuckDB reference SQL for the matching query module, and the tests compare their results.
"""
