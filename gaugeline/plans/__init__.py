"""Named queries that apply jobs and operators to the standard tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job with
persisted output write it to a new directory under ``spark.checkpoint.dir``. Each query module has
a matching ``<module>_sql`` with DuckDB reference queries, and the tests compare their results.
"""
