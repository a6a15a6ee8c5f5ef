"""Predefined queries: functions that take (spark, data_dir) and return a DataFrame.

The data directory holds the Parquet tables named in `feedback_lake.sources.tables`. Queries that run
a job write its output to scratch space. Each subpackage includes `.sql` files with independent
DuckDB reference implementations; see `feedback_lake.queries.specs`.
"""
