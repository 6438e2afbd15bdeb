"""Predefined jobs and queries over a bank extract. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output take an `out_dir`, which defaults to a new folder in `spark.checkpoint.dir`.
The `*_sql` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
