"""Predefined queries: each takes a SparkSession and a directory of bank tables, and returns a DataFrame.

Queries that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``, and quarantine invalid input there. Each ``<QUERY_NAME>_SQL`` constant is an
independent reference implementation in DuckDB SQL; the tests compare the two results.
"""
