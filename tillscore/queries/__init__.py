"""Predefined analytical queries and jobs over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables
use a new directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a query holds the
equivalent DuckDB SQL; the tests check that both produce the same result.
"""
