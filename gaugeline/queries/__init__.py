"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files use
a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent
DuckDB SQL queries, which the tests use as reference implementations.
"""
