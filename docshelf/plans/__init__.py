"""Predefined jobs that run on a directory of the catalog's Parquet tables.

Every job takes a SparkSession and that directory, and returns a DataFrame. Jobs that persist output
write it under ``out`` (by default a new directory inside ``spark.checkpoint.dir``) and return the
data read back from there.

Each group of jobs has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
