"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. A job that writes tables
also takes ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
