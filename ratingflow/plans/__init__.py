"""Predefined queries over a folder of Parquet tables; each is a function of ``(spark, data_dir)``.

Queries that run a job with file output write to a new scratch folder. To keep the output, call the job
directly from ``ratingflow.jobs`` or ``ratingflow.streaming``. The ``*_sql`` modules contain equivalent
DuckDB SQL queries, which the tests use as reference implementations.
"""
