"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the tables in ``droveway.schemas.TABLES`` and is read-only. All job output, including registry
changes, is written to a new directory under ``spark.checkpoint.dir``, so every job is safe to run on production data.

The ``*_sql`` modules compute the same results in DuckDB SQL, as a cross-check that shares no logic with the Spark code.
"""
