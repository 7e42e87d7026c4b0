"""Predefined queries over a snapshot: a folder with one Parquet table per pipeline stage.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
outputs to a scratch folder and read the result back from there. The ``*_sql`` modules compute
the same results in DuckDB SQL, as an independent check.
"""
