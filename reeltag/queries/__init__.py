"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept
an ``output`` folder, which defaults to a new one under ``spark.checkpoint.dir``. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL that the tests use as a reference.
"""
