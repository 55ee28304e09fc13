"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)``, uses the default settings and returns a flat schema.
Queries that can be expressed in SQL have a DuckDB equivalent in the matching ``*_sql`` module.
"""
