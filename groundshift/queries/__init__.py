"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, sf_dir)``, the Spark session and that directory, and returns a
DataFrame. Where the result can be expressed in plain SQL, the matching ``*_sql`` module holds a
DuckDB reference query, written independently of the Spark plan, and the tests compare the two
results.
"""
