"""Built-in jobs composed from the sources and operators.

A job takes ``(spark, data_dir)``, where ``data_dir`` contains the feeds as Parquet tables, and
returns a DataFrame. Most jobs also accept a ``config``. Jobs that write files or persist state
accept a ``folder``, which defaults to a new scratch directory.

Each job module has a companion ``*_sql`` module with equivalent DuckDB queries, which the tests
use as the reference implementation.
"""
