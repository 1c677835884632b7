"""Predefined queries over an export: a directory of raw tables, each stored as ``NAME.parquet``.

Every query is a function of ``(spark, data_dir)``, with keyword arguments for its parameters.
The ``sql`` directory contains equivalent plain SQL, which the tests use as a reference.
"""
