"""Whole jobs: each reads the tables of a folder and composes the operators.

Every job is a function ``(spark, tables_dir) -> DataFrame``; ``tables_dir``
holds one ``<table>.parquet`` per input table.
"""
