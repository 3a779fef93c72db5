"""Predefined jobs and reports over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
tables accept an ``output_dir``, which defaults to a new scratch folder on shared storage.
"""
