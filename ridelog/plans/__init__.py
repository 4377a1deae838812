"""Runnable jobs: each reads named tables from a folder and returns a DataFrame.

Every job function takes ``(spark, tables, **parameters)``, where ``tables``
is the folder holding the input Parquet tables.
"""
