"""Whole jobs and named queries over a folder of Parquet tables.

Each query function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame; nothing is collected.
"""
