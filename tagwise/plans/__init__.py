"""Jobs and query plans: each reads the raw tables from a folder and runs operators.

Functions here take ``(spark, folder)``: ``folder`` holds the archive's tables
as ``<name>.parquet``. They return lazy DataFrames, except the jobs, which
also write their outputs.
"""
