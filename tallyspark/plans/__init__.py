"""The analyses of each product area, as functions of DataFrames.

Every analysis has two forms: a function of input DataFrames and parameters,
and a ``*_job(spark, base_dir, ...)`` wrapper that reads the raw tables from a
folder of Parquet datasets.
"""
