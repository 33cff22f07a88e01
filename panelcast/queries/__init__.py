"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains the tables defined in `sources.tables`. Job output is written to a new
directory under `spark.checkpoint.dir`.
"""
