"""Models trained on historical failures: risk scores, volume forecasts and root-cause clusters.

Each model operates on DataFrames and has a `(spark, data_dir)` entry point that trains on the
earlier data in a directory of input tables and evaluates on the rest.
"""
