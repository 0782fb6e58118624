"""Batch jobs that write files or tables, or call a service.

Each job is a function that takes DataFrames, services and output paths. A companion
`(spark, data_dir)` entry point runs it against a directory of input tables, using stub services
and writing its output to a new directory under `spark.checkpoint.dir`.
"""
