"""Structured Streaming jobs, each storing all its state and output under one folder.

`start(...)` runs a job continuously; `catch_up(...)` processes the available data and stops. Both
resume from the last checkpoint. The `(spark, data_dir)` entry points process a folder of input
tables, using a new job folder under `spark.checkpoint.dir`.
"""
