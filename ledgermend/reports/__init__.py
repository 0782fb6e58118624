"""Read-only reports on payments, runs and the posting and decryption services.

Each report is a function that takes DataFrames, paired with a `(spark, data_dir)` entry point that
runs it on a folder of input tables.
"""
