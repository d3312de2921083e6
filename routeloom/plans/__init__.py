"""Batch jobs and reports.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also publish
output accept an ``out_dir``, which defaults to a new directory in the shared workspace.
"""
