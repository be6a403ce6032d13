"""Predefined pipelines that run on a directory of stored tables.

A plan takes ``(spark, data_dir)`` and returns a DataFrame; ``catalog`` lists all plans. Output tables
and models are written to a new directory under ``spark.checkpoint.dir``, and its path is logged.
"""
