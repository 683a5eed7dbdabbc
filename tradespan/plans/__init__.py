"""Batch jobs over the input tables.

Every job takes a SparkSession and the ``source`` of the input tables, and returns a DataFrame. Jobs that write tables
also take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
