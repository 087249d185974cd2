"""Batch jobs and reports.

Each query takes a SparkSession and the input data directory, and returns a DataFrame. Queries that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
