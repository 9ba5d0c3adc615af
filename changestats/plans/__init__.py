"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job create a working
directory under ``spark.checkpoint.dir``, process all available input, and read back the job's output.
"""
