"""Batch jobs, grouped by subject area.

Each job takes a SparkSession and the input table directory and returns its result. Jobs that write
also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Tests
validate the results against the reference SQL queries stored alongside the jobs.
"""
