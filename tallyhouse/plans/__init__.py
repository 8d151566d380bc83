"""Batch jobs.

Each module exposes two interfaces: DataFrame transformations for reuse in other Spark code,
and named jobs ``job(spark, data_dir)`` that apply those transformations to the tables in a directory.
"""
