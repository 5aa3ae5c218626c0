"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Unless documented otherwise, a job processes only valid ratings (both ids
non-null, rating on the half-star scale) and does not deduplicate them.

Each ``NAME_sql`` module holds the DuckDB reference queries used to test the jobs in ``NAME``.
"""
