"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that also write files take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`,
and, where relevant, a `run_date`, which defaults to today.
"""
