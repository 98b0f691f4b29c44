"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write files also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent reference queries in DuckDB SQL.
"""
