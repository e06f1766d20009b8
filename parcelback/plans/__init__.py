"""Spark jobs. Each takes a session and a directory of input tables, composes operators and returns a DataFrame.

Jobs that write tables or reports take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules provide equivalent DuckDB reference queries for the tests.
"""
