"""Entry points that run each job on a `Dataset` folder: `plan(spark, data_dir) -> DataFrame`.

A plan only wires inputs to a job. Streams process all available input, and job output is written
to a new folder under spark.checkpoint.dir, which backs the returned DataFrame. The `sql` folder
contains DuckDB reference queries for most plans, and the tests compare the two results.
"""
