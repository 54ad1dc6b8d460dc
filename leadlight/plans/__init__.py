"""Batch jobs and reports.

Each is a function that takes `(spark, data_dir)`, reads the warehouse tables in `data_dir` and
returns a DataFrame. Jobs that write output also take an `out_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The `.sql` file next to a job is an independent reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
