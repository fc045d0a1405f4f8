"""Batch jobs, organized into one package per pipeline area.

Every job is a function that takes `(spark, data_dir)` and returns its main result as a DataFrame. Jobs
that write tables also take `out`, the warehouse directory, which defaults to a new directory under
`spark.checkpoint.dir`. The `.sql` files next to the jobs contain equivalent queries in plain DuckDB SQL.
"""
