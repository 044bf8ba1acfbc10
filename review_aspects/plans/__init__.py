"""Predefined jobs that run on a directory of warehouse tables.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write data
also take an ``output`` path, which defaults to a new location in the shared directory.

Where a job's result can be expressed in SQL, a constant next to the job holds the equivalent DuckDB
query. That query is a deliberately naive reference implementation that tests compare the job with.
"""
