"""Named queries over a data directory containing the standard tables.

Every query is a function of ``(spark, data_dir)``. Queries that run a job write to a fresh scratch
directory and return the job's output; the data directory is never modified.

Queries that can be expressed in SQL have an independent DuckDB reference statement defined next to
the function, and the tests compare the two results.
"""
