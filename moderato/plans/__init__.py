"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Queries that run a job do so in a scratch directory and return the job's output. Each module has a companion
`*_sql` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
