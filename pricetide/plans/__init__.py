"""Named queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

A query only selects tables, parameters and output columns; the logic is in the operators, models and jobs. Queries that
write data use a scratch directory. Where a result can be expressed in plain SQL, a `<QUERY>_SQL` constant next to the
query defines the DuckDB equivalent, and the tests assert that both return the same result.
"""
