"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the tables listed in ``schemas.TABLES``. A query that runs a job allocates
a new scratch path under the shared checkpoint directory and returns the output written there.

Queries that can be expressed in SQL have a ``.sql`` file of the same name alongside them. It is a
reference implementation in DuckDB's dialect that the tests compare the query against.
"""
