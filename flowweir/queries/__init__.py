"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query passes the input tables to a report or job. Any output it writes goes to a new directory under
``spark.checkpoint.dir``. Where the result can be expressed in SQL, a ``<QUERY>_SQL`` constant next to the query
provides an independent DuckDB reference implementation, and the tests compare the two.
"""
