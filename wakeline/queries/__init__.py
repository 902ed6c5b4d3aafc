"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables also take a ``warehouse``, which defaults to a temporary warehouse in
the shared folder. Where a query can be expressed in plain SQL, ``sql/`` contains an equivalent
statement under the same name, and the tests compare their results.
"""
