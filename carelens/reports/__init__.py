"""Parameterised reports: pure functions from the raw tables to a DataFrame.

Every report takes ``(spark, source, **params)``; ``source`` is a folder of
Parquet tables or a :class:`~carelens.sources.tables.HealthTables` bundle, and
parameters default to the values used in the examples.  A report named
``<name>_corrected`` answers the question its plain form was meant to answer
where the plain form computes something else.  Each module keeps beside its
reports the DuckDB text that restates them (``<NAME>_SQL``), used by the tests.
"""
