"""Predefined queries over a folder containing the standard tables. Each takes ``(spark, folder)``.

Queries that write output use a new scratch folder. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
