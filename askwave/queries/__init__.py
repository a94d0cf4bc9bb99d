"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a
job write its output to a scratch directory and return that output. Each group has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
