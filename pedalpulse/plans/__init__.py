"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries only choose tables and parameters, then delegate to the library's analyses and jobs.
Jobs write under the session's shared folder, and streaming jobs run until all input is processed.

Each ``NAME_sql`` module defines the expected results of the queries in ``NAME`` as DuckDB SQL,
independently of the Spark code. The tests compare the two.
"""
