"""Predefined queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files use a new
subdirectory of the session's shared directory. ``sql/`` has DuckDB SQL equivalents for many of them.
"""
