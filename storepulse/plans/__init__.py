"""Predefined queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Queries that publish also take an `output` root, which defaults to a new scratch directory, and
return the published table. The files in `sql/` define equivalent queries in plain DuckDB SQL.
"""
