"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables do so in
a new workspace (see `Workspace.fresh`). The `*_sql` modules provide equivalent DuckDB SQL to
validate the results independently.
"""
