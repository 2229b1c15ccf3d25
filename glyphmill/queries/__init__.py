"""Predefined queries over a folder of input tables. Each takes ``(spark, data_dir)``.

Queries that write data also take ``output``, the workspace root, which defaults to a new folder
in the cluster's shared folder. Queries that read files also take ``folder``, a filesystem path
to read instead of the files table. The inputs are never modified.

Each module's ``_sql`` counterpart holds equivalent DuckDB SQL, which the tests use as a reference.
"""
