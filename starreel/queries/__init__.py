"""Entry points that take ``(spark, data_dir)`` and run each job with its default parameters.

``data_dir`` is a published warehouse or a directory of ``<table>.parquet``, and is never modified.
Jobs that modify tables work on a copy in the session's shared scratch directory and return the rows
as written.

Each module's companion ``*_sql`` module is an independent reference implementation in DuckDB SQL.
The tests compare the results of the two.
"""
