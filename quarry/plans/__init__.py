"""Named queries. Each is a function of ``(spark, data_dir)`` returning a DataFrame, where
``data_dir`` holds the input tables as ``<name>.parquet``.

Where a query's result can be stated in plain SQL, the SQL sits beside it as a module
constant (DuckDB dialect, tables as views under their names) and the tests compare both.
"""
