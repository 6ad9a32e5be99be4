"""Ready-made queries. Each takes a session and a folder, and returns a DataFrame.

The folder holds either typed extracts (``<feed>.parquet``), from which everything is derived on
demand, or a loaded warehouse, whose stored tables are then used. Where plain SQL can state what
a query returns, that statement lies in ``sql/`` under the query's name.
"""
