"""Runnable queries.  Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Queries that write tables put them in a fresh folder under the session's
checkpoint dir (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
