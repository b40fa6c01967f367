"""Runnable queries: each takes (spark, folder) and returns a DataFrame.

The folder holds the raw tables as ``<name>.parquet``.  These functions only
wire table readers to operators; the work lives in ``quoteflow.operators``,
``quoteflow.sources`` and ``quoteflow.streaming``.
"""
