"""quoteflow: multi-feed price time series on Spark.

Turns raw quote feeds (ticks, provider response bodies, a snapshot topic and
an append-only history store) into resampled series, rolling least-squares
trend forecasts and the price board built on them, in batch and in
Structured Streaming.  Every operator is a function from DataFrames to a
DataFrame; nothing collects data rows to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
