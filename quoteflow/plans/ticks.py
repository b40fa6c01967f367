"""Queries over raw quote ticks: resampling, bars, the board and its forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import sinks
from quoteflow.operators import board as B
from quoteflow.operators import price_model, ranges
from quoteflow.operators import quality as Q
from quoteflow.operators import ticks as T
from quoteflow.operators.correlation import coin_correlations as correlate
from quoteflow.operators.windows import trend_window_selection as select_windows
from quoteflow.sources import read_table
from quoteflow.streaming.common import run_folder

# Instant at which the start-up backfill window is cut in the lookback query.
LOOKBACK_AS_OF = dt.datetime(2024, 5, 20, 12, 0, 0, tzinfo=dt.timezone.utc)


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_ticks")


def resample_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Last price per feed, coin and five-minute step, with tick count and last time."""
    return T.resample(_ticks(spark, folder)).drop("bucket")


def ohlc_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute open/high/low/close/volume bars per feed and coin, by event time."""
    return T.ohlc_bars(_ticks(spark, folder))


def dense_snapshot_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's snapshots x coins, null where a coin has no price."""
    return B.dense_snapshot_grid(_ticks(spark, folder))


def board_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every board of every feed: price move, last forecast's error, next forecast."""
    return B.board_history(_ticks(spark, folder))


def latest_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board each feed shows now."""
    return B.latest_board(_ticks(spark, folder))


def board_display(spark: SparkSession, folder: str) -> DataFrame:
    """The latest board as display text."""
    return B.board_display(B.latest_board(_ticks(spark, folder)))


def board_times(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot and forecast times under each feed's board."""
    return B.board_times(_ticks(spark, folder))


def rolling_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot's trend refit and next forecast, per feed and coin."""
    return B.rolling_forecast(_ticks(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Top three absolute movers at every snapshot of every feed."""
    return B.top_movers(B.board_history(_ticks(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the rolling forecasts per feed and coin."""
    return B.forecast_backtest(B.board_history(_ticks(spark, folder)))


def lookback_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of the 245 minutes up to the start-up instant."""
    return T.lookback_ticks(_ticks(spark, folder), LOOKBACK_AS_OF, minutes=245)


def tick_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late ticks arrive per feed and coin, and how many arrive out of order."""
    return Q.tick_arrival_lag(_ticks(spark, folder))


def symbol_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tick symbols and coin ids checked against the coin dimension."""
    return Q.symbol_mismatch_report(_ticks(spark, folder), read_table(spark, folder, "coins"))


def cross_feed_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How far feeds disagree on each coin's five-minute price."""
    return Q.cross_feed_spread(_ticks(spark, folder))


def late_bucket_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute prices changed by ticks arriving after the step closed."""
    return Q.late_bucket_revisions(_ticks(spark, folder))


def price_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th/50th/95th percentiles of five-minute changes per coin."""
    board = B.board_history(_ticks(spark, folder)).where("pct_change IS NOT NULL")
    return Q.value_quantiles(board, "coin_id", "pct_change", {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def forecast_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median/90th/99th percentiles of absolute forecast errors per coin."""
    board = B.board_history(_ticks(spark, folder)).where("prediction_error IS NOT NULL")
    errors = board.select("coin_id", F.abs("prediction_error").alias("abs_error"))
    return Q.value_quantiles(errors, "coin_id", "abs_error", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def active_snapshots_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct feed snapshots each coin appears in."""
    return Q.active_snapshots_approx(_ticks(spark, folder))


def forecast_horizon_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Trend forecast error by steps ahead (1 to 6), per coin."""
    return B.forecast_horizon_accuracy(_ticks(spark, folder))


def feed_consensus_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's five-minute price against the cross-feed median."""
    return Q.feed_consensus_price(_ticks(spark, folder))


def trend_window_selection(spark: SparkSession, folder: str) -> DataFrame:
    """How far trend forecasts over 1, 10, 25, 50 and 100 snapshots were off, per coin."""
    return select_windows(B.priced_series(_ticks(spark, folder)))


def _before_and_since(spark: SparkSession, folder: str, out: str, days: int) -> tuple[DataFrame, DataFrame]:
    """Board rows with the price model's features, stored once: those before the last days, and the rest."""
    sinks.write_table(price_model.price_features(B.board_history(_ticks(spark, folder))), f"{out}/features")
    rows = spark.read.parquet(f"{out}/features")
    cutoff = F.lit(rows.agg(F.max("bucket_start") - F.make_dt_interval(F.lit(days))).first()[0]).cast("timestamp")
    return rows.where(F.col("bucket_start") < cutoff), rows.where(F.col("bucket_start") >= cutoff)


def trained_price_model(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Forecasts of the last week by a model trained on the time before it, stored and loaded again."""
    out = run_folder(spark, "price-model")
    before, week = _before_and_since(spark, folder, out, days)
    if before.where("move IS NOT NULL").isEmpty():
        known = F.lit(not before.isEmpty())
        return week.select("feed", "coin_id", "bucket_start", "actual", "trend_prediction",
                           F.when(known, F.col("trend_prediction")).alias("model_prediction"))
    price_model.train(before).save(f"{out}/model")
    return price_model.forecast(week, PipelineModel.load(f"{out}/model"))


def coin_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each pair of coins moves together, from hour to hour."""
    return correlate(_ticks(spark, folder), read_table(spark, folder, "coins"))


def forecast_ranges(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """The last week's forecasts with the range that holds nine of ten prices, learned from the time before and stored."""
    out = run_folder(spark, "forecast-ranges")
    before, week = _before_and_since(spark, folder, out, days)
    sinks.write_table(ranges.learn_ranges(before), f"{out}/ranges")
    return ranges.forecast_ranges(week, spark.read.parquet(f"{out}/ranges"))
