"""The price board: per snapshot and coin, price move, forecast error and next forecast.

At every snapshot of a feed, each coin with a price shows the previous
snapshot's price, the change, the forecast made one step earlier, its error,
and the forecast for the next step.  Forecasts are rolling least-squares
trends over the feed's last ``cap`` snapshots (see ``operators.trend``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import (
    BUCKET_SECONDS,
    bucket_start,
    direction,
    format_label,
    format_percent,
    or_na,
    pct_change,
    prediction_error,
)
from quoteflow.operators.ticks import dense_grid, fill_snapshots, number_snapshots, resample, with_snapshots
from quoteflow.operators.trend import line_from_sums, predict_at, rolling_step_fits, step_fit_columns, step_prediction

BOARD_COLUMNS = [
    "feed", "coin_id", "bucket_start", "previous", "actual", "pct_change",
    "prediction", "prediction_error", "next_prediction",
]


def priced_series(ticks: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Sparse series: one row per feed, coin and snapshot where the coin has a price.

    Carries snapshot_no, the feed's previous snapshot step, the step offset
    ``x`` from the feed's first snapshot and the feed's snapshot count.
    """
    return series_from_resampled(resample(ticks, step_s, with_counts=False))


def series_from_resampled(res: DataFrame) -> DataFrame:
    """The sparse series of ``priced_series`` from already resampled prices."""
    return with_snapshots(res.select("feed", "coin_id", "bucket", "price")).withColumn(
        "x", F.col("bucket") - F.col("origin"))


def board_rows(ticks: DataFrame, cap: int = 50, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Every board a feed has shown: one row per feed, coin and non-first snapshot with a price.

    previous is the coin's price at the feed's preceding snapshot (null when
    absent there); prediction is the forecast made at that preceding snapshot
    for one step after it; next_prediction is the forecast made now.
    Also returns ``snapshot_no``, ``n_snapshots`` and ``bucket`` for callers.
    """
    return board_rows_from_series(priced_series(ticks, step_s), cap, step_s)


def board_rows_from_series(series: DataFrame, cap: int = 50, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Board rows from a sparse priced series (see ``priced_series``)."""
    fits = rolling_step_fits(series, cap, prefixes=("cur_", "prev_"))
    by_coin = Window.partitionBy("feed", "coin_id").orderBy("snapshot_no")
    prev_x = F.col("prev_bucket") - F.col("origin")
    previous = F.when(F.lag("snapshot_no").over(by_coin) == F.col("snapshot_no") - 1,
                      F.lag("price").over(by_coin))
    return (
        fits.withColumn("previous", previous)
        .withColumn("prediction", step_prediction("prev_", prev_x + 1))
        .withColumn("next_prediction", step_prediction("cur_", F.col("x") + 1))
        .where(F.col("snapshot_no") > 1)
        .select(
            "feed", "coin_id", bucket_start("bucket", step_s).alias("bucket_start"),
            "previous", F.col("price").alias("actual"),
            pct_change("price", "previous").alias("pct_change"),
            "prediction",
            prediction_error("price", "prediction").alias("prediction_error"),
            "next_prediction", "snapshot_no", "n_snapshots", "bucket",
        )
    )


def board_history(ticks: DataFrame, cap: int = 50, step_s: int = BUCKET_SECONDS) -> DataFrame:
    return board_rows(ticks, cap, step_s).select(*BOARD_COLUMNS)


def latest_board(ticks: DataFrame, cap: int = 50, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """The board on show now: board rows at each feed's latest snapshot.

    Only the feed's last ``cap + 1`` snapshots reach the windows: the two
    forecasts and the previous price of the latest snapshot need no more.
    """
    series = priced_series(ticks, step_s).where(F.col("snapshot_no") >= F.col("n_snapshots") - cap)
    rows = board_rows_from_series(series, cap, step_s)
    return rows.where(F.col("snapshot_no") == F.col("n_snapshots")).select(*BOARD_COLUMNS)


def board_display(board: DataFrame) -> DataFrame:
    """The board's numbers as shown: percent text, N/A markers and the change class."""
    return board.select(
        "feed", "coin_id",
        format_percent("pct_change").alias("pct_text"),
        format_percent("prediction_error").alias("error_text"),
        or_na("prediction").alias("prediction_shown"),
        or_na("next_prediction").alias("next_shown"),
        direction("pct_change").alias("direction"),
    )


def board_times(ticks: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Times under each feed's board: previous and latest snapshot, and forecast targets."""
    snaps = number_snapshots(resample(ticks, step_s, with_counts=False))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_s))
    return (
        snaps.where((F.col("snapshot_no") == F.col("n_snapshots")) & (F.col("n_snapshots") >= 2))
        .select(
            "feed",
            bucket_start("prev_bucket", step_s).alias("previous_ts"),
            bucket_start("bucket", step_s).alias("actual_ts"),
        )
        .withColumn("prediction_ts", F.col("previous_ts") + step)
        .withColumn("next_prediction_ts", F.col("actual_ts") + step)
        .withColumn("next_label", format_label("next_prediction_ts"))
    )


def top_movers(board: DataFrame, k: int = 3) -> DataFrame:
    """Per feed and snapshot, the k coins with the largest absolute change."""
    w = Window.partitionBy("feed", "bucket_start").orderBy(F.abs("pct_change").desc(), F.col("coin_id"))
    return (
        board.where(F.col("pct_change").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("feed", "bucket_start", "rank", "coin_id", "pct_change", "previous", "actual")
    )


def forecast_backtest(board: DataFrame) -> DataFrame:
    """Error sizes, bias and direction hits of the rolling forecasts per feed and coin."""
    scored = F.col("prediction").isNotNull() & F.col("prediction_error").isNotNull()
    judged = scored & F.col("previous").isNotNull()
    hit = judged & (F.signum(F.col("prediction") - F.col("previous"))
                    == F.signum(F.col("actual") - F.col("previous")))
    return (
        board.groupBy("feed", "coin_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(F.when(scored, 1)).alias("n_scored"),
            F.avg(F.when(scored, F.abs(F.col("actual") - F.col("prediction")))).alias("mae"),
            F.avg(F.when(scored, F.abs("prediction_error"))).alias("mape"),
            F.avg(F.when(scored, F.col("prediction_error"))).alias("bias"),
            F.count(F.when(hit, 1)).alias("direction_hits"),
            F.count(F.when(judged, 1)).alias("_judged"),
        )
        .withColumn("direction_share", F.when(F.col("_judged") > 0, F.col("direction_hits") / F.col("_judged")))
        .drop("_judged")
    )


def rolling_forecast(ticks: DataFrame, cap: int = 50, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Every snapshot's refit for every coin of the feed (snapshots x coins rows).

    A coin's window content only changes at *events*: a priced snapshot
    (a point enters) and the snapshot ``cap`` steps after it (the point
    leaves).  So lines are fitted on the sparse event rows only (at most
    twice the priced points), and each holds for the feed's snapshots up to
    the coin's next event.
    """
    res = resample(ticks, step_s, with_counts=False)
    enters = F.struct("snapshot_no", "x", "price")
    leaves = F.struct((F.col("snapshot_no") + cap).alias("snapshot_no"), F.lit(None).cast("bigint").alias("x"),
                      F.lit(None).cast("double").alias("price"))
    events = (
        series_from_resampled(res)
        .select("feed", "coin_id", "origin", "n_snapshots", F.inline(F.array(enters, leaves)))
        .where(F.col("snapshot_no") <= F.col("n_snapshots"))
    )
    fits = rolling_step_fits(events, cap, prefixes=("cur_",))
    mean_x, _, slope = line_from_sums(*[F.col(f"cur_{c}") for c in ("n", "sx", "sxx", "sy", "sxy")])
    line = step_fit_columns("cur_", F.col("origin"), step_s)
    lines = fits.select("feed", "coin_id", "snapshot_no", "n_snapshots", "origin", mean_x.alias("_mean_x"),
                        slope.alias("_step_slope"), *[c.alias(name) for name, c in line.items()])
    fitted = F.col("snapshot_no") >= F.col("marked_no")
    target = F.col("bucket") - F.col("origin") + 1
    return fill_snapshots(lines, number_snapshots(res)).select(
        "feed", "coin_id", bucket_start("bucket", step_s).alias("bucket_start"),
        F.when(fitted, F.col("n_points")).otherwise(0).alias("n_points"),
        *[F.when(fitted, F.col(c)).alias(c) for c in ("mean_epoch", "mean_price", "slope")],
        F.when(fitted, predict_at(F.col("_mean_x"), F.col("mean_price"), F.col("_step_slope"), target)).alias("next_prediction"),
    )


def dense_snapshot_grid(ticks: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    grid = dense_grid(resample(ticks, step_s, with_counts=False))
    return grid.select("feed", "coin_id", bucket_start("bucket", step_s).alias("bucket_start"),
                       "snapshot_no", "price")


def forecast_horizon_accuracy(ticks: DataFrame, horizons: int = 6, cap: int = 50,
                              step_s: int = BUCKET_SECONDS) -> DataFrame:
    """How the trend forecast degrades with the horizon, per coin and steps ahead.

    At every snapshot where a coin has a price, the fit over the feed's last
    ``cap`` snapshots is evaluated 1 to ``horizons`` five-minute steps ahead and
    compared with the coin's price at that step, when the feed has one there.
    Output per coin_id and steps_ahead: n (scored forecasts), mape (mean
    absolute error relative to the forecast, in percent, over non-zero
    forecasts) and bias (mean signed error in percent).
    """
    series = priced_series(ticks, step_s)
    fits = rolling_step_fits(series, cap, prefixes=("cur_",))
    ahead = fits.select(
        "feed", "coin_id", "x", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("steps_ahead"),
        *[c for c in fits.columns if c.startswith("cur_")], "bucket",
    ).select(
        "feed", "coin_id", "steps_ahead", (F.col("bucket") + F.col("steps_ahead")).alias("bucket"),
        step_prediction("cur_", F.col("x") + F.col("steps_ahead")).alias("forecast"),
    )
    actual = series.select("feed", "coin_id", "bucket", F.col("price").alias("actual"))
    err = prediction_error("actual", "forecast")
    return (
        ahead.join(actual, ["feed", "coin_id", "bucket"])
        .groupBy("coin_id", "steps_ahead")
        .agg(F.count(err).alias("n"), F.avg(F.abs(err)).alias("mape"), F.avg(err).alias("bias"))
    )
