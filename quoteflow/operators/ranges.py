"""Ranges that hold the actual price a given share of the time, learned from how far prices moved before.

A price strays further the older the last known one is, so moves are kept apart by that age, in
classes that double: one step, two, up to four, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import BUCKET_SECONDS


def _age() -> Column:
    """The class of the last price's age: steps up to 2 to the power of this number."""
    return F.ceil(F.log2(F.greatest(F.col("elapsed_s") / BUCKET_SECONDS, F.lit(1.0)))).alias("age")


def learn_ranges(rows: DataFrame, share: float = 0.9) -> DataFrame:
    """The lowest and highest usual ratio of a price to the last one: per coin and age, per coin, and overall.

    `rows` are those of `price_model.price_features`; `level` tells how many of coin_id and age are
    left open.  The quantiles are approximate and merge, so no task needs all rows of a coin.  Without
    any forecast among the rows, nothing is learned.
    """
    ratio = F.when((F.col("last_price") > 0) & (F.col("actual") > 0), F.col("actual") / F.col("last_price"))
    tails = [(1 - share) / 2, (1 + share) / 2]
    found = rows.where("trend_prediction IS NOT NULL").select(_age(), "coin_id", ratio.alias("ratio")).rollup("coin_id", "age").agg(
        (F.grouping("age") + F.grouping("coin_id")).alias("level"), F.count("ratio").alias("n_moves"),
        F.percentile_approx("ratio", tails, 10_000).alias("_q"))
    return found.select("age", "coin_id", "level", "n_moves",
                        *[F.coalesce(F.col("_q")[k], F.lit(1.0)).alias(name) for k, name in enumerate(("down", "up"))])


def forecast_ranges(rows: DataFrame, learned: DataFrame, least: int = 100) -> DataFrame:
    """Rows with a forecast, each with the range around its coin's last known price.

    With fewer than `least` known moves of a coin at that age, its moves at every age count; with too
    few of these, the moves of all coins.  A row without an earlier positive price has its range around
    the forecast.
    """
    overall = learned.where("level = 2").first()
    known = learned.where(F.col("n_moves") >= least)
    own = known.where("level = 0").select("age", "coin_id", F.struct("down", "up").alias("own"))
    every = known.where("level = 1").select("coin_id", F.struct("down", "up").alias("every"))
    rows = rows.where("trend_prediction IS NOT NULL").withColumn("age", _age()).join(own, ["age", "coin_id"], "left").join(every, "coin_id", "left")
    middle = F.when(F.col("last_price") > 0, F.col("last_price")).otherwise(F.col("trend_prediction"))
    ends = [middle * F.coalesce(f"own.{end}", f"every.{end}", F.lit(overall and overall[end]).cast("double")) for end in ("down", "up")]
    return rows.select("feed", "coin_id", "bucket_start", "actual", F.col("trend_prediction").alias("prediction"),
                       F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
