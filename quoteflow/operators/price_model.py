"""One price model for all feeds and coins: trained once, stored, and loaded again to forecast.

It learns how far a price moves from its last known value, relative to that value, from where the
trend points and how the coin moved last.  So one set of weights fits cheap and dear coins alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["to_trend", "last_move"]
#: Moves count up to a tenth, so that a damaged price cannot bend the model.
LARGEST_MOVE = 0.1


def _move(to: Column, since: Column) -> Column:
    return F.when(since > 0, F.greatest(F.least((to - since) / since, F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE)))


def price_features(board: DataFrame) -> DataFrame:
    """Board rows with the last known price, its age and the features, all from earlier snapshots only."""
    by_coin = Window.partitionBy("feed", "coin_id").orderBy("bucket_start")
    rows = board.select("feed", "coin_id", "bucket_start", "actual", F.col("prediction").alias("trend_prediction"),
                        F.coalesce("previous", F.lag("actual").over(by_coin)).alias("last_price"),
                        (F.unix_seconds("bucket_start") - F.unix_seconds(F.lag("bucket_start").over(by_coin))).alias("elapsed_s"))
    rows = rows.withColumn("_earlier", F.lag("last_price").over(by_coin))
    return rows.select(
        "feed", "coin_id", "bucket_start", "actual", "trend_prediction", "last_price", "elapsed_s",
        F.coalesce(_move(F.col("trend_prediction"), F.col("last_price")), F.lit(0.0)).alias("to_trend"),
        F.coalesce(_move(F.col("last_price"), F.col("_earlier")), F.lit(0.0)).alias("last_move"),
        _move(F.col("actual"), F.col("last_price")).alias("move"))


def train(rows: DataFrame) -> PipelineModel:
    """Fit the model to rows of `price_features` whose move is known."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LinearRegression(featuresCol="features", labelCol="move", predictionCol="expected_move", regParam=1e-9)]
    return Pipeline(stages=steps).fit(rows.where("move IS NOT NULL"))


def forecast(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `model_prediction`: the last price and the expected move; the trend's where no positive price is known."""
    found = F.when(F.col("last_price") > 0, F.col("last_price") * (1 + F.col("expected_move")))
    return model.transform(rows).select(
        "feed", "coin_id", "bucket_start", "actual", "trend_prediction", F.coalesce(found, "trend_prediction").alias("model_prediction"))
