"""Trend forecasts from histories of several lengths at once, to choose how much history to use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.trend import line_from_sums, predict_at


def window_forecasts(series: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add `forecasts`: per length, the price that the trend over the feed's last so many snapshots gave for this step.

    `series` is the sparse priced series (see ``operators.board``).  Every length's sums are the
    difference of two running sums, and all lengths share the running sums up to the snapshot before.
    Prices count from the coin's first one in the feed, which keeps the sums small and the differences exact enough.
    """
    by_coin = Window.partitionBy("feed", "coin_id").orderBy("snapshot_no")
    series = series.withColumn("_base", F.first("price").over(by_coin)).withColumn("_y", F.col("price") - F.col("_base"))
    terms = {"n": F.lit(1).cast("bigint"), "sx": F.col("x"), "sxx": F.col("x") * F.col("x"),
             "sy": F.col("_y"), "sxy": F.col("x") * F.col("_y")}

    def upto(back: int):
        frame = by_coin.rangeBetween(Window.unboundedPreceding, -back)
        return F.struct(*[F.coalesce(F.sum(term).over(frame), F.lit(0)).alias(name) for name, term in terms.items()])

    rows = series.select("*", upto(1).alias("_all"), *[upto(w + 1).alias(f"_before{w}") for w in lengths])
    target = F.col("prev_bucket") - F.col("origin") + 1

    def forecast(w: int):
        n, sx, sxx, sy, sxy = [F.col("_all")[name] - F.col(f"_before{w}")[name] for name in terms]
        mean_x, mean_y, slope = line_from_sums(n, sx, sxx, sy, sxy)
        return F.when(n > 0, F.col("_base") + predict_at(mean_x, mean_y, slope, target))

    forecasts = F.array(*[F.struct(F.lit(w).alias("window_snapshots"), forecast(w).alias("prediction")) for w in lengths])
    return rows.select(*[c for c in series.columns if not c.startswith("_")], forecasts.alias("forecasts"))


def trend_window_selection(series: DataFrame, lengths: Sequence[int] = (1, 10, 25, 50, 100)) -> DataFrame:
    """Per coin and length: how far the forecasts were off on average, and which length was best.

    Only steps whose coin had a price in the feed's preceding snapshot are scored, so all lengths are
    judged on the same steps.  Length 1 assumes that the price stays.  Of equals, the shorter is best.
    """
    by_coin = Window.partitionBy("feed", "coin_id").orderBy("snapshot_no")
    scored = window_forecasts(series, lengths).withColumn("_last", F.lag("snapshot_no").over(by_coin)).where("_last = snapshot_no - 1")
    errors = scored.select("coin_id", "price", F.inline("forecasts")).groupBy("coin_id", "window_snapshots").agg(
        F.count("*").alias("n_scored"), F.avg(F.abs(F.col("price") - F.col("prediction"))).alias("mae"))
    best = F.min(F.struct("mae", "window_snapshots")).over(Window.partitionBy("coin_id"))["window_snapshots"]
    return errors.withColumn("is_best", F.col("window_snapshots") == best)
