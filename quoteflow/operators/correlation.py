"""Which coins move together: correlations of hourly price changes for every pair of coins."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import bucket_of, usable_price
from quoteflow.sources.dims import coin_dim

_SUMS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def hourly_changes(ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Percent change of each coin's mean hourly price since the hour before: coin_id, hour, change.

    All feeds' ticks weigh the same; a repeated tick counts once.
    """
    usable = usable_price("price") & (F.col("price") > 0) & (F.col("price") < float("inf"))
    once = ticks.where(usable).select("tick_id", "coin_id", bucket_of("ts", 3600).alias("hour"), "price").groupBy(
        "coin_id", "hour", "tick_id").agg(F.any_value("price").alias("price"))
    hours = once.groupBy("coin_id", "hour").agg(F.avg("price").alias("price")).join(coin_dim(coins).select("coin_id"), "coin_id", "left_semi")
    by_hour = Window.partitionBy("coin_id").orderBy("hour")
    before = F.when(F.lag("hour").over(by_hour) == F.col("hour") - 1, F.lag("price").over(by_hour))
    return hours.select("coin_id", "hour", ((F.col("price") - before) / before * 100).alias("change")).where("change IS NOT NULL")


def _pair_sums(rows):
    """Sums over common hours for each pair of a block of coins and another, as matrix products."""
    import numpy as np
    import pyarrow as pa

    coin, hour, change = (rows[c].to_numpy() for c in ("coin_id", "hour", "change"))
    coins, column = np.unique(coin, return_inverse=True)
    _, line = np.unique(hour, return_inverse=True)
    x = np.zeros((line.max() + 1, len(coins)))
    there = np.zeros_like(x)
    x[line, column], there[line, column] = change, 1
    n, s, ss, both = there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
    first, second, block = rows["first"][0].as_py(), rows["second"][0].as_py(), np.zeros(len(coins), dtype=np.int64)
    block[column] = rows["block"].to_numpy()
    a, b = np.nonzero((n > 0) & (coins[:, None] < coins) & (np.minimum(block[:, None], block) == first) & (np.maximum(block[:, None], block) == second))
    return pa.table({"coin_a": coins[a], "coin_b": coins[b], "n": n[a, b], "sa": s[a, b], "sb": s[b, a],
                     "saa": ss[a, b], "sbb": ss[b, a], "sab": both[a, b]})


def coin_correlations(ticks: DataFrame, coins: DataFrame, block: int = 256, hours: int = 24 * 90) -> DataFrame:
    """Per pair of coins with two or more common hours: n_hours and Pearson's correlation of their changes.

    Each task takes the hours of one stretch of time for two blocks of coins, so there is never a row
    for every pair and hour.  The correlation is null if either coin always changed by the same.
    """
    changes = hourly_changes(ticks, coins)
    mean = F.avg("change").over(Window.partitionBy("coin_id"))  # centred, so that sums lose no digits
    changes = changes.select("coin_id", "hour", (F.col("change") - mean).alias("change"), F.floor(F.col("coin_id") / block).alias("block"))
    blocks = coins.select(F.floor(F.col("coin_id") / block)).distinct().collect()  # of the coin dimension, which has a fixed size
    dealt = changes.withColumn("_other", F.explode(F.array(*[F.lit(r[0]) for r in blocks]).cast("array<bigint>"))).select(
        "*", F.least("block", "_other").alias("first"), F.greatest("block", "_other").alias("second"), F.floor(F.col("hour") / hours).alias("_stretch"))
    schema = "coin_a bigint, coin_b bigint, " + ", ".join(f"{c} double" for c in _SUMS)
    sums = dealt.groupBy("first", "second", "_stretch").applyInArrow(_pair_sums, schema)
    total = sums.groupBy("coin_a", "coin_b").agg(*[F.sum(c).alias(c) for c in _SUMS]).where("n >= 2")
    n, sa, sb, saa, sbb, sab = map(F.col, _SUMS)
    va, vb = n * saa - sa * sa, n * sbb - sb * sb
    varied = (va > 1e-12 * n * saa) & (vb > 1e-12 * n * sbb)
    return total.select("coin_a", "coin_b", n.cast("bigint").alias("n_hours"),
                        F.when(varied, (n * sab - sa * sb) / F.sqrt(va) / F.sqrt(vb)).alias("correlation"))


# This runs in Python workers; shipped by value, it needs no installed copy there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
