"""The grid of a feed's snapshots and coins is filled from few rows, whatever its size."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import board
from quoteflow.operators.ticks import fill_snapshots, number_snapshots, with_snapshots

# Invented steps: two feeds with holes, coins that start late, end early or are priced once.
PRICED = {("a", 1): [3, 4, 5, 9, 10, 20, 21], ("a", 2): [9], ("a", 3): [4, 21], ("b", 1): [7], ("b", 2): [8, 30]}


def ticks(spark):
    start = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    rows = [(n, feed, coin, start + dt.timedelta(minutes=5 * step), float(coin * 100 + step))
            for n, (feed, coin, step) in enumerate((f, c, s) for (f, c), steps in PRICED.items() for s in steps)]
    return spark.createDataFrame(rows, "tick_id long, feed string, coin_id long, ts timestamp, price double")


@pytest.mark.parametrize("block", [1, 2, 3, 256])
def test_every_snapshot_holds_the_latest_mark_of_each_coin(spark, block):
    prices = spark.createDataFrame([(f, c, s, float(s)) for (f, c), steps in PRICED.items() for s in steps],
                                   "feed string, coin_id long, bucket long, price double")
    marks = with_snapshots(prices).select("feed", "coin_id", "snapshot_no", "n_snapshots", F.col("bucket").alias("said"))
    got = fill_snapshots(marks, number_snapshots(prices), block).select("feed", "coin_id", "snapshot_no", "bucket", "said")
    expected = []
    for (feed, coin), steps in PRICED.items():
        snapshots = sorted({s for (f, _), other in PRICED.items() if f == feed for s in other})
        expected += [(feed, coin, n, s, max((p for p in steps if p <= s), default=steps[0]))
                     for n, s in enumerate(snapshots, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("query", [board.rolling_forecast, board.dense_snapshot_grid])
def test_the_full_grid_is_neither_shuffled_nor_sorted(spark, query):
    plan = query(ticks(spark))._jdf.queryExecution().executedPlan().toString()
    filled = plan.split("Generate ")[0]
    assert not [step for step in ("Exchange", "Sort", "Window", "Join") if step in filled]
