"""Raw quote ticks: cleaning, five-minute resampling, bars and the snapshot grid.

Ticks arrive repeated (identical rows share a ``tick_id``), late, and with
null or NaN prices.  Every operator here groups by ``(feed, coin_id, bucket)``
first, so a hot feed or coin is reduced by map-side partial aggregation before
anything is shuffled; per-feed work afterwards is bounded by the number of
five-minute steps, not by the tick volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import BUCKET_SECONDS, bucket_of, bucket_start, usable_price

#: Snapshots whose steps travel as one row when a feed's grid is filled.
SNAPSHOT_BLOCK = 256


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a price that is neither null nor NaN (zero prices stay)."""
    return ticks.where(usable_price("price"))


def with_bucket(ticks: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    return ticks.withColumn("bucket", bucket_of("ts", step_s))


def _last_order() -> Column:
    # Latest tick by event time; ties go to the larger tick_id.
    return F.struct(F.col("ts"), F.col("tick_id"))


def resample(ticks: DataFrame, step_s: int = BUCKET_SECONDS, with_counts: bool = True) -> DataFrame:
    """Last usable price per feed, coin and epoch-aligned step.

    Output: feed, coin_id, bucket, bucket_start, price, last_ts and, with
    ``with_counts``, n_ticks (distinct usable ticks).  Arrival time plays no
    part: a late tick lands in the step of its ``ts``.  Repeated tick rows
    are identical, so they change neither the last price nor the count.
    """
    aggs = [
        F.max_by("price", _last_order()).alias("price"),
        F.max("ts").alias("last_ts"),
    ]
    if with_counts:
        aggs.append(F.count_distinct("tick_id").alias("n_ticks"))
    out = (
        with_bucket(usable_ticks(ticks).select("feed", "coin_id", "tick_id", "ts", "price"), step_s)
        .groupBy("feed", "coin_id", "bucket")
        .agg(*aggs)
        .withColumn("bucket_start", bucket_start("bucket", step_s))
    )
    cols = ["feed", "coin_id", "bucket", "bucket_start", "price", "last_ts"]
    return out.select(*cols, *(["n_ticks"] if with_counts else []))


def ohlc_bars(ticks: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Open, high, low, close, volume and tick count per feed, coin and step.

    Copies of a tick are folded first (per step and tick_id, so the dedup
    shuffle is keyed finely and skew-free), then each step is aggregated.
    """
    one_per_tick = (
        with_bucket(usable_ticks(ticks).select("feed", "coin_id", "tick_id", "ts", "price", "volume"), step_s)
        .groupBy("feed", "coin_id", "bucket", "tick_id")
        .agg(F.any_value("ts").alias("ts"), F.any_value("price").alias("price"),
             F.any_value("volume").alias("volume"))
    )
    return (
        one_per_tick.groupBy("feed", "coin_id", "bucket")
        .agg(
            F.min_by("price", F.struct(F.col("ts"), F.col("tick_id"))).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", _last_order()).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_ticks"),
        )
        .select("feed", "coin_id", bucket_start("bucket", step_s).alias("bucket_start"),
                "open", "high", "low", "close", "volume", "n_ticks")
    )


def with_snapshots(resampled: DataFrame) -> DataFrame:
    """Add to every row its snapshot's place among the feed's snapshots (see ``number_snapshots``)."""
    return placed(resampled).join(number_snapshots(resampled), ["feed", "bucket"])


def placed(resampled: DataFrame) -> DataFrame:
    """Prices with a feed, a coin and a time; others belong to no snapshot."""
    return resampled.where("feed IS NOT NULL AND coin_id IS NOT NULL AND bucket IS NOT NULL AND price IS NOT NULL")


def number_snapshots(resampled: DataFrame) -> DataFrame:
    """Each feed's snapshots (steps with a usable tick) once: feed, bucket and their place.

    Adds snapshot_no (from 1 in time order), prev_bucket (the feed's preceding
    snapshot), origin (the feed's first snapshot) and n_snapshots.  Only distinct
    steps are ordered over a whole feed: one row per five minutes, whatever its
    coins and ticks.  Rows without a feed, coin or time belong to no snapshot and go.
    """
    # Asking for the price, which is never null, makes this the same aggregate as the one that
    # the steps are joined to, so that its shuffle is reused and ticks are read only once.
    steps = placed(resampled).select("feed", "bucket").distinct()
    by_time = Window.partitionBy("feed").orderBy("bucket")
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return steps.select(
        "feed", "bucket", F.row_number().over(by_time).cast("bigint").alias("snapshot_no"), F.lag("bucket").over(by_time).alias("prev_bucket"),
        F.min("bucket").over(whole).alias("origin"), F.count("*").over(whole).alias("n_snapshots"))


def fill_snapshots(marks: DataFrame, snapshots: DataFrame, block: int = SNAPSHOT_BLOCK) -> DataFrame:
    """A row for every snapshot of a feed and each of its coins, with the coin's latest mark at or before it.

    ``marks`` has feed, coin_id, n_snapshots, snapshot_no and what the mark says; ``snapshots`` is
    ``number_snapshots`` of the feeds.  Adds bucket, and marked_no, the mark's own place.  Snapshots before
    a coin's first mark carry that one, so there marked_no is greater than snapshot_no.

    Only marks are shuffled and sorted: each stands for the run of snapshots up to the next one, and meets
    their steps in blocks of ``block`` snapshots, so the full grid first exists in the rows returned.
    """
    by_coin = Window.partitionBy("feed", "coin_id").orderBy("snapshot_no")
    # Places count from 0 here, and a run ends before _to.
    runs = marks.select(
        "*", F.when(F.lag("snapshot_no").over(by_coin).isNull(), 0).otherwise(F.col("snapshot_no") - 1).alias("_from"),
        F.coalesce(F.lead("snapshot_no").over(by_coin) - 1, F.col("n_snapshots")).alias("_to"),
    ).where("_from < _to").withColumnRenamed("snapshot_no", "marked_no")
    pieces = runs.withColumn("_block", F.explode(F.sequence(
        F.floor(F.col("_from") / block), F.floor((F.col("_to") - 1) / block))))
    steps = snapshots.groupBy("feed", F.floor((F.col("snapshot_no") - 1) / block).alias("_block")).agg(
        F.sort_array(F.collect_list("bucket")).alias("_steps"))
    begin = F.greatest(F.col("_from") - F.col("_block") * block, F.lit(0))
    end = F.least(F.col("_to") - F.col("_block") * block, F.lit(block))
    kept = [c for c in runs.columns if c not in ("_from", "_to")]
    return (
        pieces.join(steps, ["feed", "_block"])
        .select(*kept, (F.col("_block") * block + begin + 1).alias("_first"),
                F.posexplode(F.slice("_steps", (begin + 1).cast("int"), (end - begin).cast("int"))).alias("_place", "bucket"))
        .withColumn("snapshot_no", F.col("_first") + F.col("_place")).drop("_first", "_place")
    )


def dense_grid(resampled: DataFrame) -> DataFrame:
    """Snapshots x coins per feed, with a null price where a coin has no tick.

    A feed's coins are those with a usable tick in it.  Windows over this grid
    count snapshots, not ticks.  Its size per feed is snapshots x coins, both
    bounded (by the time span and the coin dimension).
    """
    prices = with_snapshots(resampled).select("feed", "coin_id", "snapshot_no", "n_snapshots", "price")
    filled = fill_snapshots(prices, number_snapshots(resampled))
    return filled.withColumn("price", F.when(F.col("snapshot_no") == F.col("marked_no"), F.col("price"))).drop("marked_no")


def lookback_ticks(ticks: DataFrame, as_of, minutes: int = 245) -> DataFrame:
    """Ticks whose event time lies in [as_of - minutes, as_of], both inclusive.

    ``as_of`` is a timestamp literal or column.  The filter is on ``ts`` alone,
    so it is pushed into the Parquet scan.
    """
    hi = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    lo = hi - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return (
        ticks.where((F.col("ts") >= lo) & (F.col("ts") <= hi))
        .select("tick_id", "feed", "coin_id", "ts", "price")
        .dropDuplicates(["tick_id"])
    )
