"""Dimension lookups: which coins each feed tracks, under which slug and symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The coin dimension has a fixed size (one row per listed coin), so it is
# always safe to broadcast; feeds grow with the data and are left to the
# optimizer, which broadcasts them only when their measured size allows.


def coin_dim(coins: DataFrame) -> DataFrame:
    return F.broadcast(coins.select("coin_id", "slug", "symbol", "name"))


def feed_coins(feeds: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per feed and tracked coin that the coin dimension holds.

    Output: feed, coin_id, slug, symbol, track_pos (1-based position in the
    tracked list).  Retired ids that no coin row holds are left out.
    """
    tracked = feeds.select("feed", F.posexplode("tracked").alias("pos", "coin_id"))
    return (
        tracked.join(coin_dim(coins), "coin_id")
        .groupBy("feed", "coin_id")
        .agg(F.min("pos").alias("pos"), F.first("slug").alias("slug"), F.first("symbol").alias("symbol"))
        .select("feed", "coin_id", "slug", "symbol", (F.col("pos") + 1).alias("track_pos"))
    )


def feed_coin_lists(feeds: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per feed with its tracked coins as an array of (coin_id, slug, symbol).

    Feeds whose tracked ids are all unknown get an empty array.  Each list is
    bounded by the tracked-list length.
    """
    fc = feed_coins(feeds, coins)
    lists = fc.groupBy("feed").agg(
        F.array_sort(F.collect_list(F.struct("track_pos", "coin_id", "slug", "symbol"))).alias("coins"))
    return (
        feeds.select("feed").join(lists, "feed", "left")
        .select("feed", F.coalesce("coins", F.array().cast(lists.schema["coins"].dataType)).alias("coins"))
    )
