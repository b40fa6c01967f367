"""The history store against raw ticks: checking its prices and filling its gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import BUCKET_SECONDS, bucket_start, pct_change
from quoteflow.operators.asof import latest_before
from quoteflow.operators.history import distinct_docs, snapshot_ticks, with_epoch
from quoteflow.operators.ticks import resample, usable_ticks
from quoteflow.sources.dims import feed_coins


def stored_price_check(docs: DataFrame, ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Every stored price beside the feed's latest tick of that coin at or before its time.

    A slug that several coins share stands for the one with the smallest id.  Prices without such a
    coin or tick have null tick columns.
    """
    slugs = F.broadcast(coins.groupBy("slug").agg(F.min("coin_id").alias("coin_id")))  # the coin dimension has a fixed size
    stored = snapshot_ticks(docs).select("doc_id", "feed", "slug", "epoch_s", "price", F.timestamp_seconds("epoch_s").alias("ts"))
    seen = usable_ticks(ticks).select("feed", "coin_id", "ts", "tick_id", "price")
    found = latest_before(stored.join(slugs, "slug", "left"), seen, ["feed", "coin_id"], at="ts", tie="tick_id")
    age = (F.unix_micros("ts") - F.unix_micros("event.ts")) / 1_000_000
    return found.select("doc_id", "feed", "slug", "epoch_s", "price", F.col("event.tick_id").alias("tick_id"),
                        F.col("event.price").alias("tick_price"), age.alias("tick_age_s"),
                        pct_change(F.col("price"), F.col("event.price")).alias("diff_pct"))


def gap_prices(docs: DataFrame, ticks: DataFrame, feeds: DataFrame, coins: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Prices of tracked coins in the steps that a feed's store misses between its first and last one.

    A step counts as covered if any document has its time, even one without prices.  Nothing is carried
    over from other steps: a missing step without ticks stays missing.
    """
    covered = with_epoch(distinct_docs(docs)).where("epoch_s IS NOT NULL").select(
        "feed", F.floor(F.col("epoch_s") / step_s).alias("bucket")).distinct()
    span = covered.groupBy("feed").agg(F.min("bucket").alias("_first"), F.max("bucket").alias("_last"))
    prices = resample(ticks, step_s, with_counts=False).select("feed", "coin_id", "bucket", "price")
    missed = prices.join(span, "feed").where("bucket > _first AND bucket < _last").join(covered, ["feed", "bucket"], "left_anti")
    return missed.join(feed_coins(feeds, coins), ["feed", "coin_id"]).select(
        "feed", F.date_format(bucket_start("bucket", step_s), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("snapshot_ts"),
        "coin_id", "slug", "symbol", "price")


def gap_documents(prices: DataFrame) -> DataFrame:
    """History documents from `gap_prices`, one per step; the same gap always gets the same doc_id."""
    quote = F.struct("slug", "symbol", "price")
    return prices.groupBy("feed", "snapshot_ts").agg(F.array_sort(F.collect_list(quote)).alias("quotes")).select(
        F.sha2(F.concat_ws("\n", "feed", "snapshot_ts"), 256).substr(1, 24).alias("doc_id"), "feed", F.lit("repair").alias("source"),
        F.to_timestamp("snapshot_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSX").alias("inserted_at"), F.col("snapshot_ts").alias("timestamp"), "quotes")
