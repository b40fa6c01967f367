"""The snapshot topic against the snapshot store: what only one of them has, and how to restore what the store lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import usable_price
from quoteflow.operators.history import last_entry_per_slug
from quoteflow.operators.messages import Topic
from quoteflow.sources.dims import feed_coin_lists


def _prices(entries: Column, tracked: Column) -> Column:
    """The (slug, price) pairs of tracked coins with a price."""
    priced = F.filter(entries, lambda e: F.array_contains(tracked, e["slug"]) & usable_price(e["price"]))
    return F.coalesce(F.transform(priced, lambda e: F.struct(e["slug"].alias("slug"), e["price"].alias("price"))),
                      F.array().cast("array<struct<slug: string, price: double>>"))


def compare_topic_and_store(messages: DataFrame, docs: DataFrame, feeds: DataFrame, coins: DataFrame) -> DataFrame:
    """Snapshots, by feed and time text, on which the topic and the store differ.

    Output: feed, snapshot_ts, problem (not_stored, not_published or prices_differ), n_coins (tracked
    coins whose price differs or is on one side only), and the message's `quotes` and `published_at`.
    Of several messages or documents of one snapshot the latest counts.  Both sides meet in one
    grouping, in which each task first reduces its own rows.
    """
    sent = Topic(messages, feeds, coins).entries().select(
        "feed", "snapshot_ts", F.struct("timestamp", "partition", "offset", "entries").alias("sent"))
    kept = docs.select("feed", F.col("timestamp").alias("snapshot_ts"), F.struct("inserted_at", "doc_id", "quotes").alias("kept"))
    both = sent.unionByName(kept, allowMissingColumns=True).groupBy("feed", "snapshot_ts").agg(F.max("sent").alias("sent"), F.max("kept").alias("kept"))
    tracked = feed_coin_lists(feeds, coins).select("feed", F.col("coins.slug").alias("tracked"))
    both = both.join(tracked, "feed", "left").select(
        "feed", "snapshot_ts", "sent", "kept",
        _prices(F.col("sent.entries"), F.col("tracked")).alias("_sent"),
        _prices(last_entry_per_slug(F.col("kept.quotes")), F.col("tracked")).alias("_kept"))
    n_coins = F.size(F.array_union("_sent.slug", "_kept.slug")) - F.size(F.array_intersect("_sent", "_kept"))
    problem = (F.when(F.col("kept").isNull(), "not_stored").when(F.col("sent").isNull(), "not_published")
               .when(n_coins > 0, "prices_differ"))
    return both.select("feed", "snapshot_ts", problem.alias("problem"), n_coins.cast("bigint").alias("n_coins"),
                       F.col("sent.entries").alias("quotes"), F.col("sent.timestamp").alias("published_at")).where("problem IS NOT NULL")


def lost_documents(differences: DataFrame) -> DataFrame:
    """One document for each snapshot that the store lost; the same snapshot always gets the same doc_id."""
    return differences.where("problem = 'not_stored'").select(
        F.sha2(F.to_json(F.array("feed", "snapshot_ts")), 256).substr(1, 24).alias("doc_id"), "feed",
        F.col("published_at").alias("inserted_at"), F.col("snapshot_ts").alias("timestamp"), "quotes")
