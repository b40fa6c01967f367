"""One price table out of everything that ever recorded a price: ticks, provider responses, topics and stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import BUCKET_SECONDS, bucket_of, bucket_start, epoch_of_text, usable_price
from quoteflow.operators.history import points
from quoteflow.operators.messages import Topic
from quoteflow.sources.payloads import history_quotes, listing_entries, parse_history_bodies, parse_listing_bodies

OBSERVED = ["feed", "coin_id", "ts", "price"]


def _priced(rows: DataFrame) -> DataFrame:
    return rows.select(*OBSERVED).where(F.col("ts").isNotNull() & usable_price("price"))


def response_prices(listings: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices of accepted listing and backfill responses.

    Where one body repeats a coin and time, its later entry counts, even one without a price.
    """
    last = F.max_by("price", "position").alias("price")
    listed = listing_entries(parse_listing_bodies(listings).where("accepted")).withColumn("epoch_s", epoch_of_text("snapshot_ts"))
    listed = listed.groupBy("response_id", "feed", "coin_id", "epoch_s").agg(last)
    quoted = history_quotes(parse_history_bodies(requests).where("accepted"))
    quoted = quoted.groupBy("request_id", "feed", "coin_id", "quote_ts", F.col("quote_epoch").alias("epoch_s")).agg(last)
    return tuple(_priced(t.withColumn("ts", F.timestamp_seconds("epoch_s"))) for t in (listed, quoted))


def slug_prices(rows: DataFrame, coins: DataFrame) -> DataFrame:
    """Prices given by slug and epoch_s; of coins that share a slug, the one with the smallest id counts."""
    slugs = F.broadcast(coins.groupBy("slug").agg(F.min("coin_id").alias("coin_id")))  # the coin dimension has a fixed size
    return _priced(rows.join(slugs, "slug").withColumn("ts", F.timestamp_seconds("epoch_s")))


def topic_prices(messages: DataFrame, feeds: DataFrame, coins: DataFrame) -> DataFrame:
    """Prices of the tracked coins in good snapshot messages."""
    entries = Topic(messages, feeds, coins).entries().select("feed", epoch_of_text("snapshot_ts").alias("epoch_s"), F.inline("entries"))
    return slug_prices(entries, coins)


def price_archive(observed: list[DataFrame], coins: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Per feed, coin and step with an observation, the latest price, its time, and how many of the tables saw the coin.

    Each table gives feed, coin_id, ts and price.  At equal times the highest price counts, so neither
    the order of tables nor copies of rows change anything.  Coins that the dimension lacks are left out.
    """
    # A bit for each table keeps partial sums at one number a key.
    rows = reduce(DataFrame.unionByName, [t.withColumn("_table", F.lit(1 << k)) for k, t in enumerate(observed)])
    known = F.broadcast(coins.select("coin_id").distinct())
    found = rows.join(known, "coin_id", "left_semi").groupBy("feed", "coin_id", bucket_of("ts", step_s).alias("bucket")).agg(
        F.max(F.struct("ts", "price")).alias("_last"), F.bit_or("_table").alias("_tables"))
    return found.select("feed", "coin_id", bucket_start("bucket", step_s).alias("bucket_start"), F.col("_last.price").alias("price"),
                        F.col("_last.ts").alias("observed_at"), F.bit_count("_tables").cast("bigint").alias("n_tables"))


def document_prices(docs: DataFrame, coins: DataFrame) -> DataFrame:
    """Prices of history documents."""
    return slug_prices(points(docs), coins)
