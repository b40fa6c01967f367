"""The snapshot topic: message validation and decoding.

A message is good when it has a key (the feed name) and its value is valid
UTF-8 holding a JSON object whose ``timestamp`` field is a string.  Good
messages are decoded under a declared schema with one field per tracked coin
slug; the schema is built from the feed and coin dimensions, whose size is
bounded by the coin dimension, before any stream starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.jsonvals import is_json_object, json_at, json_double, json_kind, json_text
from quoteflow.sources.dims import feed_coin_lists, feed_coins

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Exact repeats (same topic, partition and offset) count once; resends stay."""
    return messages.dropDuplicates(MESSAGE_ID)


def tracked_slugs(feeds: DataFrame, coins: DataFrame) -> list[str]:
    """Sorted slugs tracked by any feed: the fields of the decoding schema.

    The coin dimension, which has a fixed size, bounds the list.
    """
    return sorted(r.slug for r in feed_coins(feeds, coins).select("slug").distinct().collect())


def snapshot_schema(slugs: list[str]) -> T.StructType:
    """Declared message schema: the time field and one VARIANT field per slug."""
    fields = [T.StructField("timestamp", T.VariantType())]
    fields += [T.StructField(s, T.VariantType()) for s in slugs if s != "timestamp"]
    return T.StructType(fields)


def message_reason(key: Column, value: Column, text: Column, ts_text: Column) -> Column:
    """First reason a message cannot be decoded, or null for a good message."""
    return (
        F.when(key.isNull(), F.lit("no_key"))
        .when(value.isNull(), F.lit("no_value"))
        .when(~F.is_valid_utf8(value), F.lit("bad_utf8"))
        .when(~is_json_object(text), F.lit("not_json"))
        .when(ts_text.isNull(), F.lit("no_timestamp"))
    )


def classify_messages(messages: DataFrame, slugs: list[str]) -> DataFrame:
    """Add feed, text, parsed struct ``j``, snapshot_ts, reason and good to each message."""
    schema = snapshot_schema(slugs)
    text = F.col("value").cast("string")
    feed = F.when(F.col("key").isNotNull() & F.is_valid_utf8("key"), F.col("key").cast("string"))
    return (
        messages.withColumn("feed", feed)
        .withColumn("j", F.from_json(text, schema))
        .withColumn("snapshot_ts", json_text(F.col("j.timestamp")))
        .withColumn("reason", message_reason(F.col("key"), F.col("value"), text, F.col("snapshot_ts")))
        .withColumn("good", F.col("reason").isNull())
    )


def decoded_entries(classified: DataFrame, feeds: DataFrame, coins: DataFrame, slugs: list[str]) -> DataFrame:
    """Good messages with ``entries``: their tracked coins' (slug, symbol, price), in slug order.

    A coin entry counts when it is a JSON object; its price is read when it is
    a JSON number; other keys and untracked coins are ignored.
    """
    lists = feed_coin_lists(feeds, coins).select(
        "feed", F.transform("coins", lambda c: c["slug"]).alias("tracked"))
    present = F.filter(
        F.array(*[F.struct(F.lit(s).alias("slug"), F.col("j")[s].alias("v")) for s in slugs if s != "timestamp"]),
        lambda e: e["v"].isNotNull() & json_kind(e["v"]).startswith("OBJECT"),
    )
    kept = F.filter(F.col("_present"), lambda e: F.array_contains(F.col("tracked"), e["slug"]))
    entries = F.transform(kept, lambda e: F.struct(
        e["slug"].alias("slug"),
        F.try_variant_get(e["v"], "$.symbol", "string").alias("symbol"),
        json_double(json_at(e["v"], "$.price")).alias("price"),
    ))
    return (
        classified.where("good")
        .join(lists, "feed", "left")
        .withColumn("tracked", F.coalesce("tracked", F.array().cast("array<string>")))
        .withColumn("_present", present)
        .withColumn("entries", entries)
        .drop("_present", "j")
    )


def decode_rows(entries: DataFrame) -> DataFrame:
    """Long rows: one per good message and decoded coin, or one null row without coins."""
    return (
        entries.select("partition", "offset", "feed", "snapshot_ts", F.explode_outer("entries").alias("e"))
        .select("partition", "offset", "feed", "snapshot_ts", F.col("e.slug").alias("slug"),
                F.col("e.symbol").alias("symbol"), F.col("e.price").alias("price"))
    )
