"""Provider response bodies: validation and parsing of listings and backfill quotes.

Bodies are JSON text, sometimes null, HTML, truncated or error envelopes.
They are parsed once with a declared schema whose untrusted parts are
VARIANT, then every rule (acceptance, entry ids, prices, time text) is a
column expression, so parsing runs in whole-stage code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import epoch_of_text
from quoteflow.functions.jsonvals import (
    is_json_object,
    json_at,
    json_bigint,
    json_double,
    json_text,
)

LISTING_BODY_SCHEMA = (
    "struct<status: struct<timestamp: variant, error_message: variant>, data: array<variant>>"
)
HISTORY_BODY_SCHEMA = (
    "struct<status: struct<timestamp: variant, error_message: variant>, "
    "data: struct<quotes: array<variant>>>"
)


def _reason(body: Column, is_obj: Column, error: Column, has_data: Column) -> Column:
    return (
        F.when(body.isNull(), F.lit("no_body"))
        .when(~is_obj, F.lit("not_json"))
        .when(error.isNotNull() & (error != ""), F.lit("provider_error"))
        .when(~has_data, F.lit("no_data"))
    )


def parse_listing_bodies(responses: DataFrame) -> DataFrame:
    """Add parsed fields to listing responses.

    Adds: is_object, snapshot_ts (status.timestamp when a string),
    error_message (when a string), entries (the data array, or null),
    reason (first of no_body, not_json, provider_error, no_data) and accepted.
    """
    j = F.from_json(F.col("body"), LISTING_BODY_SCHEMA)
    out = (
        responses.withColumn("_j", j)
        .withColumn("is_object", is_json_object(F.col("body")))
        .withColumn("snapshot_ts", json_text(F.col("_j.status.timestamp")))
        .withColumn("error_message", json_text(F.col("_j.status.error_message")))
        .withColumn("entries", F.when(F.col("is_object"), F.col("_j.data")))
    )
    return (
        out.withColumn("reason", _reason(F.col("body"), F.col("is_object"), F.col("error_message"),
                                         F.col("entries").isNotNull()))
        .withColumn("accepted", F.col("reason").isNull())
        .drop("_j")
    )


def live_accepted(listings: DataFrame) -> Column:
    """A live poll counts when it is a JSON object with a string listing time and no error."""
    err = F.col("error_message")
    return F.col("is_object") & F.col("snapshot_ts").isNotNull() & (err.isNull() | (err == ""))


def listing_entries(listings: DataFrame) -> DataFrame:
    """One row per entry of every parsed listing data array, whatever the status.

    Adds: position (1-based), coin_id (entry id when a whole number), price
    (quote.USD.price when a number), entry (the raw variant).
    """
    return (
        listings.where(F.col("entries").isNotNull())
        .select("*", F.posexplode("entries").alias("_pos", "entry"))
        .withColumn("position", (F.col("_pos") + 1).cast("int"))
        .withColumn("coin_id", json_bigint(json_at(F.col("entry"), "$.id")))
        .withColumn("price", json_double(json_at(F.col("entry"), "$.quote.USD.price")))
        .drop("_pos")
    )


def backfill_accepted() -> Column:
    """A backfill body counts when it is a JSON object whose error message is null, empty or absent."""
    err = F.col("error_message")
    return F.col("is_object") & (err.isNull() | (err == ""))


def parse_history_bodies(requests: DataFrame) -> DataFrame:
    """Add parsed fields to backfill responses: quotes array, reason, accepted."""
    j = F.from_json(F.col("body"), HISTORY_BODY_SCHEMA)
    out = (
        requests.withColumn("_j", j)
        .withColumn("is_object", is_json_object(F.col("body")))
        .withColumn("error_message", json_text(F.col("_j.status.error_message")))
        .withColumn("quotes", F.when(F.col("is_object"), F.col("_j.data.quotes")))
    )
    return (
        out.withColumn("reason", _reason(F.col("body"), F.col("is_object"), F.col("error_message"),
                                         F.col("quotes").isNotNull()))
        .withColumn("accepted", F.col("reason").isNull())
        .drop("_j")
    )


def history_quotes(requests: DataFrame) -> DataFrame:
    """One row per quote of every parsed quotes array.

    Adds: position (1-based), quote_ts (text), quote_epoch, price and
    in_window (quote time within [time_start, time_end], null without time).
    """
    epoch = F.col("quote_epoch")
    return (
        requests.where(F.col("quotes").isNotNull())
        .select("*", F.posexplode("quotes").alias("_pos", "q"))
        .withColumn("position", (F.col("_pos") + 1).cast("int"))
        .withColumn("quote_ts", json_text(json_at(F.col("q"), "$.timestamp")))
        .withColumn("quote_epoch", epoch_of_text("quote_ts"))
        .withColumn("price", json_double(json_at(F.col("q"), "$.quote.USD.price")))
        .withColumn("in_window", epoch.between(F.unix_seconds("time_start"), F.unix_seconds("time_end")))
        .drop("_pos", "q")
    )
