"""Data-quality and distribution reports over raw ticks.

All of these are grouped aggregates keyed at least by coin, with map-side
partial aggregation; the one ordered computation (out-of-order ticks) uses the
blocked running maximum of ``operators.scan`` so no feed or coin is ever
processed whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import BUCKET_SECONDS, bucket_of, bucket_start, usable_price
from quoteflow.operators.scan import prior_max
from quoteflow.operators.ticks import resample

# Rows of one block of the tick-id order in the out-of-order scan.
TICK_BLOCK = 1 << 20
LATE_AFTER_S = 60.0


def tick_arrival_lag(ticks: DataFrame, block: int = TICK_BLOCK) -> DataFrame:
    """Per feed and coin: tick count, late share (>60 s), worst lag and out-of-order ticks."""
    lag_s = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    raw = ticks.select("tick_id", "feed", "coin_id", lag_s.alias("lag_s"), F.unix_micros("ts").alias("ts_us"))
    scanned = prior_max(raw.dropDuplicates(["tick_id"]), ["feed", "coin_id"], ["tick_id"],
                        F.floor(F.col("tick_id") / F.lit(block)), "ts_us", "prior_ts_us", maxima_of=raw)
    return (
        scanned.groupBy("feed", "coin_id")
        .agg(
            F.count("*").alias("n_ticks"),
            F.count(F.when(F.col("lag_s") > LATE_AFTER_S, 1)).alias("n_late"),
            F.max("lag_s").alias("max_lag_s"),
            F.count(F.when(F.col("ts_us") < F.col("prior_ts_us"), 1)).alias("n_out_of_order"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_ticks"))
        .select("feed", "coin_id", "n_ticks", "n_late", "late_share", "max_lag_s", "n_out_of_order")
    )


def _norm_symbol(c):
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def symbol_mismatch_report(ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Tick symbols against the coin dimension: exact, case or spacing slips, mismatches."""
    t = ticks.select("tick_id", "feed", "coin_id", "symbol").dropDuplicates(["tick_id"])
    dim = coins.select("coin_id", F.col("symbol").alias("dim_symbol"))
    s, d = F.col("symbol"), F.col("dim_symbol")
    known = d.isNotNull()
    return (
        t.join(dim, "coin_id", "left")
        .groupBy("feed", "coin_id")
        .agg(
            F.max(known).alias("known"),
            F.count("*").alias("n_ticks"),
            F.count(F.when(s.isNull(), 1)).alias("n_null_symbol"),
            F.count(F.when(known & (s == d), 1)).alias("n_exact"),
            F.count(F.when(known & (s != d) & (_norm_symbol(s) == _norm_symbol(d)), 1)).alias("n_case_or_space"),
            F.count(F.when(s.isNotNull() & (~known | (_norm_symbol(s) != _norm_symbol(d))), 1)).alias("n_mismatch"),
        )
    )


def cross_feed_spread(ticks: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Per coin and step priced by two or more feeds: feed count, price range and spread."""
    r = resample(ticks, step_s, with_counts=False)
    return (
        r.groupBy("coin_id", "bucket")
        .agg(F.count("*").alias("n_feeds"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .where(F.col("n_feeds") >= 2)
        .select("coin_id", bucket_start("bucket", step_s).alias("bucket_start"), "n_feeds", "min_price",
                "max_price",
                F.when(F.col("min_price") != 0,
                       (F.col("max_price") - F.col("min_price")) / F.col("min_price") * 100).alias("spread_pct"))
    )


def late_bucket_revisions(ticks: DataFrame, step_s: int = BUCKET_SECONDS, close_after_s: int = 600) -> DataFrame:
    """Steps whose last price changed after the step closed (bucket start + 600 s)."""
    t = ticks.where(usable_price("price")).select("feed", "coin_id", "tick_id", "ts", "received_at", "price")
    t = t.withColumn("bucket", bucket_of("ts", step_s))
    close = F.timestamp_seconds(F.col("bucket") * step_s + close_after_s)
    on_time = F.col("received_at") <= close
    order = F.struct("ts", "tick_id")
    per = (
        t.groupBy("feed", "coin_id", "bucket")
        .agg(
            F.max_by("price", order).alias("final_price"),
            F.max_by(F.col("price"), F.when(on_time, order)).alias("on_time_price"),
            F.count_distinct(F.when(~on_time, F.col("tick_id"))).alias("n_late"),
        )
    )
    return (
        per.where(F.col("on_time_price").isNull() | (F.col("on_time_price") != F.col("final_price")))
        .select("feed", "coin_id", bucket_start("bucket", step_s).alias("bucket_start"), "on_time_price",
                "final_price", "n_late")
    )


def value_quantiles(values: DataFrame, key: str, value: str, probs: dict[str, float],
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key (rank error at most n / accuracy), with the exact count."""
    qs = list(probs.values())
    agg = values.groupBy(key).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, qs, accuracy).alias("_q"),
    )
    return agg.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def active_snapshots_approx(ticks: DataFrame, step_s: int = BUCKET_SECONDS) -> DataFrame:
    """Per coin: distinct usable ticks and the feed snapshots that hold one.

    Ticks are counted per coin, feed and step first; a sketch beside a distinct
    count would be built and shuffled for every tick.  Copies of a tick share
    its step, so the counts add up, and both are exact.
    """
    steps = (
        ticks.where(usable_price("price"))
        .groupBy("coin_id", "feed", bucket_of("ts", step_s).alias("bucket"))
        .agg(F.count_distinct("tick_id").alias("n_ticks"))
    )
    return steps.groupBy("coin_id").agg(
        F.sum("n_ticks").alias("n_ticks"), F.count("*").alias("approx_snapshots"))


def feed_consensus_price(ticks: DataFrame, step_s: int = BUCKET_SECONDS, accuracy: int = 10_000) -> DataFrame:
    """Each feed's five-minute price against the cross-feed median of the same coin and step.

    The median is approximate (a mergeable sketch with rank error at most
    n / accuracy), so a coin quoted by very many feeds is combined map-side
    rather than gathered in one task.  Output per feed, coin and step quoted
    by two or more feeds: n_feeds, consensus, price, deviation_pct.
    """
    r = resample(ticks, step_s, with_counts=False)
    consensus = r.groupBy("coin_id", "bucket").agg(
        F.count("*").alias("n_feeds"), F.percentile_approx("price", 0.5, accuracy).alias("consensus"))
    return (
        r.join(consensus.where(F.col("n_feeds") >= 2), ["coin_id", "bucket"])
        .select("feed", "coin_id", bucket_start("bucket", step_s).alias("bucket_start"), "n_feeds", "consensus",
                "price",
                F.when(F.col("consensus") != 0,
                       (F.col("price") - F.col("consensus")) / F.col("consensus") * 100).alias("deviation_pct"))
    )
