"""The append-only history store: retention, scans, summaries and trend fits.

History documents are snapshots of one feed: a time text and a list of
(slug, symbol, price) quotes.  Each feed keeps at most ``cap`` of them under
an evict-then-insert rule: before an insert, when the feed holds ``cap`` or
more, the document with the smallest time text goes (ties: earliest arrival).
That leaves, after every insert, the newest arrival plus the ``cap - 1``
other documents with the greatest time text (ties: later arrival), which is
what ``retained`` computes declaratively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import BUCKET_SECONDS, epoch_of_text, format_label, usable_price
from quoteflow.operators.trend import fit_trend, predict_at
from quoteflow.sources.dims import feed_coin_lists, feed_coins

HISTORY_CAP = 50


def distinct_docs(docs: DataFrame) -> DataFrame:
    """One row per doc_id; repeated rows are copies."""
    return docs.dropDuplicates(["doc_id"])


def _arrival_desc() -> list[Column]:
    return [F.col("inserted_at").desc(), F.col("doc_id").desc()]


def _top_by_text(rows: DataFrame, key: str, text: str, arrival: list[Column], cap: int) -> DataFrame:
    """Per key, the array ``_top`` of its ``cap`` rows with the greatest ``text`` (ties: later arrival).

    Exact copies of a row share its rank; they are dropped before rows are
    gathered, so an array never holds more than ``cap`` rows.
    """
    by_text = Window.partitionBy(key).orderBy(F.col(text).desc(), *arrival)
    top = rows.withColumn("_rk", F.dense_rank().over(by_text)).where(F.col("_rk") <= cap).drop("_rk")
    return top.distinct().groupBy(key).agg(F.collect_list(F.struct(*rows.columns)).alias("_top"))


def retain_latest(rows: DataFrame, key: str, text: str, arrival: list[Column], cap: int = HISTORY_CAP) -> DataFrame:
    """Rows a key holds after all inserts under the evict-then-insert rule.

    ``arrival`` lists descending sort columns, newest arrival first.  The
    newest arrival always stays; of the others, the ``cap - 1`` with the
    greatest ``text`` (ties: later arrival).  Both rank filters are top-k per
    key, which Spark evaluates with a partial group limit before the
    shuffle, so a key with many rows costs ``k`` rows per task.  Exact copies
    of a row share its rank and are dropped among the few rows left.
    """
    by_arrival = Window.partitionBy(key).orderBy(*arrival)
    newest = rows.withColumn("_rk", F.dense_rank().over(by_arrival)).where("_rk = 1").drop("_rk")
    # Spark may zip the partitions of a union of two sides that are both split by key although adaptive
    # execution has merged them differently, so the sides meet in a join of short lists instead.
    tops = _top_by_text(rows, key, text, arrival, cap)
    news = newest.groupBy(F.col(key).alias("_key")).agg(F.any_value(F.struct(*rows.columns)).alias("_new"))
    cand = (
        tops.join(news, F.col(key).eqNullSafe(F.col("_key")))
        .select(F.inline(F.array_union("_top", F.array("_new"))))
        .withColumn("_newest", F.row_number().over(by_arrival) == 1)
    )
    others = Window.partitionBy(key, "_newest").orderBy(F.col(text).desc(), *arrival)
    return (
        cand.withColumn("_rk", F.row_number().over(others))
        .where(F.col("_newest") | (F.col("_rk") <= cap - 1))
        .drop("_rk", "_newest")
    )


def retained(docs: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    """Documents each feed holds after all inserts (repeated doc_id rows once)."""
    return retain_latest(docs, "feed", "timestamp", _arrival_desc(), cap)


def with_epoch(docs: DataFrame) -> DataFrame:
    return docs.withColumn("epoch_s", epoch_of_text("timestamp"))


def last_entry_per_slug(quotes: Column) -> Column:
    """Quote entries with repeated slugs reduced to the later entry, order kept."""
    return F.filter(
        quotes,
        lambda q, i: ~F.exists(
            F.slice(quotes, i + 2, F.greatest(F.size(quotes), F.lit(1))),
            lambda r: r["slug"].eqNullSafe(q["slug"]),
        ),
    )


def snapshot_ticks(docs: DataFrame) -> DataFrame:
    """Long ticks of documents: one row per document and usable quote with a parsed time."""
    d = with_epoch(distinct_docs(docs)).where(F.col("epoch_s").isNotNull())
    return (
        d.select("doc_id", "feed", "timestamp", "epoch_s",
                 F.explode(last_entry_per_slug(F.col("quotes"))).alias("q"))
        .select("doc_id", "feed", "timestamp", "epoch_s",
                F.col("q.slug").alias("slug"), F.col("q.symbol").alias("symbol"),
                F.col("q.price").alias("price"))
        .where(usable_price("price"))
    )


def points(docs: DataFrame) -> DataFrame:
    """Usable (feed, slug, epoch_s, price) points of already-deduplicated documents."""
    d = with_epoch(docs).where(F.col("epoch_s").isNotNull())
    return (
        d.select("feed", "epoch_s", F.explode(last_entry_per_slug(F.col("quotes"))).alias("q"))
        .select("feed", "epoch_s", F.col("q.slug").alias("slug"), F.col("q.price").alias("price"))
        .where(usable_price("price"))
    )


def assemble_features(docs: DataFrame) -> DataFrame:
    """Training rows: a one-element feature vector of epoch seconds and the price as label."""
    return snapshot_ticks(docs).select(
        "doc_id", "feed", "slug",
        F.array(F.col("epoch_s").cast("double")).alias("features"),
        F.col("price").alias("label"),
    )


def history_stats(docs: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    d = with_epoch(distinct_docs(docs))
    return (
        d.groupBy("feed")
        .agg(
            F.count("*").alias("n_docs"),
            F.count(F.when(F.col("source") == "backfill", 1)).alias("n_backfill"),
            F.count(F.when(F.col("source") == "live", 1)).alias("n_live"),
            F.count_distinct("epoch_s").alias("n_times"),
            F.count(F.when(F.col("epoch_s").isNull(), 1)).alias("n_bad_times"),
            F.min("epoch_s").alias("first_epoch"),
            F.max("epoch_s").alias("latest_epoch"),
        )
        .withColumn("at_cap", F.col("n_docs") >= cap)
    )


def history_retention(docs: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    return retained(docs.select("feed", "doc_id", "timestamp", "inserted_at"), cap)


def oldest_snapshot(docs: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    """The retained document the next insert evicts, per feed, and the retained count."""
    r = history_retention(docs, cap)
    return (
        r.groupBy("feed")
        .agg(
            F.min_by(F.struct("doc_id", "timestamp", "inserted_at"),
                     F.struct("timestamp", "inserted_at", "doc_id")).alias("o"),
            F.count("*").alias("n_retained"),
        )
        .select("feed", "o.doc_id", "o.timestamp", "o.inserted_at", "n_retained")
    )


def timeline(docs: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    """Distinct parsed times of retained documents per feed, numbered with null first."""
    r = with_epoch(history_retention(docs, cap))
    w = Window.partitionBy("feed").orderBy(F.col("epoch_s").asc_nulls_first())
    return (
        r.groupBy("feed", "epoch_s").agg(F.count("*").alias("n_docs"))
        .withColumn("position", F.row_number().over(w).cast("bigint"))
        .select("feed", "epoch_s", "position", "n_docs")
    )


def _content(quotes: Column) -> Column:
    pairs = F.transform(quotes, lambda q: F.struct(q["slug"].alias("slug"), q["price"].alias("price")))
    return F.array_sort(F.array_distinct(pairs))


def history_duplicates(docs: DataFrame) -> DataFrame:
    """Time texts a feed stores under two or more documents, and whether they agree."""
    d = distinct_docs(docs).withColumn("content", _content(F.col("quotes")))
    return (
        d.groupBy("feed", "timestamp")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct("source").alias("n_sources"),
            F.min("content").eqNullSafe(F.max("content")).alias("same_content"),
        )
        .where(F.col("n_docs") >= 2)
    )


def late_history_docs(docs: DataFrame) -> DataFrame:
    """Live documents stored after a live document of the same feed with a later time.

    The running maximum is computed in one-day blocks of insert time, so a
    feed's whole history never sits in one task.
    """
    from quoteflow.operators.scan import prior_max

    live = with_epoch(distinct_docs(docs)).where((F.col("source") == "live") & F.col("epoch_s").isNotNull())
    block = F.floor(F.unix_micros("inserted_at") / F.lit(86_400 * 1_000_000))
    scanned = prior_max(live.select("feed", "doc_id", "inserted_at", "epoch_s"), ["feed"],
                        ["inserted_at", "doc_id"], block, "epoch_s")
    return (
        scanned.where(F.col("max_prior") > F.col("epoch_s"))
        .select("feed", "doc_id", "epoch_s", F.col("max_prior").alias("max_prior_epoch"),
                (F.col("max_prior") - F.col("epoch_s")).alias("lateness_s"))
    )


def tracked_models(docs: DataFrame, feeds: DataFrame, coins: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    """Trend models over retained history for every feed and tracked coin.

    Output: feed, slug, n_points, mean_epoch, mean_price, slope, intercept and
    the feed's latest parsed time ``latest_epoch`` (priced or not).
    """
    r = retained(docs, cap)
    models = fit_trend(points(r), ["feed", "slug"])
    latest = with_epoch(r).groupBy("feed").agg(F.max("epoch_s").alias("latest_epoch"))
    fc = feed_coins(feeds, coins).select("feed", "slug")
    return (
        fc.join(models, ["feed", "slug"], "left")
        .join(latest, "feed", "left")
        .withColumn("n_points", F.coalesce("n_points", F.lit(0)).cast("bigint"))
    )


def fit_trend_models(docs: DataFrame, feeds: DataFrame, coins: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    return tracked_models(docs, feeds, coins, cap).select(
        "feed", "slug", "n_points", "mean_epoch", "mean_price", "slope", "intercept")


def one_shot_forecast(docs: DataFrame, feeds: DataFrame, coins: DataFrame, cap: int = HISTORY_CAP,
                      horizon_s: int = BUCKET_SECONDS) -> DataFrame:
    """Forecast each tracked coin ``horizon_s`` past the feed's latest stored time."""
    m = tracked_models(docs, feeds, coins, cap)
    target = F.col("latest_epoch") + horizon_s
    feed_all = Window.partitionBy("feed")
    return (
        m.withColumn("target_ts", F.timestamp_seconds(target))
        .withColumn("prediction", F.when(F.col("n_points") > 0,
                                         predict_at(F.col("mean_epoch"), F.col("mean_price"),
                                                    F.col("slope"), target.cast("double"))))
        .withColumn("all_assets", F.min(F.col("n_points") > 0).over(feed_all))
        .withColumn("strict_prediction", F.when(F.col("all_assets"), F.col("prediction")))
        .select("feed", "slug", "target_ts", "prediction", "all_assets", "strict_prediction")
    )


def forecast_records(docs: DataFrame, feeds: DataFrame, coins: DataFrame, cap: int = HISTORY_CAP,
                     horizon_s: int = BUCKET_SECONDS) -> DataFrame:
    """Each feed's forecast as the JSON record a board receives, ``{}`` when voided.

    A feed whose tracked coins are all unknown still gets its label (the
    all-coins rule holds vacuously); a feed without documents gets ``{}``.
    """
    from quoteflow.operators.records import coin_prices, record_json

    fc = one_shot_forecast(docs, feeds, coins, cap, horizon_s)
    per_feed = fc.groupBy("feed").agg(F.min("all_assets").alias("all_assets"), coin_prices().alias("coins"))
    latest = with_epoch(history_retention(docs, cap)).groupBy("feed").agg(F.max("epoch_s").alias("latest_epoch"))
    label = format_label(F.timestamp_seconds(F.col("latest_epoch") + horizon_s))
    return (
        feeds.select("feed").join(per_feed, "feed", "left").join(latest, "feed", "left")
        .select("feed", label.alias("label"), record_json(label, F.col("all_assets"), F.col("coins")).alias("record"))
    )


def asset_coverage(docs: DataFrame, feeds: DataFrame, coins: DataFrame, cap: int = HISTORY_CAP) -> DataFrame:
    m = tracked_models(docs, feeds, coins, cap)
    feed_all = Window.partitionBy("feed")
    return (
        m.select("feed", "slug", "n_points")
        .withColumn("covered", F.col("n_points") > 0)
        .withColumn("feed_complete", F.min("covered").over(feed_all))
    )


def scan_history(docs: DataFrame, feeds: DataFrame, coins: DataFrame) -> DataFrame:
    """Documents read under their feed's fixed coin schema, one row per tracked coin."""
    lists = feed_coin_lists(feeds, coins)
    d = distinct_docs(docs).join(lists, "feed")
    q = last_entry_per_slug(F.col("quotes"))
    per_coin = F.transform(
        F.col("coins"),
        lambda c: F.struct(
            c["slug"].alias("slug"),
            F.try_element_at(F.filter(q, lambda e: e["slug"] == c["slug"]), F.lit(-1)).alias("e"),
        ),
    )
    return (
        d.select("doc_id", "feed", "timestamp", F.explode(per_coin).alias("c"))
        .select("doc_id", "feed", "timestamp", F.col("c.slug").alias("slug"),
                F.col("c.e.symbol").alias("symbol"), F.col("c.e.price").alias("price"))
    )


def recent_snapshots(docs: DataFrame, n: int = 2) -> DataFrame:
    """Each feed's last ``n`` documents by arrival, oldest first, as previous and latest."""
    d = docs.select("feed", "doc_id", "timestamp", "inserted_at", F.size("quotes").alias("n_quotes"))
    w = Window.partitionBy("feed").orderBy(*_arrival_desc())
    # Copies of a document share its rank, so they are dropped among the few rows left.
    ranked = distinct_docs(d.withColumn("_rk", F.dense_rank().over(w)).where(F.col("_rk") <= n))
    return ranked.select(
        "feed",
        F.when(F.col("_rk") == 1, F.lit("latest")).otherwise(F.lit("previous")).alias("slot"),
        "doc_id", "timestamp", "n_quotes",
    )


def history_upsert_rows(docs: DataFrame) -> DataFrame:
    return distinct_docs(docs).select(
        "doc_id", "feed", "source", "inserted_at", "timestamp", F.size("quotes").alias("n_quotes"))


def wide_snapshots(docs: DataFrame, feeds: DataFrame, coins: DataFrame, slugs: list[str]) -> DataFrame:
    """Documents as wide rows: one nullable (symbol, price) struct column per tracked slug.

    ``slugs`` is the bounded list of tracked slugs (the pivot values); a column
    is null where the document has no entry for that coin or the feed does
    not track it.
    """
    long = scan_history(docs, feeds, coins)
    entry = F.when(F.col("symbol").isNotNull() | F.col("price").isNotNull(),
                   F.struct(F.col("symbol"), F.col("price")))
    return long.groupBy("doc_id", "feed", "timestamp").pivot("slug", slugs).agg(F.first(entry))
