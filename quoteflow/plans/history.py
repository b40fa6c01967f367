"""Queries over the history store: retention, summaries, scans and trend forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import sinks
from quoteflow.functions import usable_price
from quoteflow.operators import archive as A
from quoteflow.operators import history as H
from quoteflow.operators import stored as S
from quoteflow.operators.health import utc_date
from quoteflow.operators.reconcile import compare_topic_and_store, lost_documents
from quoteflow.sources import read_table
from quoteflow.streaming.common import run_folder


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "history_docs")


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "feeds"), read_table(spark, folder, "coins")


def _stored(rows: DataFrame, job: str) -> DataFrame:
    """Write a job's result as a table in a new run folder and return the table."""
    path = run_folder(rows.sparkSession, job)
    sinks.write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Documents each feed keeps under the 50-snapshot eviction rule, stored as the current history."""
    return _stored(H.history_retention(_docs(spark, folder)), "history")


def history_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and time summary of each feed's history store."""
    return H.history_stats(_docs(spark, folder))


def oldest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The retained document the next insert evicts, per feed."""
    return H.oldest_snapshot(_docs(spark, folder))


def timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered distinct snapshot times of each feed's retained history."""
    return H.timeline(_docs(spark, folder))


def history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot times stored more than once per feed."""
    return H.history_duplicates(_docs(spark, folder))


def late_history_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Live documents stored after a newer snapshot of the same feed."""
    return H.late_history_docs(_docs(spark, folder))


def snapshot_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """History documents unpivoted into long ticks."""
    return H.snapshot_ticks(_docs(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors and labels for model-library training."""
    return H.assemble_features(_docs(spark, folder))


def recent_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's last two stored snapshots by arrival."""
    return H.recent_snapshots(_docs(spark, folder))


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """History documents merged into a table by document id, partitioned by insert date."""
    docs, path = _docs(spark, folder), run_folder(spark, "documents")
    sinks.merge_history(docs, path, None)
    return spark.read.schema(docs.schema).parquet(path).select(
        "doc_id", "feed", "source", "inserted_at", "timestamp", F.size("quotes").alias("n_quotes"))


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """History read under each feed's tracked-coin schema."""
    return H.scan_history(_docs(spark, folder), *_dims(spark, folder))


def fit_trend_models(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend per feed and tracked coin over retained history, stored as a table of models."""
    return _stored(H.fit_trend_models(_docs(spark, folder), *_dims(spark, folder)), "models")


def one_shot_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-step forecast per feed and tracked coin, with the all-coins rule."""
    return H.one_shot_forecast(_docs(spark, folder), *_dims(spark, folder))


def forecast_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's forecast as a JSON record, stored in a forecast table."""
    return _stored(H.forecast_records(_docs(spark, folder), *_dims(spark, folder)), "forecasts")


def asset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Usable points per feed and tracked coin in retained history."""
    return H.asset_coverage(_docs(spark, folder), *_dims(spark, folder))


def wide_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """History documents folded into wide rows, one struct column per tracked coin."""
    from quoteflow.sources.messages import tracked_slugs

    feeds, coins = _dims(spark, folder)
    return H.wide_snapshots(_docs(spark, folder), feeds, coins, tracked_slugs(feeds, coins))


def stored_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored price beside the latest raw tick at its time."""
    return S.stored_price_check(_docs(spark, folder), read_table(spark, folder, "price_ticks"), _dims(spark, folder)[1])


def history_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Prices that fill the history's missing steps; a history document is written for each step."""
    prices = _stored(S.gap_prices(_docs(spark, folder), read_table(spark, folder, "price_ticks"), *_dims(spark, folder)), "gap-prices")
    sinks.merge_history(S.gap_documents(prices), run_folder(spark, "gap-documents"), None)
    return prices


def price_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded price in one table of five-minute steps, stored by UTC day."""
    feeds, coins = _dims(spark, folder)
    read = lambda name: read_table(spark, folder, name)
    observed = [read("price_ticks").select(*A.OBSERVED).where(usable_price("price")),
                *A.response_prices(read("listing_responses"), read("history_responses")),
                *(A.topic_prices(read(t), feeds, coins) for t in ("snapshot_messages", "delivered_messages")),
                *(A.document_prices(read(t), coins) for t in ("history_docs", "stored_snapshots"))]
    rows, path = A.price_archive(observed, coins), run_folder(spark, "price-archive")
    # A feed has at most a few hundred steps a day, so no feed and day outgrows a task.
    rows.withColumn("day", utc_date("bucket_start")).repartition("day", "feed").write.partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def topic_store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots on which topic and store differ; a document is written for each one that the store lost."""
    found = _stored(compare_topic_and_store(read_table(spark, folder, "delivered_messages"), read_table(spark, folder, "stored_snapshots"),
                                            *_dims(spark, folder)), "topic-and-store")
    sinks.merge_history(lost_documents(found), run_folder(spark, "lost-documents"), None)
    return found.select("feed", "snapshot_ts", "problem", "n_coins")
