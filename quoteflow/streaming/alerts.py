"""The price alert job: alerts are written while the snapshot stream runs, each of them once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quoteflow.functions import epoch_of_text
from quoteflow.operators.alerts import ALERT_ROWS, ALERT_STATE, DELIVERY, price_alerts
from quoteflow.sources.messages import classify_messages, decoded_entries, tracked_slugs
from quoteflow.streaming.common import run_available, write_batch


def coin_arrivals(messages: DataFrame, feeds: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per good message and tracked coin, with a null price where the message has none.

    So each coin sees all times of its feed, and a busy feed is spread over its coins.
    """
    slugs = tracked_slugs(feeds, coins)
    entries = decoded_entries(classify_messages(messages, slugs), feeds, coins, slugs)
    priced = F.transform(F.array_distinct("tracked"), lambda slug: F.struct(
        slug.alias("slug"), F.try_element_at(F.filter("entries", lambda e: e["slug"] == slug), F.lit(1))["price"].alias("price")))
    return entries.select("feed", "snapshot_ts", epoch_of_text("snapshot_ts").alias("epoch_s"), *DELIVERY, F.inline(priced))


def run_alert_job(messages: DataFrame, feeds: DataFrame, coins: DataFrame, out: str, checkpoint: str, threshold: float = 0.02):
    """Write the alerts of each micro-batch under `out`/alerts.

    Messages must land in the order of their delivery; how they are cut into batches plays no part.
    A batch that is run again after a failure replaces its own alerts.
    """
    found = coin_arrivals(messages, feeds, coins).groupBy("feed", "slug").applyInPandasWithState(
        price_alerts(threshold), ALERT_ROWS, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    return run_available(found.writeStream.outputMode("append").foreachBatch(lambda batch, n: write_batch(batch, out, "alerts", n))
                         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def written_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_ROWS).parquet(f"{out}/alerts").drop("batch_id")
