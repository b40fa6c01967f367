"""How far the consumer of the snapshot topic lags behind it, per feed and batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quoteflow.operators.offsets import first_deliveries
from quoteflow.streaming.common import run_available, write_batch

#: Offsets that one state covers; a partition is split into stretches of this length.
STRETCH = 1 << 20
_DELIVERED = "`offset` bigint, feed string, batch_id bigint, delivered_at timestamp, lag_us bigint"


def run_lag_job(messages: DataFrame, out: str, checkpoint: str):
    """Sum up each micro-batch's lags under `out`/lags; a message delivered again is not counted again."""
    key = F.when(F.is_valid_utf8("key"), F.col("key").cast("string"))
    slim = messages.select("topic", "partition", F.floor(F.col("offset") / STRETCH).alias("stretch"), "offset", key.alias("feed"), "batch_id",
                           "delivered_at", (F.unix_micros("delivered_at") - F.unix_micros("timestamp")).alias("lag_us"))
    names = ["offset", "feed", "batch_id", "delivered_at", "lag_us"]
    new = slim.groupBy("topic", "partition", "stretch").applyInPandasWithState(
        first_deliveries(names), _DELIVERED, "ranges string", "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, number: int) -> None:
        sums = batch.groupBy("feed", F.col("batch_id").alias("topic_batch")).agg(
            F.max("delivered_at").alias("delivered_at"), F.count("*").alias("n_messages"), F.min("lag_us").alias("least"),
            F.sum("lag_us").alias("total"), F.max("lag_us").alias("most"))
        write_batch(sums, out, "lags", number)

    return run_available(new.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
                         .trigger(availableNow=True).start())


def topic_lag(spark: SparkSession, out: str) -> DataFrame:
    """Per feed and batch of the topic: when it was delivered, how many messages it had, and their lags in seconds."""
    sums = spark.read.parquet(f"{out}/lags").groupBy("feed", "topic_batch").agg(
        F.max("delivered_at").alias("delivered_at"), F.sum("n_messages").alias("n_messages"), F.min("least").alias("least"),
        F.sum("total").alias("total"), F.max("most").alias("most"))
    return sums.select("feed", F.col("topic_batch").alias("batch_id"), "delivered_at", "n_messages", (F.col("least") / 1e6).alias("min_lag_s"),
                       (F.col("total") / F.col("n_messages") / 1e6).alias("mean_lag_s"), (F.col("most") / 1e6).alias("max_lag_s"))
