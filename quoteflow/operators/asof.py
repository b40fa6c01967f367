"""As-of join: for every row, the latest event of its key at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, by: Sequence[str], at: str, tie: str, block_s: int = 3600) -> DataFrame:
    """Add `event`, a struct of the latest event's columns, null without one; `at` is a timestamp on both sides.

    Of events at the same time, the one with the greatest `tie` counts.  Each key's time is cut into
    blocks, and each block begins with the last event before it, so a key with most of the events is
    spread over many tasks.  Only blocks, not events, are ordered over a key's whole time.
    """
    block = F.floor(F.unix_seconds(at) / block_s).alias("_block")
    event, row = F.struct(*events.columns), F.struct(*rows.columns)
    happened = events.select(*by, block, F.col(at).alias("_at"), F.col(tie).alias("_tie"), event.alias("event"))
    asked = rows.select(*by, block, F.col(at).alias("_at"), row.alias("_row"))

    last = happened.groupBy(*by, "_block").agg(F.max_by("event", F.struct("_at", "_tie")).alias("_last"))
    blocks = last.unionByName(asked.select(*by, "_block").distinct(), allowMissingColumns=True)
    blocks = blocks.groupBy(*by, "_block").agg(F.first("_last", ignorenulls=True).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*by, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("event")).where("event IS NOT NULL")

    both = asked.unionByName(happened, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # Carried events have no time here and come first; at one time, events come before rows.
    order = [F.col("_at").asc_nulls_first(), F.col("_row").isNotNull(), F.col("_tie")]
    so_far = Window.partitionBy(*by, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    return found.select("_row.*", "event")

