"""Running "greatest earlier value" per key, split into blocks so no key lands in one task.

A plain ``max(v) OVER (PARTITION BY key ORDER BY o ROWS UNBOUNDED PRECEDING
AND 1 PRECEDING)`` puts a whole key in one task, which fails when one feed or
coin holds a large share of all rows.  Here the order is cut into blocks
(``block`` must be non-decreasing in the order): each block's maximum is
aggregated map-side, a carry of all earlier blocks' maxima is computed over the
small per-block table, and each block then runs its own short window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_max(df: DataFrame, keys: list[str], order: list[Column | str], block: Column,
              value: str, out: str = "max_prior", maxima_of: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key (null if none).

    ``maxima_of`` may hold the same rows with repeats.  Repeats do not change a
    maximum, so blocks are then summed up without removing them first.
    """
    with_block = df.withColumn("_block", block)
    repeated = with_block if maxima_of is None else maxima_of.withColumn("_block", block)
    per_block = repeated.groupBy(*keys, "_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_block", F.max("_block_max").over(earlier).alias("_carry"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_block.withColumn("_within", F.max(value).over(within))
        .join(carry, [*keys, "_block"])
        .withColumn(out, F.greatest("_within", "_carry"))
        .drop("_block", "_within", "_carry")
    )
