"""Mix sources to target weights, each cut at its exact word budget.

Every document gets a random key from its id.  Within a source, documents are taken in key order
until the budget is spent; a budget above the source's size goes round again (epochs), and the last
document of the last epoch may be taken in part.  Key ranges split a large source over many tasks,
and each range only needs the total of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import checkpointed

#: A word: a run of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add `weight` and `target` to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  Together they get `share` of
    all words, but none more than `max_epochs` times its size; what that leaves over goes to the
    others by weight.  This table has one row per source, so one task can order it.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    sizes = sizes.withColumn("_n", F.row_number().over(by_name) - 1)
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("weight", pick)
    # Capped sources are those with the least cap per weight; the level is words per unit of weight.
    by_level = Window.partitionBy().orderBy(cap / F.col("weight"), "_n")
    before = F.coalesce(F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    total = F.least(F.sum("source_size").over(every) * F.lit(float(share)), F.sum(cap).over(every))
    sizes = sizes.withColumn("_level", (total - before) / left)
    level = F.max("_level").over(every)
    return sizes.withColumn("target", F.least(cap, level * F.col("weight"))).drop("_n", "_level")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2,
                seed: int = 7, size: Column | None = None, rows_per_range: int = 50_000) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, taken.

    `docs` has doc_id, source and text; other columns are ignored.  `size` defaults to the number of
    words.  A null text has size 0, a null source is a source of its own, equal rows are separate
    documents, and no rows give no rows.  `taken` is the number of words that the mix takes from the
    document, repeats counted.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long") if size is None else size
    slim = docs.select("doc_id", "source", size.alias("size"),
                       (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(2.0**53)).alias("_key"))
    slim = checkpointed(slim)  # words are counted once; only ids and numbers go on
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = source_targets(sizes, weights, share, max_epochs).withColumn(
        "_ranges", F.ceil(F.col("_rows") / F.lit(rows_per_range)))
    same = slim["source"].eqNullSafe(targets["source"])
    keyed = slim.join(targets, same).drop(targets["source"])
    keyed = keyed.withColumn("_range", F.floor(F.col("_key") * F.col("_ranges")))
    totals = keyed.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("_source"), F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    placed = keyed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = F.col("size") * epochs + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
