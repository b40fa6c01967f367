"""Deal documents to shards of nearly equal bytes, through a fixed number of virtual slots.

A document's id decides its slot, for good.  A small map says which shard holds each slot; it is
built from the bytes per slot, stored as a numbered version, and edited when shards fill up unevenly
or their number changes.  So a rebalancing moves whole slots, and only those that have to move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes that every document takes beside its text.
OVERHEAD = 8


def measure(docs: DataFrame, slots: int = 8192) -> DataFrame:
    """Per document: doc_id, size, text_crc32, virtual_slot.

    `docs` has doc_id and text; other columns are ignored.  A null text has no bytes; a document
    without an id takes its slot from its text.  Repeated rows are documents of their own.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    return found.withColumn("virtual_slot", _slot(F.col("doc_id"), F.col("text_crc32"), slots))


def _slot(doc_id: Column, text_crc32: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(doc_id.cast("string"), F.concat(F.lit("text "), text_crc32))), F.lit(slots)).cast("int")


def _dealt(free: Column, loads: Column) -> Column:
    """The shard for each of `free`, in turn the one with the least load so far."""
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))

    def deal(done: Column, slot: Column) -> Column:
        low = F.array_min(done["loads"])
        loads = F.transform(done["loads"], lambda x: F.when(
            x["shard"] == low["shard"], F.struct((x["load"] + slot["size"]).alias("load"), x["shard"].alias("shard"))).otherwise(x))
        return F.struct(loads.alias("loads"), F.array_append(done["shards"], low["shard"]).alias("shards"))

    return F.aggregate(free, start, deal, lambda done: done["shards"])


def plan_map(measured: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """(virtual_slot, shard, size, n_rows, first_row): the next map, made from `current` by the fewest moves.

    A slot stays where it is unless its shard is gone or would hold more than its share; a shard gives
    up its smallest slots.  Slots that are free go, largest first, to the shard with the least load.
    `first_row` counts the documents in earlier slots of the same shard.  The map has one row per slot
    that is in use, however many documents there are, so one task can plan it.
    """
    sizes = measured.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
    if current is None:
        sizes = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        sizes = sizes.join(current.where(F.col("shard") < shards).select("virtual_slot", "shard"), "virtual_slot", "left")
    by_size = Window.partitionBy("shard").orderBy(F.desc("size"), "virtual_slot")
    share = F.sum("size").over(Window.partitionBy()) / F.lit(shards)
    stays = F.col("shard").isNotNull() & (
        (F.row_number().over(by_size) == 1) | (F.sum("size").over(by_size.rowsBetween(Window.unboundedPreceding, 0)) <= share))
    slot = F.struct("size", "virtual_slot", "n_rows")
    one = sizes.withColumn("_stays", stays).agg(
        F.sort_array(F.collect_list(F.when(~F.col("_stays"), slot)), asc=False).alias("free"),
        F.collect_list(F.when(F.col("_stays"), F.struct("shard", *[slot[c].alias(c) for c in ("size", "virtual_slot", "n_rows")]))).alias("held"))

    def load(shard: Column) -> Column:
        held = F.filter("held", lambda x: x["shard"] == shard)
        total = F.aggregate(held, F.lit(0).cast("long"), lambda total, x: total + x["size"])
        return F.struct(total.alias("load"), shard.alias("shard"))

    one = one.withColumn("loads", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), load))
    moved = F.zip_with("free", _dealt(F.col("free"), F.col("loads")), lambda x, shard: F.struct(
        shard.alias("shard"), x["size"].alias("size"), x["virtual_slot"].alias("virtual_slot"), x["n_rows"].alias("n_rows")))
    slots = one.select(F.inline(F.concat("held", moved)))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.select("virtual_slot", "shard", "size", "n_rows", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("first_row"))


def save_map(slots: DataFrame, folder: str, version: int) -> None:
    """Store a map as a new version; one that exists is never changed."""
    slots.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored map: the given version or the newest."""
    slots = spark.read.parquet(folder)
    if version is None:
        version = slots.agg(F.max("version")).first()[0]
    return slots.where(F.col("version") == F.lit(version)).drop("version")


def number_in_shards(measured: DataFrame, slots: DataFrame) -> DataFrame:
    """Add `shard` and `row`, the document's place in its shard: 0, 1, 2 and so on, without gaps.

    `slots` was planned from the same documents.  Places are counted within a virtual slot, so no task
    holds a whole shard.  The map is broadcast: it has at most one row per virtual slot.
    """
    slots = F.broadcast(slots.select("virtual_slot", "shard", "first_row"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return measured.withColumn("_place", F.row_number().over(within) - 1).join(slots, "virtual_slot").withColumn(
        "row", F.col("first_row") + F.col("_place")).drop("_place", "first_row")


def write_shards(docs: DataFrame, slots: DataFrame, folder: str, virtual_slots: int = 8192) -> None:
    """Write whole documents, with all their columns, to a folder per shard, without sorting or joining texts."""
    slot = _slot(F.col("doc_id"), F.crc32(F.coalesce("text", F.lit(""))), virtual_slots)
    held = F.broadcast(slots.select(F.col("virtual_slot").alias("_slot"), F.col("shard").alias("_shard")))
    placed = docs.withColumn("_slot", slot).join(held, "_slot").drop("_slot")
    placed.write.partitionBy("_shard").parquet(folder)
