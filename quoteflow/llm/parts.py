"""Documents in parts of bounded size, and 64-bit keys dealt from parts to shards and back.

A part is a range of doc_ids, numbered in their order.  Tasks work on a part at a time and send each
distinct key once, packed with the others for the same shard, so a key that a third of all documents
hold costs one entry a part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_pieces


def in_parts(docs: DataFrame, part_bytes: int, *more: str) -> tuple[DataFrame, int]:
    """(doc_id, text, part, more), about `part_bytes` of text a part on average; and the number of parts."""
    docs = docs.select("doc_id", "text", *more, F.col("doc_id").cast("double").alias("_at"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    cuts = docs.approxQuantile("_at", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:  # the least that the bucketizer takes
        splits.insert(1, -1.0)
    placed = Bucketizer(splits=splits, inputCol="_at", outputCol="_part", handleInvalid="keep").transform(docs)
    return placed.select("doc_id", "text", F.col("_part").cast("int").alias("part"), *more), parts


def joined_text(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a part, each followed by a line feed, and the place where each begins; then the end."""
    for _, data, offsets in text_pieces(rows, limit=1 << 62):
        return np.insert(data, offsets[1:], 10), offsets + np.arange(len(offsets))
    return np.empty(0, np.uint8), np.zeros(1, np.int64)


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's keys begin among sorted keys; then the end."""
    edges = np.array([(s << 64) // shards for s in range(1, shards)], dtype=np.uint64)
    return np.r_[0, np.searchsorted(keys, edges), len(keys)]


def packed_keys(part: int, keys: np.ndarray, shards: int) -> pa.Table:
    """A row (shard, part, keys) for each shard that gets some of the sorted keys."""
    cuts = shard_cuts(keys, shards)
    some = [s for s in range(shards) if cuts[s + 1] > cuts[s]]
    return pa.table({"shard": pa.array(some, pa.int32()), "part": pa.array([part] * len(some), pa.int32()),
                     "keys": pa.array([keys[cuts[s]: cuts[s + 1]].tobytes() for s in some], pa.binary())})


def unpacked(rows: pa.Table, column: str, dtype=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and the row that each comes from."""
    found = [np.frombuffer(x, dtype) for x in rows[column].to_pylist()]
    if not found:
        return np.empty(0, dtype), np.empty(0, np.int64)
    return np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])
