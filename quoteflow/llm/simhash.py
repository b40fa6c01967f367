"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray order.

Two 64-bit fingerprints at most three bits apart agree on one of four 16-bit blocks and, in the other
48 bits, on one of four 12-bit blocks.  Each distinct fingerprint is therefore dealt out under 16
such 28-bit patterns, which keeps every group small.  A task sorts its fingerprints by Gray rank, so
neighbours differ in few bits, and builds a tree over them: a node holds the bits on which all below
it agree.  Two nodes whose agreed bits already differ too often are dropped with all below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_pieces
from .components import components, local_roots
from .shared import checkpointed

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_FANOUT = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in
                       zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[k: k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits): every text's fingerprint as a signed long; 0 for a text that is null or has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch):
                raw = data.tobytes()
                bits = [fingerprint(raw[a:b], shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.start, len(bits)),
                     pa.array(np.array(bits, dtype=np.uint64).view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def close_pairs(keys: np.ndarray, codes: np.ndarray, max_bits: int,
                chunk: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes with equal keys at most `max_bits` apart; input sorted by key, then Gray rank."""
    # Per level: the agreed bits, their values, and the first and last key below each node.
    levels = [(np.full(len(codes), ~np.uint64(0)), codes, keys, keys)]
    while len(levels[-1][0]) > 1:
        mask, value, low, high = levels[-1]
        at = np.arange(0, len(mask), _FANOUT)
        ones = np.bitwise_and.reduceat(value & mask, at)
        zeros = np.bitwise_and.reduceat(~value & mask, at)
        levels.append((ones | zeros, ones, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))
    stack = [(len(levels) - 1, np.array([0]), np.array([0]))]
    step = np.arange(_FANOUT)
    while stack:
        level, a, b = stack.pop()
        if not level:
            yield a, b
            continue
        if len(a) * _FANOUT**2 > chunk and len(a) > 1:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        mask, value, low, high = levels[level - 1]
        a = (a[:, None, None] * _FANOUT + step[:, None] + 0 * step).ravel()
        b = (b[:, None, None] * _FANOUT + 0 * step[:, None] + step).ravel()
        keep = (a <= b if level > 1 else a < b) & (b < len(mask))
        a, b = a[keep], b[keep]
        keep = (low[b] <= high[a]) & (np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= max_bits)
        if keep.any():
            stack.append((level - 1, a[keep], b[keep]))


def _patterns(max_bits: int) -> list[list[int]]:
    """Sets of 28 bit positions, of which codes at most `max_bits` <= 3 apart agree on one at least."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    found = []
    for i in range(4):
        rest = [p for p in range(64) if p // 16 != i]
        found += [list(range(16 * i, 16 * i + 16)) + rest[12 * j: 12 * j + 12] for j in range(4)]
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document: doc_id, bits (signed long), component_id (the smallest doc_id reachable by links).

    Two documents are linked if their fingerprints differ in at most `max_bits` bits.  `docs` has
    doc_id, which is unique, and text; other columns are ignored.  Null, empty and blank texts share
    the fingerprint 0.  Equal fingerprints count as one while links are sought.
    """
    marks = checkpointed(fingerprints(docs, shingle_words))
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    masks = [sum(1 << p for p in positions) for positions in _patterns(max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = distinct.select(
        "doc_id", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("n", "shared"))
    dealt = dealt.select("doc_id", "bits", F.xxhash64("n", "shared").alias("pattern"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            found = pa.Table.from_batches([batch])
            kept = pa.concat_tables([kept, found]) if kept is not None else found
            pattern = kept["pattern"].to_numpy()
            if len(pattern) < 1 << 18 or pattern[0] == pattern[-1]:
                continue
            last = int(np.searchsorted(pattern, pattern[-1]))  # the last pattern may go on
            yield _linked(kept.slice(0, last), max_bits)
            kept = kept.slice(last).combine_chunks()
        if kept is not None:
            yield _linked(kept, max_bits)

    links = dealt.repartition("pattern").sortWithinPartitions("pattern").mapInArrow(link, "a bigint, b bigint")
    found = components(links)
    groups = distinct.join(found, distinct["doc_id"] == found["node"], "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id"))
    return marks.join(groups, "bits").select("doc_id", "bits", "component_id")


def _linked(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    """Links that join each group of close fingerprints: one to the first of the group, not every pair."""
    keys = rows["pattern"].to_numpy()
    codes = rows["bits"].to_numpy().view(np.uint64)
    ids = rows["doc_id"].to_numpy()
    again = np.r_[False, keys[1:] == keys[:-1]]
    again |= np.r_[again[1:], False]
    keys, codes, ids = keys[again], codes[again], ids[again]
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes, ids = keys[order], codes[order], ids[order]
    roots = np.arange(len(keys))
    if len(keys):
        for a, b in close_pairs(keys, codes, max_bits):
            same = keys[a] == keys[b]
            roots = local_roots(len(keys), a[same], b[same], roots)
    moved = roots != np.arange(len(roots))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved], pa.int64()), pa.array(ids[roots[moved]], pa.int64())], ["a", "b"])
