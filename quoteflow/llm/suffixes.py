"""Remove long byte strings that occur more than once, by building suffix orders column by column.

Every 200-byte window has an anchor: the 32 bytes in it with the smallest hash.  Equal windows have
equal anchors at equal places, so only windows whose anchor recurs can repeat.  Neighbouring windows
with one anchor form a segment, and segments meet by anchor.  A task then orders its whole collection
of segments at once: each round puts one more symbol in front of every segment's suffix, which needs
one stable distribution of the last round's order (the collection's Burrows-Wheeler transform) and
its common prefixes.  Symbols are read back column by column from a file, so memory holds a few
numbers a segment.  A window repeats if its suffix shares 200 bytes with a neighbour in the order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import text_pieces
from .hashing import byte_symbols, stretch_hashes, window_hashes, window_minima, word_hashes
from .parts import in_parts, packed_keys, shard_cuts, unpacked

ANCHOR = 32
#: Collections of segments for each part of the corpus.
COLLECTIONS = 4
_ABSENT = 0xFF  # no byte of UTF-8


def _segments(rows: pa.Table, width: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of a part: (bytes, their place in the part, segment starts, ends, anchor places, anchor hashes)."""
    place = 0
    for _, data, offsets in text_pieces(rows, limit=1 << 20):
        hashes = window_hashes(byte_symbols(data), ANCHOR)
        anchor = window_minima(hashes, width - ANCHOR + 1)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        whole = owner[: len(anchor)] == owner[width - 1:] if len(anchor) else np.empty(0, bool)
        first = np.flatnonzero(whole & np.r_[True, (anchor[1:] != anchor[:-1]) | ~whole[:-1]][: len(anchor)])
        last = np.flatnonzero(whole & np.r_[(anchor[1:] != anchor[:-1]) | ~whole[1:], True][-len(anchor):]) if len(anchor) else first
        yield data, place, first, last + width, anchor[first], hashes[anchor[first]]
        place += len(data)


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """min(values[first[i]:last[i]+1]) for every i, from minima over powers of two."""
    level = np.frexp(last - first + 1)[1] - 1
    found, table = np.empty(len(first), values.dtype), values
    for k in range(int(level.max(initial=-1)) + 1):
        own = level == k
        found[own] = np.minimum(table[first[own]], table[last[own] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k:]) if len(table) > 1 << k else table
    return found


def repeated_columns(columns: Iterator[np.ndarray], n: int, width: int) -> Iterator[np.ndarray]:
    """After each column, whether the `width` symbols from there on also start another segment's suffix.

    `columns` gives one symbol of each of the n segments a round, the last column first.
    """
    order, common = np.arange(n), np.zeros(n, np.int32)
    for column in columns:
        symbols = column[order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        again = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != _ABSENT)) + 1
        longer = np.zeros(n, np.int32)
        longer[again] = _range_minima(common, moved[again - 1] + 1, moved[again]) + 1
        order, common = order[moved], longer
        found = np.zeros(n, dtype=bool)
        long = np.flatnonzero(common >= width)
        found[order[long]] = found[order[long - 1]] = True
        yield found


def _repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray, copies: np.ndarray,
             width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Covered stretches of segments, as (segment, from, to); one with copies stands twice in the collection."""
    which = np.r_[np.arange(len(starts)), np.flatnonzero(copies > 1)]
    before = width - ANCHOR  # the most that a window holds before its anchor
    total, blocks = before + width, []
    with tempfile.TemporaryFile() as spool:
        for k in range(0, len(which), 1 << 12):
            own = which[k: k + (1 << 12)]
            at = anchors[own, None] - before + np.arange(total)
            inside = (at >= starts[own, None]) & (at < ends[own, None])
            blocks.append((spool.tell(), len(own)))
            spool.write(np.where(inside, data[np.clip(at, 0, len(data) - 1)], _ABSENT).astype(np.uint8).T.tobytes())

        def columns() -> Iterator[np.ndarray]:
            for c in range(total - 1, -1, -1):
                parts = []
                for begin, size in blocks:
                    spool.seek(begin + c * size)
                    parts.append(np.frombuffer(spool.read(size), np.uint8))
                yield np.concatenate(parts)

        windows = np.zeros((before + 3, len(starts)), dtype=np.int8)
        for c, found in zip(range(total - 1, -1, -1), repeated_columns(columns(), len(which), width)):
            if c <= before:
                windows[c + 1] = found[: len(starts)]
    edges = np.diff(windows, axis=0).T
    segment, first = np.nonzero(edges == 1)
    _, last = np.nonzero(edges == -1)
    return segment, anchors[segment] - before + first, anchors[segment] - before + last - 1 + width


def remove_repeated_strings(docs: DataFrame, width: int = 200, part_bytes: int = 4 << 20) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the bytes left).

    Removed is each byte covered by a string of `width` bytes that also starts anywhere else, in this
    document or another; strings are judged on the input and never run over a document's end.  `docs`
    has doc_id and text; other columns are ignored.  A null text is empty, equal rows are separate
    documents.  What is kept may end within a character, so it is binary.
    """
    if width < 2 * ANCHOR:
        raise ValueError(f"width must be {2 * ANCHOR} at least")
    placed, shards = in_parts(docs, part_bytes)

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        """Each anchor once, or twice if it recurs within the part."""
        found = [s[5] for s in _segments(_in_order(rows), width)]
        keys, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        return packed_keys(key[0].as_py(), np.repeat(keys, np.minimum(counts, 2)), shards)

    def confirm(rows: pa.Table) -> pa.Table:
        keys, row = unpacked(rows, "keys")
        kinds, counts = np.unique(keys, return_counts=True)
        again = np.isin(keys, kinds[counts > 1])
        cuts = np.searchsorted(row, np.arange(rows.num_rows + 1))
        return pa.table({"part": rows["part"], "keys": pa.array(
            [np.unique(keys[a:b][again[a:b]]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def cut(rows: pa.Table, recurring: pa.Table) -> pa.Table:
        """The segments with recurring anchors: bytes of each different one, and where they stand in the part."""
        wanted, out = np.sort(unpacked(recurring, "keys")[0]), []
        for data, place, starts, ends, anchors, keys in _segments(_in_order(rows), width):
            own = np.flatnonzero(np.isin(keys, wanted))
            if not len(own):
                continue
            marks = stretch_hashes(byte_symbols(data), starts[own], ends[own])
            own = own[np.lexsort((marks, keys[own]))]
            marks = stretch_hashes(byte_symbols(data), starts[own], ends[own])
            new = np.r_[True, (marks[1:] != marks[:-1]) | (keys[own][1:] != keys[own][:-1])]
            cuts = shard_cuts(keys[own], shards * COLLECTIONS)
            for s in np.flatnonzero(np.diff(cuts)).tolist():
                some = own[cuts[s]: cuts[s + 1]]
                head = some[new[cuts[s]: cuts[s + 1]]]
                kind = np.cumsum(new[cuts[s]: cuts[s + 1]]) - 1
                out.append((s, (starts[some] + place).tobytes(), kind.tobytes(), (ends[head] - starts[head]).tobytes(),
                            (anchors[head] - starts[head]).tobytes(), b"".join(data[a:b].tobytes() for a, b in zip(starts[head].tolist(), ends[head].tolist()))))
        part = rows["part"][0].as_py() if rows.num_rows else 0
        columns = list(zip(*out)) or [()] * 6
        names = ("places", "kinds", "lengths", "anchors", "data")
        return pa.table({"shard": pa.array(columns[0], pa.int32()), "part": pa.array([part] * len(out), pa.int32()),
                         **{n: pa.array(c, pa.binary()) for n, c in zip(names, columns[1:])}})

    def order(rows: pa.Table) -> pa.Table:
        """Find what repeats in a shard's collection of segments and send the stretches to their parts."""
        lengths, row = unpacked(rows, "lengths", np.int64)
        anchors = unpacked(rows, "anchors", np.int64)[0]
        data = np.frombuffer(b"".join(rows["data"].to_pylist()), np.uint8)
        places, owner = unpacked(rows, "places", np.int64)
        base = np.searchsorted(row, np.arange(rows.num_rows))
        kinds = unpacked(rows, "kinds", np.int64)[0] + base[owner]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        marks = word_hashes(data, starts, ends, 1 << 12)
        _, head, same = np.unique(marks, return_index=True, return_inverse=True)
        kinds = same[kinds]
        segment, first, last = _repeats(data, starts[head], ends[head], starts[head] + anchors[head], np.bincount(kinds), width)
        # Every occurrence gets its kind's stretches.
        cuts = np.searchsorted(segment, np.arange(len(head) + 1))
        count = np.diff(cuts)[kinds]
        which = np.repeat(cuts[kinds], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        shift = np.repeat(places - starts[head][kinds], count)
        spans = np.stack([first[which] + shift, last[which] + shift], axis=1)
        cuts = np.searchsorted(np.repeat(owner, count), np.arange(rows.num_rows + 1))
        return pa.table({"part": rows["part"], "spans": pa.array([spans[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def remove(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = _in_order(rows)
        spans = unpacked(found, "spans", np.int64)[0].reshape(-1, 2)
        data, offsets = np.empty(0, np.uint8), np.zeros(1, np.int64)
        for _, data, offsets in text_pieces(rows, limit=1 << 62):
            pass
        steps = np.zeros(len(data) + 1, np.int64)
        np.add.at(steps, spans[:, 0], 1)
        np.add.at(steps, spans[:, 1], -1)
        gone = np.cumsum(steps[:-1]) > 0
        begins = gone & np.r_[True, ~gone[:-1]][: len(gone)]
        begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
        per = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])
        kept, cuts = data[~gone].tobytes(), np.r_[0, np.cumsum(~gone)][offsets].tolist()
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(per(gone), pa.int64()),
                         "n_spans": pa.array(per(begins), pa.int64()),
                         "kept": pa.array([kept[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    anchors = placed.groupBy("part").applyInArrow(send, "shard int, part int, keys binary")
    recurring = anchors.groupBy("shard").applyInArrow(confirm, "part int, keys binary")
    segments = placed.groupBy("part").cogroup(recurring.groupBy("part")).applyInArrow(
        cut, "shard int, part int, places binary, kinds binary, lengths binary, anchors binary, data binary")
    spans = segments.groupBy("shard").applyInArrow(order, "part int, spans binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _in_order(rows: pa.Table) -> pa.Table:
    """A part's rows in an order that every pass over them repeats."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
