"""Remove phrases that an earlier document has already used, located by Aho-Corasick automata.

Every window of 13 words is hashed, and shards of the hash space confirm which windows recur and in
which part of the corpus each came first.  Each part then compiles automata from the phrases that
recur in it, in shards of bounded size, and streams all its documents through them; every occurrence
after the first document's is removed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import window_hashes, word_hashes, word_spans
from .parts import in_parts, joined_text, packed_keys, unpacked

#: Words in the passages of one automaton, or one longer passage; bounds its memory.
AUTOMATON_WORDS = 300_000


class _Part:
    """The words of a part's documents in doc_id order, and the hash of each window within a document."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.rows = rows.sort_by("doc_id")
        self.data, self.begins = joined_text(self.rows)
        self.starts, self.ends = word_spans(self.data)
        self.words = word_hashes(self.data, self.starts, self.ends)
        self.firsts = np.searchsorted(self.starts, self.begins)  # each document's first word; then the end
        ids = self.rows["doc_id"].to_numpy()
        same = np.r_[False, ids[1:] == ids[:-1]]
        self.rank = np.cumsum(~same) - 1  # equal ids are one document to this order
        owner = np.repeat(np.arange(len(ids)), np.diff(self.firsts))
        hashes = window_hashes(self.words, width)
        self.places = np.flatnonzero(owner[: len(hashes)] == owner[width - 1:]) if len(hashes) else np.empty(0, np.int64)
        self.hashes = hashes[self.places]
        self.owner = owner


def _spelled(words: np.ndarray, alphabet: np.ndarray) -> tuple[str, np.ndarray, int]:
    """Words as characters for an automaton: (line, the word that each group of characters stands for, group size).

    An automaton searches a node's children one by one, so a word is spelled with characters of 64
    kinds, other ones at each place of the group; hits then begin and end with a word.  A run of words
    outside the sorted alphabet becomes one group of zeros.
    """
    at = np.searchsorted(alphabet, words)
    at = np.where(alphabet[np.minimum(at, len(alphabet) - 1)] == words, at + 1, 0)
    stands = np.flatnonzero((at > 0) | np.r_[True, at[:-1] > 0])
    size = 1
    while 64**size <= len(alphabet):
        size += 1
    digits = at[stands, None] // 64 ** np.arange(size) % 64 + 1 + 64 * np.arange(size)
    digits[at[stands] == 0] = 0
    return digits.astype(np.uint32).tobytes().decode("utf-32-le"), stands, size


def passages(kinds: np.ndarray, first: np.ndarray, places: np.ndarray, origin: np.ndarray,
             confirmed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows of which one always follows the other: (place of the first, how many, their origin).

    `kinds` gives the kind of the window at each of the places; the rest is by kind: the index of its
    first place, its origin, and whether it recurs.  Where one window of a passage occurs, all do.
    """
    counts = np.bincount(kinds, minlength=len(first))
    next_to = np.flatnonzero(places[1:] == places[:-1] + 1)
    follower = np.full(len(first), -1)
    follower[kinds[next_to][::-1]] = kinds[next_to + 1][::-1]  # at the first place, if there is one
    kept = next_to[kinds[next_to + 1] == follower[kinds[next_to]]]
    followed = np.bincount(kinds[kept], minlength=len(first))
    joined = (follower >= 0) & (followed == counts) & (counts[follower] == counts) & (origin[follower] == origin)
    order = np.flatnonzero(confirmed)
    order = order[np.argsort(first[order])]
    heads = np.flatnonzero(np.r_[True, ~(joined[order[:-1]] & (follower[order[:-1]] == order[1:]))][: len(order)])
    return places[first[order[heads]]], np.diff(np.r_[heads, len(order)]), origin[order[heads]]


def locate(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where passages occur: the first word of each occurrence, and which passage it is.

    A passage is given by one occurrence: its first word and its number of words.
    """
    places, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    shard = np.cumsum(lengths) // AUTOMATON_WORDS
    for k in np.unique(shard):
        own = np.flatnonzero(shard == k)
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, starts[own], 1)
        np.add.at(steps, starts[own] + lengths[own], -1)
        line, stands, size = _spelled(words, np.unique(words[np.cumsum(steps[:-1]) > 0]))
        automaton = ahocorasick.Automaton()
        begins = np.searchsorted(stands, starts[own]) * size
        for which, a, b in zip(own.tolist(), begins.tolist(), (begins + lengths[own] * size).tolist()):
            automaton.add_word(line[a:b], which)
        automaton.make_automaton()
        hits = np.array(list(automaton.iter(line)), dtype=np.int64).reshape(-1, 2)
        places.append(stands[hits[:, 0] // size] - lengths[hits[:, 1]] + 1)
        found.append(hits[:, 1])
    return np.concatenate(places), np.concatenate(found)


def remove_repeated_phrases(docs: DataFrame, width: int = 13, part_bytes: int = 6 << 20, in_place: bool = False) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, text (the words kept, joined by one space).

    Removed is each word covered by a window of `width` words that also starts in a document with a
    smaller doc_id; windows are judged on the input.  `docs` has doc_id and text; other columns are
    ignored.  A null text has no words and gives an empty text.  Rows with equal doc_ids count as one
    document: none of them removes words from another.

    With `in_place`, a text that loses nothing stays as it is, white space included, and the column
    `row` holds the document's other columns, so that no join has to bring them back.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    more = ("row",) if in_place else ()
    placed, shards = in_parts(docs.select("doc_id", "text", *[others] * in_place), part_bytes, *more)

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        return packed_keys(key[0].as_py(), np.unique(_Part(rows, width).hashes), shards)

    def confirm(rows: pa.Table) -> pa.Table:
        """Give each part its phrases that an earlier part has too."""
        rows = rows.sort_by("part")
        keys, row = unpacked(rows, "keys")
        order = np.argsort(keys, kind="stable")
        later = np.r_[False, keys[order[1:]] == keys[order[:-1]]] if len(keys) else np.empty(0, bool)
        again = np.zeros(len(keys), dtype=bool)
        again[order] = later
        cuts = np.searchsorted(row, np.arange(rows.num_rows + 1))
        found = [keys[a:b][again[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"part": rows["part"], "keys": pa.array(found, pa.binary())})

    def remove(rows: pa.Table, recurring: pa.Table) -> pa.Table:
        part = _Part(rows, width)
        kinds, first, inverse = np.unique(part.hashes, return_index=True, return_inverse=True)
        ranks = part.rank[part.owner[part.places]] if len(part.places) else part.places
        origin = ranks[first]  # windows are in doc_id order, so the first is in the smallest
        last = np.zeros(len(kinds), np.int64)
        np.maximum.at(last, inverse, ranks)
        origin = np.where(np.isin(kinds, unpacked(recurring, "keys")[0]), -1, origin)
        starts, lengths, source = passages(inverse, first, part.places, origin, last > origin)
        lengths += width - 1
        at, which = locate(part.words, starts, lengths)
        ends = at + lengths[which]
        # Texts are streamed as one line, so a hit may run over a document's end.
        keep = part.owner[at] == part.owner[ends - 1]
        keep[keep] = part.rank[part.owner[at[keep]]] > source[which[keep]]
        steps = np.zeros(len(part.words) + 1, np.int64)
        np.add.at(steps, at[keep], 1)
        np.add.at(steps, ends[keep], -1)
        keep = np.cumsum(steps[:-1]) == 0
        return _result(part, keep, in_place)

    keys = placed.groupBy("part").applyInArrow(send, "shard int, part int, keys binary")
    recurring = keys.groupBy("shard").applyInArrow(confirm, "part int, keys binary")
    schema = placed.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text", *more).schema
    return placed.groupBy("part").cogroup(recurring.groupBy("part")).applyInArrow(remove, schema)


def _result(part: _Part, keep: np.ndarray, in_place: bool = False) -> pa.Table:
    """The kept words of each document, joined by one space."""
    edges = np.zeros(len(part.data) + 2, np.int8)
    edges[part.starts[keep]] += 1
    edges[part.ends[keep] + 1] -= 1  # with the separator after each word
    kept = np.cumsum(edges, dtype=np.int8)[: len(part.data)] > 0
    line = part.data.copy()
    line[part.ends[keep]] = 0x20
    sums = np.r_[0, np.cumsum(kept)]
    cuts = sums[part.begins].tolist()
    line = line[kept].tobytes()
    texts = [line[a: max(a, b - 1)].decode() for a, b in zip(cuts[:-1], cuts[1:])]
    total, left = np.diff(part.firsts), np.diff(np.r_[0, np.cumsum(keep)][part.firsts])
    more = {}
    if in_place:
        texts = [old if same else new for old, new, same in zip(part.rows["text"].to_pylist(), texts, (total == left).tolist())]
        more["row"] = part.rows["row"]
    return pa.table({"doc_id": part.rows["doc_id"], "n_words": pa.array(total, pa.int64()),
                     "n_removed": pa.array(total - left, pa.int64()), "text": pa.array(texts, pa.string()), **more})
