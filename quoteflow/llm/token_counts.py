"""Exact token counts at every prefix of a text, without encoding a text again for each question.

A word-level BPE tokenizer never merges across the pieces that its split pattern finds, so the count
up to a piece's end is the count up to its start plus the piece's own tokens: one running sum answers
every truncation or budget question.  Pieces repeat, so a bounded cache holds their own counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .batches import text_pieces
from .hashing import scramble, stretch_hashes

_SPACE, _LETTER, _DIGIT, _OTHER, _ODD = range(5)
#: Contractions that the split pattern takes off as pieces of their own.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CACHE_WORDS = 250_000
#: Bytes of text counted at once; working memory is about a hundred times that.
PIECE_BYTES = 1 << 19


def _classes() -> np.ndarray:
    """The split pattern's class of each character below U+0300.

    These characters stay single under NFC and lower-case alone; any other sends its text to the tokenizer.
    """
    found = np.full(0x300, _OTHER, dtype=np.uint8)
    for code in range(0x300):
        char = chr(code)
        if char in "\t\n\x0b\x0c\r \x85\xa0":
            found[code] = _SPACE
        elif char.isalpha():
            found[code] = _LETTER
        elif char.isnumeric():
            found[code] = _DIGIT
        if len(char.lower()) != 1 or ord(char.lower()) >= 0x300 or 0x1C <= code <= 0x1F:
            found[code] = _ODD
    return found


@dataclass
class PrefixCounter:
    """Counts tokens of texts; keep one per task."""

    path: str
    counts: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.tokenizer = Tokenizer.from_file(self.path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.classes = _classes()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = np.array([ord(chr(c).lower()) if self.classes[c] != _ODD else c for c in range(0x300)], np.uint32)

    def prefixes(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text: ends (characters) of its pieces, and the tokens up to each of them."""
        out: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(texts)
        plain = []
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                out[i] = self._whole(text)
            else:
                plain.append(i)
        codes = np.frombuffer("".join(texts[i] + "\n" for i in plain).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(texts[i]) + 1 for i in plain])
        known = np.minimum(codes, 0x2FF)
        kind = np.where(codes < 0x300, self.classes[known], _ODD)
        odd = np.unique(np.searchsorted(ends, np.flatnonzero(kind == _ODD), "right"))
        starts_, ends_ = self._pieces(self.lower[known], kind)
        sums = np.cumsum(self._own(self.lower[known], starts_, ends_))
        cuts = np.searchsorted(starts_, np.r_[0, ends]).tolist() if len(plain) else [0]
        is_odd = set(odd.tolist())
        for k, i in enumerate(plain):
            if k in is_odd:
                out[i] = self._whole(texts[i])
                continue
            a, b = cuts[k], cuts[k + 1]
            base = int(sums[a - 1]) if a else 0
            out[i] = (ends_[a:b] - (int(ends[k - 1]) if k else 0), sums[a:b] - base)
        return out

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokenizer's own tokens, counted up to each end."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array([b for _, b in found.offsets], np.int64), np.arange(1, len(found.ids) + 1)

    def _pieces(self, codes: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the split pattern's matches."""
        cut = np.ones(len(kind) + 1, dtype=bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        quotes = np.flatnonzero((codes == 0x27) & cut[:-1] & cut[1:])
        for short in CONTRACTIONS:
            tail = [ord(c) for c in short[1:]]
            at = quotes[quotes + len(tail) < len(codes)]
            for k, c in enumerate(tail, 1):
                at = at[codes[at + k] == c]
            cut[at + 1] = False
            cut[at + 1 + len(tail)] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        keep = kind[starts] != _SPACE
        return starts[keep], ends[keep]

    def _own(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each piece alone."""
        hashes = stretch_hashes(scramble(codes.astype(np.uint64) + np.uint64(1)), starts, ends)
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        counts = self.counts
        own = [counts.get(h, 0) for h in unique.tolist()]
        new = [i for i, n in enumerate(own) if not n]
        if new:
            words = [codes[starts[first[i]]: ends[first[i]]].tobytes().decode("utf-32-le") for i in new]
            if len(counts) + len(new) > CACHE_WORDS:
                counts.clear()
            for i, found in zip(new, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                own[i] = counts[int(unique[i])] = len(found)
        return np.array(own, dtype=np.int64)[inverse]


def fitting_prefix(ends: np.ndarray, totals: np.ndarray, budget: int) -> int:
    """Length in characters of the longest prefix, ending with a piece, of at most `budget` tokens."""
    n = int(np.searchsorted(totals, budget, "right"))
    return int(ends[n - 1]) if n else 0


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int = 2048, prefixes: bool = False) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, fitting_chars (what fits into `budget` tokens).

    `docs` has doc_id and text; other columns are ignored.  `prefixes` adds the arrays piece_ends
    (characters) and prefix_tokens.  A null text counts as empty: no bytes and no tokens.  Special
    tokens are not added; their strings inside a text count as the tokenizer reads them.  The file at
    `tokenizer_path` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_path)
        for batch in batches:
            for rows, data, offsets in text_pieces(batch, limit=PIECE_BYTES):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                found = counter.prefixes(texts)
                columns = {
                    "doc_id": batch.column("doc_id").slice(rows.start, rows.stop - rows.start),
                    "n_bytes": pa.array(np.diff(offsets)),
                    "n_tokens": pa.array([int(t[-1]) if len(t) else 0 for _, t in found], pa.int64()),
                    "fitting_chars": pa.array([fitting_prefix(e, t, budget) for e, t in found], pa.int64()),
                }
                if prefixes:
                    columns["piece_ends"] = pa.array([e for e, _ in found], pa.list_(pa.int64()))
                    columns["prefix_tokens"] = pa.array([t for _, t in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = ", piece_ends array<bigint>, prefix_tokens array<bigint>" if prefixes else ""
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, fitting_chars bigint{more}")
