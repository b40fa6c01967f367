"""Toxicity scores from a learnt lexicon that also catches misspelled terms.

Labelled texts give the lexicon: words, and stems that open many words, which toxic texts use far
more often than clean ones.  Terms lie in a trie, and each word of a text walks a Levenshtein
automaton over that trie, so one pass compares it with all terms at once.  Hits inside quotation marks
within a window of context count apart from the rest, and a logistic model weighs both.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_pieces
from .hashing import word_hashes

#: Characters that open or close a quotation; all count as the plain double quote.
QUOTES = "“”„‟«»"
#: A word needs this many letters before one edit is allowed, and a stem has between these many.
EDIT_LETTERS, STEM_LETTERS = 5, (4, 5, 6)
#: Bytes on either side of a hit in which quotation marks are sought.
CONTEXT = 120
CACHE_WORDS = 1_000_000
_NO_QUOTES = str.maketrans(dict.fromkeys(QUOTES, '"'))
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


class TermAutomaton:
    """Finds the best term for a word: itself, a stem that opens it, or a word one edit away."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.words: dict[int, float] = {}
        self.fuzzy: dict[int, float] = {}
        self.stems: dict[int, float] = {}
        for term, weight in terms.items():
            node = 0
            for char in term.rstrip("*"):
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            if term.endswith("*"):
                self.stems[node] = weight
            else:
                self.words[node] = weight
                if len(term) >= EDIT_LETTERS:
                    self.fuzzy[node] = weight
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states that leave out a term's next letter."""
        return frozenset(states | {(child, 1) for node, edits in states if not edits for child in self.children[node].values()})

    def _step(self, states: frozenset, char: str) -> frozenset:
        found = self.steps.get((states, char))
        if found is None:
            after = set()
            for node, edits in states:
                if char in self.children[node]:
                    after.add((self.children[node][char], edits))
                if not edits:
                    after.add((node, 1))
                    after |= {(child, 1) for child in self.children[node].values()}
            if len(self.steps) > 1 << 18:
                self.steps.clear()
            found = self.steps[states, char] = self._closed(after)
        return found

    def match(self, word: str) -> tuple[float, bool]:
        """The greatest weight among fitting terms, 0 if none fits, and whether it took an edit."""
        states, exact, best = self.start, 0, 0.0
        for char in word:
            states = self._step(states, char)
            exact = self.children[exact].get(char, -1) if exact >= 0 else -1
            if exact >= 0:
                best = max(best, self.stems.get(exact, 0.0))
            if not states:
                return best, False
        best = max(best, self.words.get(exact, 0.0))
        return (best, False) if best else (max((self.fuzzy.get(node, 0.0) for node, _ in states), default=0.0), True)


@dataclass
class ToxicityModel:
    """Terms with weights (stems end in *), clean words that are one edit from a term, and logistic weights."""

    terms: dict[str, float]
    harmless: set[str] = field(default_factory=set)
    weights: tuple[float, float, float] = (-3.0, 1.0, 0.3)


class Scanner:
    """Sums term weights over texts; keep one per task."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.automaton, self.known = model, TermAutomaton(model.terms), {}

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: the summed weights of its different terms outside and inside quotation marks."""
        lines = [t.translate(_NO_QUOTES).lower().encode() + b"\n" for t in texts]
        data, ends = np.frombuffer(b"".join(lines), np.uint8), np.cumsum([len(x) for x in lines])
        edge = np.flatnonzero(np.diff(np.r_[False, _WORD_BYTES[data], False]))
        starts, stops = edge[::2], edge[1::2]
        kinds, first, inverse = np.unique(word_hashes(data, starts, stops), return_index=True, return_inverse=True)
        weight = np.zeros(len(kinds))
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        for k, kind in enumerate(kinds.tolist()):
            found = self.known.get(kind)
            if found is None:
                word = data[starts[first[k]]: stops[first[k]]].tobytes().decode()
                found, edited = self.automaton.match(word)
                found = self.known[kind] = 0.0 if edited and word in self.model.harmless else found
            weight[k] = found
        hits = np.flatnonzero(weight[inverse] > 0)
        marks = np.flatnonzero(data == 0x22)
        owner = np.searchsorted(ends, starts[hits], "right")
        text_start = np.r_[0, ends][owner]
        count = lambda a, b: np.searchsorted(marks, b) - np.searchsorted(marks, a)
        before = count(np.maximum(text_start, starts[hits] - CONTEXT), starts[hits])
        after = count(stops[hits], np.minimum(ends[owner], stops[hits] + CONTEXT))
        quoted = (before % 2 == 1) & (after > 0)
        found = np.zeros((len(texts), 2))
        seen = np.unique(np.stack([owner, inverse[hits], quoted], axis=1), axis=0) if len(hits) else np.empty((0, 3), int)
        np.add.at(found, (seen[:, 0], seen[:, 2]), weight[seen[:, 1]])
        return found


def _scores(features: np.ndarray, weights: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ np.array(weights[1:]), -30, 30)))


def _fit(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic weights by Newton's method, drawn towards the defaults, which hold where examples lack."""
    x, prior = np.column_stack([np.ones(len(features)), features]), np.array(ToxicityModel({}).weights)
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(3), x.T @ (p - toxic) + (w - prior))
    return float(w[0]), max(float(w[1]), 0.1), max(float(w[2]), 0.0)


def _words(text: str) -> set[str]:
    line = text.translate(_NO_QUOTES).lower().encode()
    edge = np.flatnonzero(np.diff(np.r_[False, _WORD_BYTES[np.frombuffer(line, np.uint8)], False]))
    return {line[a:b].decode() for a, b in zip(edge[::2].tolist(), edge[1::2].tolist())}


def learn(labelled: DataFrame, samples: int = 20_000, max_terms: int = 2_000) -> ToxicityModel:
    """A model from labelled texts (doc_id, text, toxic 0 or 1); rows with a null text or label teach nothing.

    The sample, about `samples` texts chosen by a hash of doc_id, is fitted on the driver.
    """
    labelled = labelled.where("text is not null and toxic is not null")
    total = labelled.select("doc_id").count()
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11) / F.lit(2.0**53)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic"), "words": pa.array([sorted(_words(t)) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))})

    sample = labelled.where(chance < min(1.0, samples / max(total, 1))).select(F.col("toxic").cast("int").alias("toxic"), "text")
    rows = sample.mapInArrow(run, "toxic int, words array<string>").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    counts = (Counter(), Counter())
    for label, words in zip(toxic.tolist(), rows["words"]):  # one text's words at a time as Python strings
        found = words.as_py()
        stems = {w[:n] + "*" for w in found for n in STEM_LETTERS if len(w) > n and w[:n].isalpha()}
        counts[label].update(found)
        counts[label].update(stems)
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return ToxicityModel({})
    # A stem that stands for little more than one word gives way to that word, which may be misspelled.
    largest: Counter = Counter()
    for word, n in counts[1].items():
        for stem in (word[:k] + "*" for k in STEM_LETTERS if not word.endswith("*") and len(word) > k):
            largest[stem] = max(largest[stem], n)
    # A term must be too one-sided for chance, given how many there are to choose from.
    enough = max(3.0, (math.log(max(len(counts[1]), 2)) - 2) / -math.log(n_toxic / len(toxic)))
    found = {}
    for term, n in counts[1].items():
        weight = math.log((n + 0.5) / (n_toxic + 1) * (n_clean + 1) / (counts[0][term] + 0.5))
        if n >= enough and weight >= 2.5 and len(term) >= 3 and largest[term] <= 0.8 * n:
            found[term] = weight
    best = sorted(found, key=lambda t: (-found[t] * counts[1][t], len(t), t))[:max_terms]
    chosen: dict[str, float] = {}
    for term in sorted(best, key=len):  # a term that a chosen stem already opens adds nothing
        bare = term.rstrip("*")
        if not any(bare[:n] + "*" in chosen for n in STEM_LETTERS if n <= len(bare)):
            chosen[term] = found[term]
    automaton = TermAutomaton(chosen)
    near, hits = set(), {}
    for word in counts[0].keys() | counts[1].keys():
        weight, edited = (0.0, False) if word.endswith("*") else automaton.match(word)
        if weight and edited and word in counts[0]:
            near.add(word)
        elif weight:
            hits[word] = weight
    model = ToxicityModel(chosen, near)
    features = np.array([[sum(hits.get(w, 0.0) for w in words.as_py()), 0.0] for words in rows["words"]])
    model.weights = _fit(features, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher for toxic), free and quoted (summed weights of terms).

    `docs` has doc_id and text; other columns are ignored.  A null or empty text has no terms and gets
    the lowest score; equal rows get equal scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(model)
        for batch in batches:
            for rows, data, offsets in text_pieces(batch):
                raw = data.tobytes()
                found = scanner.features([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(rows.start, len(found)), "score": pa.array(_scores(found, model.weights)),
                    "free": pa.array(found[:, 0].copy()), "quoted": pa.array(found[:, 1].copy())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, free double, quoted double")
