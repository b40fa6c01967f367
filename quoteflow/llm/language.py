"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the product of its
letters' vectors, each rotated by its place, and a text is the sum of its sequences' vectors.  A
language's prototype is the mean of the unit vectors of sample texts; a text gets the language whose
prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import text_pieces
from .hashing import scramble

DIMENSIONS = 512
UNKNOWN = "und"
_letters = np.zeros(0x110000, dtype=bool)


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for each character, the same in every process."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64(1)
    bits = scramble(scramble(codes.astype(np.uint64))[:, None] + words * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters.any():
        _letters[[c for c in range(0x110000) if chr(c).isalpha()]] = True
    return _letters[codes]


def bundle(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's vector, and whether it has letters.  Runs of other characters count as one space."""
    line = "".join("\n" + t.lower() + "\n" for t in texts)
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    letter = _is_letter(codes)
    keep = letter | np.r_[True, letter[:-1]]
    keep[np.r_[0, ends[:-1]].astype(np.int64)] = True  # a blank before each text, so that a single letter is a sequence too
    places = np.flatnonzero(keep)
    codes = np.where(letter, codes, 0x20)[places].astype(np.uint64)
    owner = np.searchsorted(ends, places, "right")
    grams = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
    inside = (owner[:-2] == owner[2:]) & ((codes[:-2] != 0x20) | (codes[1:-1] != 0x20))
    kinds, which = np.unique(grams[inside], return_inverse=True)
    part = np.uint64((1 << 21) - 1)
    vectors = np.ones((len(kinds), DIMENSIONS), dtype=np.int8)
    for place in range(3):
        code, at = np.unique(kinds >> np.uint64(21 * place) & part, return_inverse=True)
        vectors *= np.roll(_letter_vectors(code), place, axis=1)[at]
    pairs, counts = np.unique(owner[:-2][inside] * np.int64(max(len(kinds), 1)) + which, return_counts=True)
    vectors, counts = vectors.astype(np.float32), counts.astype(np.float32)
    cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * np.int64(max(len(kinds), 1)))
    which = pairs % max(len(kinds), 1)
    found = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        found[i] = counts[a:b] @ vectors[which[a:b]]
    return found, np.diff(cuts) > 0


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _texts(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[slice, list[str]]]:
    for rows, data, offsets in text_pieces(batch, limit=1 << 20):
        raw = data.tobytes()
        yield rows, [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


@dataclass
class LanguageModel:
    """Languages and their unit prototype vectors."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its cosine, not below 0; UNKNOWN and 0 for texts without letters."""
        vectors, known = bundle(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = np.einsum("td,ld->tl", _unit(vectors), self.prototypes)  # the same for a text in any batch
        best = cosines.argmax(axis=1)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), known.tolist())]
        return names, np.where(known, cosines.max(axis=1).clip(0, 1), 0).astype(float)


def learn(docs: DataFrame, samples: int = 2000) -> LanguageModel:
    """Prototypes from docs (doc_id, text, lang); rows with a null lang or text teach nothing.

    About `samples` texts a language are used, chosen by a hash of doc_id, all if there are fewer.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, samples / n))])
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 11) / F.lit(2.0**53)
    sample = docs.where(chance < share[F.col("lang")]).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for rows, texts in _texts(batch):
                for lang, vector in zip(langs[rows], _unit(bundle(texts)[0])):
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                          "sums": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = sample.mapInArrow(run, "lang string, sums array<double>").toPandas()  # a row a task and language, within the sample's bound
    names = sorted(set(parts["lang"]))
    sums = [np.sum(np.stack(parts.loc[parts["lang"] == n, "sums"].to_numpy()), axis=0) for n in names]
    return LanguageModel(names, _unit(np.array(sums, dtype=np.float32)) if names else np.zeros((0, DIMENSIONS), np.float32))


def recognise(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score) of a text column; see `identify`.

    As a column it filters or extends whole rows where they lie, without joining results back to texts.
    """
    @F.arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.empty(0)]
        for _, piece in _texts(pa.table({"text": texts})):
            found, cosines = model.predict(piece)
            names += found
            scores.append(cosines)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return run.asNondeterministic()(text)  # so that a filter on the result does not compute it again


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false for null.  `recognise` names a language for these texts only."""
    @F.arrow_udf("boolean")
    def run(texts: pa.Array) -> pa.Array:
        found = [np.empty(0, dtype=bool)]
        for _, piece in _texts(pa.table({"text": texts})):
            found.append(bundle(piece)[1])
        return pa.array(np.concatenate(found))

    return run(text)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred, score (the cosine, 0 to 1).

    `docs` has doc_id and text; other columns are ignored.  A text that is null or has no letters gets
    UNKNOWN and 0; equal rows get equal results.
    """
    return docs.select("doc_id", recognise(F.col("text"), model).alias("found")).select("doc_id", "found.*")
