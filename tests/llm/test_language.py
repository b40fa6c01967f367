import os
from collections import Counter

import numpy as np

from quoteflow.llm import language, queries


def test_held_out_accuracy(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out")
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", "de"), (5, "123 !?", "en"),
            (6, "the dog " * 40000, None), (7, "É", None), (7, "É", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    model = language.learn(docs.where("doc_id < 3"))
    found = language.identify(docs, model).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found}
    assert [by[i].lang_pred for i in (1, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.learn(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_short_texts_and_places_in_a_batch(spark):
    texts = ["a", "好", "12 b!", "é", "- -", "", "the dog", "x" * 5000, "a"]
    docs = spark.createDataFrame([(1, "the cat and a dog", "en"), (2, "der hund und die katze", "de")], "doc_id long, text string, lang string")
    model = language.learn(docs)
    names, scores = model.predict(texts)
    assert [n == language.UNKNOWN for n in names] == [False, False, False, False, True, True, False, False, False]
    for i, text in enumerate(texts):
        assert model.predict([text]) == ([names[i]], np.array([scores[i]]))
    assert model.predict(texts[::-1])[0] == names[::-1] and (model.predict(texts[::-1])[1] == scores[::-1]).all()


def test_bundles_equal_sums_over_all_sequences():
    texts = ["Ab, b-c!", "z", "", "ab ab"]
    found, known = language.bundle(texts)
    vector = lambda c: language._letter_vectors(np.array([ord(c)], dtype=np.uint64))[0].astype(int)
    for text, got, has in zip(texts, found, known):
        line = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
        grams = Counter(line[i: i + 3] for i in range(len(line) - 2) if line[i: i + 2].strip())
        want = sum((n * vector(g[0]) * np.roll(vector(g[1]), 1) * np.roll(vector(g[2]), 2) for g, n in grams.items()), np.zeros(language.DIMENSIONS))
        assert has == bool(text) and (got == want).all()


def test_equal_cosines_go_to_the_first_language(spark):
    docs = spark.createDataFrame([(1, "same text", "b"), (2, "same text", "a")], "doc_id long, text string, lang string")
    assert language.learn(docs).predict(["same text"])[0] == ["a"]
