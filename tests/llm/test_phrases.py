import random
import re

import numpy as np

from quoteflow.llm import phrases

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows, width):
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, i), i)
    found = []
    for i, w in split:
        gone = {k + j for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < i for j in range(width)}
        found.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(found)


def _found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, part int")
    return sorted(tuple(r) for r in phrases.remove_repeated_phrases(docs, **options).collect())


def _rows(seed=1):
    rng = random.Random(seed)
    pool = [" ".join(rng.choice("ab") + str(rng.randrange(50)) for _ in range(rng.randrange(10, 60))) for _ in range(15)]
    rows = []
    for i in range(150):
        parts = [x for _ in range(rng.randrange(5)) for x in (rng.choice(pool), f"é{i}\x1c{rng.random()}" * rng.randrange(2))]
        rows.append((i * 7 - 300, rng.choice([" ", "\n", " \t\x0b "]).join(parts)))
    rows += [(2000, None), (2001, ""), (2002, " \n "), (2003, "same words " * 4000), (2004, "same words " * 30), (5, pool[0]), (5, pool[0])]
    rng.shuffle(rows)
    return rows


def test_equals_a_search_of_every_window(spark):
    rows = _rows()
    want = _expected(rows, 13)
    assert _found(spark, rows) == want
    assert _found(spark, rows, part_bytes=4000) == want  # many parts and shards
    assert sum(r[2] > 0 for r in want) > 50


def test_many_small_automata_find_what_one_does(monkeypatch):
    rng = random.Random(8)
    words = np.array([rng.randrange(9) for _ in range(3000)], dtype=np.uint64)
    _, starts = np.unique(np.lib.stride_tricks.sliding_window_view(words, 3), axis=0, return_index=True)
    lengths = np.full(len(starts), 3)
    want = set(zip(*map(np.ndarray.tolist, phrases.locate(words, starts, lengths))))
    assert len(want) == 2998 and all((words[a:a + 3] == words[starts[k]:starts[k] + 3]).all() for a, k in want)
    monkeypatch.setattr(phrases, "AUTOMATON_WORDS", 20)
    assert set(zip(*map(np.ndarray.tolist, phrases.locate(words, starts, lengths)))) == want


def test_no_rows(spark):
    assert _found(spark, []) == []
