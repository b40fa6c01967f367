import random
from collections import Counter

import numpy as np

from quoteflow.llm.suffixes import remove_repeated_strings, repeated_columns


def _expected(rows, width):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + width] for _, t in texts for k in range(len(t) - width + 1))
    found = []
    for i, t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for k in range(len(t) - width + 1):
            if seen[t[k:k + width]] > 1:
                gone[k:k + width] = True
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(t) else 0
        found.append((i, len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])))
    return sorted(found)


def _found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, part int")
    return sorted((*r[:4], bytes(r.kept)) for r in remove_repeated_strings(docs, **options).collect())


def test_equals_a_search_of_every_window(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    pool = [text(rng.randrange(60, 500)) for _ in range(12)]
    rows = []
    for i in range(120):
        pieces = []
        for _ in range(rng.randrange(4)):
            shared = rng.choice(pool)
            at = rng.randrange(len(shared) // 2)
            pieces += [shared[at:], text(rng.randrange(80))]
        rows.append((i * 5, "".join(pieces)))
    rows += [(1000, None), (1001, ""), (1002, "a" * 700), (1003, "ab" * 300), (1004, pool[0]), (1004, pool[0]), (1005, text(300) * 2), (1006, text(30000))]
    for width in (64, 200):
        want = _expected(rows, width)
        assert _found(spark, rows, width=width) == want
        assert _found(spark, rows, width=width, part_bytes=9000) == want  # many parts and shards
        assert sum(r[2] > 0 for r in want) > 20


def test_rounds_find_repeated_suffixes():
    rng = np.random.default_rng(2)
    table = rng.integers(0, 2, (40, 12)).astype(np.uint8)
    for c, found in zip(range(11, -1, -1), repeated_columns(iter(table.T[::-1]), 40, 5)):
        tails = Counter(tuple(r[c:c + 5]) for r in table.tolist()) if c <= 7 else {}
        assert found.tolist() == [tails.get(tuple(r[c:c + 5]), 0) > 1 for r in table.tolist()]


def test_no_rows(spark):
    assert _found(spark, []) == []
