import re
from collections import defaultdict

import pytest

from quoteflow.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, lang string, size long, target double"


def _docs(spark, rows):
    """Rows of (doc_id, source, text), with other columns whose names the result uses."""
    return spark.createDataFrame([(*r, "x", -1, -1.0) for r in rows], SCHEMA)


def _targets(sizes, weights, share, cap):
    """Share out by weight again and again, stopping each source at its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total, spent = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            give = min(left * weight[s] / total, cap * sizes[s] - found[s])
            found[s] += give
            spent += give
            if found[s] >= cap * sizes[s] - 1e-9:
                open_.discard(s)
        left -= spent
    return found


def test_budgets_are_met_exactly_and_by_weight(spark):
    rows = [(i, [None, "a", "b", "é", "Z", "big"][min(i % 7, 5)], " \x0bword" * (i * 37 % 50)) for i in range(400)]
    rows += [(1000, "a", None), (1001, "a", ""), (1002, "b", "\t \n"), (1003, "only empty", " "), (1004, "b", "w\x1cw x y " * 3000)]
    found = mix_sources(_docs(spark, rows), rows_per_range=20).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, taken = _targets(sizes, (5, 2, 1), 1.5, 2), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source], abs=1e-3)
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 1
    again = mix_sources(_docs(spark, rows[::-1]).repartition(3), rows_per_range=20).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, found), key=str)


def test_no_rows_and_repeated_rows(spark):
    assert mix_sources(_docs(spark, [])).count() == 0
    assert mix_sources(_docs(spark, [(1, "a", "x y")] * 3)).count() == 3
