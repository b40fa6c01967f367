import math
import random

import numpy as np
import pytest

from quoteflow.llm.whitening import deviations, whiten


def _vectors(spark, rows):
    """Rows of (vec_id, embedding), with other columns whose names the result uses."""
    return spark.createDataFrame([(*r, -1, "k") for r in rows], "vec_id long, embedding array<float>, n int, key string")


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_equals_a_direct_fit(spark, weigh_copies):
    rng = random.Random(3)
    plain = [[rng.gauss(0, 0.1 * (k + 1)) for k in range(10)] for _ in range(200)]
    rows = list(enumerate(plain)) + [(1000 + i, plain[0]) for i in range(150)]  # a third are copies of one vector
    odd = [(2000, None), (2001, [1.0] * 9 + [None]), (2002, [math.nan] * 10), (2003, [math.inf] + [0.0] * 9), (2004, [])]
    found = whiten(_vectors(spark, rows + odd + [rows[7]]), components=4, weigh_copies=weigh_copies).collect()
    rows.append(rows[7])
    x = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / n)
    e, u = e[::-1], u[:, ::-1]
    want = {i: (v - fit.mean(axis=0)) @ u[:, :4] / np.sqrt(e[:4]) for (i, _), v in zip(rows, x)}
    far = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0))) for (i, _), v in zip(rows, x)}
    assert len(found) == 4 * len(rows)
    signs = {c: np.sign(next(r.whitened for r in found if r.vec_id == 0 and r.component == c) * want[0][c - 1]) for c in range(1, 5)}
    for r in found:
        assert r.n == n and r.deviation == far[r.vec_id] and r.identity_error < 1e-9
        assert r.whitened * signs[r.component] == pytest.approx(want[r.vec_id][r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(e[r.component - 1] / e.sum(), rel=1e-9)


def test_vectors_without_variance_and_of_other_lengths(spark):
    found = whiten(_vectors(spark, [(1, [1.0, 0.0]), (2, [1.0, 2.0]), (3, [5.0]), (4, [5.0])])).collect()
    by = {(r.vec_id, r.component): r for r in found}
    assert set(by) == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1)}
    assert abs(by[1, 1].whitened) == pytest.approx(1) and by[1, 1].explained == pytest.approx(1)
    assert by[1, 2].whitened is None and by[3, 1].whitened is None and by[3, 1].deviation == 0 and by[3, 1].n == 2
    assert whiten(_vectors(spark, [])).count() == 0
    assert whiten(_vectors(spark, [(1, None)])).count() == 0


def test_deviations_stay_exact_when_they_are_large():
    x = np.array([[2**30, -(2**30)], [5, 7]])
    total = np.array([10**15, 3])
    want = [sum((10**9 * int(a) - int(t)) ** 2 for a, t in zip(row, total)) for row in x]
    assert deviations(x, 10**9, total) == want
