import numpy as np

from quoteflow.llm.embeddings import near_duplicates


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows, base = [], rng.normal(size=(25, 16))
    for i in range(300):
        v = base[i % 25] + rng.normal(size=16) * rng.choice([0, 0.02, 0.05, 0.2])
        rows.append((i * 2, [float(np.float32(x)) for x in v * rng.uniform(0.1, 9)], int(i % 5 == 0)))
    rows += [(700, rows[3][1], 0), (701, rows[3][1], None), (702, None, 0), (703, [0.0] * 16, 0), (704, [1.0, None] * 8, 0),
             (705, [float("nan")] * 16, 0), (706, [float("inf")] + [0.0] * 15, 0), (707, [], 0), (708, [1.0, 2.0], 0), (709, [2.0, 4.0], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, kept string")
    found = {r.vec_id: r for r in near_duplicates(table, tile_rows=40).collect()}
    good = {i: np.array(v, dtype=float) for i, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    label = {r[0]: r[2] for r in rows}
    group, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)
    for a in good:
        for b in good:
            if a < b and label[a] == label[b] and len(good[a]) == len(good[b]):
                if good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.98:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if g == high else g for k, g in group.items()}
    assert {k: r.n_links for k, r in found.items()} == links and max(links.values()) > 3
    assert {k: r.component_id for k, r in found.items()} == group
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
