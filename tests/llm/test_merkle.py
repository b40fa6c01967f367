from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import merkle, queries


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _fields(*values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _climb(nodes):
    """The root over nodes, and each one's siblings from below, as pairs of left and right."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = level[i // 8 * 8: i // 8 * 8 + 8]
            path.append(("".join(run[: i % 8]), "".join(run[i % 8 + 1:])))
        at, level = [i // 8 for i in at], [_h(*level[i: i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def _expected(rows):
    """Per (key, digest): group's root, root and path, step by step."""
    groups = {g: sorted((k, d) for k, x, d in rows if x == g) for g in {x for _, x, _ in rows}}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [_climb([d for _, d in groups[g]]) for g in names]
    root, over = _climb([top for top, _ in tops])
    return {row: (top, root, path + up) for g, (top, paths), up in zip(names, tops, over) for row, path in zip(groups[g], paths)}


@pytest.mark.parametrize("height", [1, 2, 4])
def test_paths_and_versions_equal_a_plain_tree(spark, height):
    groups = ["en"] * 520 + ["", None] * 9 + ["é", "z", "Z"] + ["de"] * 65
    rows = [(i * 7 % 1009, g, _h(str(i))) for i, g in enumerate(groups)]
    docs = spark.createDataFrame([(*r, -1, "x") for r in rows], "id long, lang string, d string, at int, tree string")
    changed = F.when(F.col("id") % 3 == 0, F.sha2(F.col("d"), 256))
    found = merkle.build_manifest(docs, "id", "lang", F.col("d"), changed, height)
    want = _expected(rows)
    got = found.rows.withColumn("folded", merkle.fold(F.col("digest"), F.col("left"), F.col("right"))).collect()
    assert {(r.key, r.digest): (r.subroot, r.root, list(zip(r.left, r.right))) for r in got} == want
    for r in got:
        assert r.folded == r.root and (r.copied is None) == (r.key % 3 != 0)
        if r.copied:
            again = _expected([(k, g, _h(d) if k == r.key else d) for k, g, d in rows]) if r.key < 9 else None
            node = _h(r.digest)
            for left, right, copy in zip(r.left, r.right, r.copied):
                node = _h(left, node, right)
                assert copy == node
            assert again is None or again[(r.key, _h(r.digest))][1] == r.copied[-1]
    assert {r.group for r in found.roots.collect()} == set(groups)


def test_repeated_keys_and_no_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "b"), (None, "a", "c")]
    docs = lambda some: spark.createDataFrame(some, "id long, g string, d string")
    root = _h("c", "b", "x", "x")
    assert [r.root for r in merkle.build_manifest(docs(rows), "id", "g", F.col("d")).rows.collect()] == [root] * 4
    assert merkle.build_manifest(docs([]), "id", "g", F.col("d")).rows.count() == 0
    alone = merkle.build_manifest(docs(rows[:1]), "id", "g", F.col("d"), F.lit("new")).rows.first()
    assert (alone.subroot, alone.root, alone.left, alone.copied) == ("x", "x", [], [])


def test_damaged_documents_do_not_verify(spark, tmp_path):
    import zlib

    texts = ["Ünicode Text", "lower case only", None, "", "A" * 70000] * 8
    docs = [(i, t, ["en", None, "de"][i % 3], None if i % 4 else "s", i) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    want = _expected([(i, lang, _fields(i, s, lang, n, t)) for i, t, lang, s, n in docs])
    paths = {k: v for (k, _), v in want.items()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found = queries.document_proofs(spark, str(tmp_path)).collect()
    assert len(found) == len(docs)
    for r in found:
        i, t, lang, s, n = docs[r.doc_id]
        node = _fields(i, s, lang, n, t.translate(lower) if t and zlib.crc32(str(i).encode()) % 3 == 0 else t)
        for left, right in paths[i][2]:
            node = _h(left, node, right)
        assert (r.leaf, r.subroot, r.root) == (_fields(i, s, lang, n, t), *paths[i][:2])
        assert r.proof_sha256 == _h(*[a + b for a, b in paths[i][2]])
        assert r.folded_root == node and r.verified == (node == r.root)
    assert {r.verified for r in found} == {True, False}
