import numpy as np
import xxhash

from quoteflow.llm.simhash import close_pairs, gray_rank, near_duplicates


def _bits(text, width=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        text = rng.choice(words, rng.integers(40, 400)).tolist()
        for _ in range(4):
            copy = list(text)
            for at in rng.integers(0, len(copy), rng.integers(0, 3)):
                copy[at] = "edit"
            rows.append(" ".join(copy))
    rows += [None, "", " \n", "One", "ONE", "Élan One", "one two", "a  b\tc", "A b c", "x " * 30000]
    docs = spark.createDataFrame([(3 * i, t, -1) for i, t in enumerate(rows)], "doc_id long, text string, bits long")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    bits = {3 * i: _bits(t) for i, t in enumerate(rows)}
    assert {k: r.bits % 2**64 for k, r in found.items()} == bits
    group = {k: k for k in bits}
    for a in sorted(bits):
        for b in bits:
            if (bits[a] ^ bits[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {k: r.component_id for k, r in found.items()} == group
    assert 1 < len(set(group.values())) < len(group)


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 50, dtype=np.uint64)
    codes = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << rng.integers(0, 64, 50, dtype=np.uint64)) for _ in range(6)]))
    keys = rng.integers(0, 3, len(codes))
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes = keys[order], codes[order]
    found = {(i, j) for a, b in close_pairs(keys, codes, 2, chunk=500) for i, j in zip(a.tolist(), b.tolist()) if keys[i] == keys[j]}
    want = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
            if keys[i] == keys[j] and int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert found == want and want


def test_gray_rank_orders_the_gray_sequence():
    n = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(n ^ (n >> np.uint64(1))) == n).all()


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
