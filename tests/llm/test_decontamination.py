import random
import re

from quoteflow.llm.decontamination import find_passages


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, items):
    found = {}
    for doc_id, text in docs:
        w, hit, ids = _words(text), set(), set()
        for item_id, item in items:
            v = _words(item)
            width = min(13, len(v))
            windows = {tuple(v[i:i + width]) for i in range(len(v) - width + 1)} if v else set()
            for i in range(len(w) - width + 1):
                if tuple(w[i:i + width]) in windows:
                    hit.update(range(i, i + width))
                    ids.add(str(item_id))
        found[doc_id] = (len(w), len(hit), sorted(ids))
    return found


def _found(spark, docs, items):
    docs = spark.createDataFrame([(*d, -1) for d in docs], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(*i, -1) for i in items], "item_id long, text string, doc_id int")
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_passages(docs, items).collect()}


def test_hits_equal_a_search_of_every_window(spark):
    rng = random.Random(4)
    text = lambda n, k=60: " ".join(rng.choice(["w", "É", "Q"]) + str(rng.randrange(k)) for _ in range(n))
    items = [(i, text(rng.choice([13, 14, 25, 60]))) for i in range(20)] + [(30, "x y " * 20), (31, None), (32, " .. "), (9, text(30))]
    docs = []
    for i in range(80):
        parts = [text(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            v = (rng.choice(items)[1] or "").split()
            at = rng.randrange(max(1, len(v) - 10))
            parts += [",\n".join(v[at: at + rng.choice([12, 13, 20, 99])]).upper().replace("É", "É"), text(rng.randrange(9))]
        docs.append((i, " ".join(parts)))
    docs += [(100, None), (101, ""), (102, "X y " * 3000), (103, items[0][1]), (104, items[0][1])]
    want = _expected(docs, items)
    assert _found(spark, docs, items) == want
    assert sum(h > 0 for _, h, _ in want.values()) > 10


def test_short_items_are_one_window(spark):
    items = [(1, "one two"), (2, "Three"), (3, "a b c d e f g h i j k l")]
    docs = [(1, "zero one two one"), (2, "three, two one"), (3, "x a b c d e f g h i j k l y"), (4, "a b c d e f g h i j k"), (5, None)]
    assert _found(spark, docs, items) == _expected(docs, items)


def test_long_texts_of_one_word(spark):
    docs = [(1, "0 " * 250_000), (2, "0 " * 12), (3, "0 " * 13 + "1 " + "0 " * 300), (4, "0 1 " * 50_000)]
    found = _found(spark, docs, [(1, "0 " * 60), (2, "0 " * 90), (3, "0 1 0"), (4, "0 1 " * 40)])
    assert found == {1: (250_000, 250_000, ["1", "2"]), 2: (12, 0, []), 3: (314, 314, ["1", "2", "3"]), 4: (100_000, 100_000, ["3", "4"])}


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b c")]) == {}
    assert _found(spark, [(1, "a b c")], []) == {1: (3, 0, [])}
