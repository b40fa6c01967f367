import os

from quoteflow.llm import queries, toxicity
from quoteflow.llm.toxicity import Scanner, TermAutomaton, ToxicityModel


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = {"stupid": 3.0, "moron": 2.0, "ass": 1.0, "vequ*": 4.0}
    automaton = TermAutomaton(terms)
    for word in ["stupid", "stup1d", "stupidd", "tupid", "stpid", "sutpid", "moron", "morons", "boron", "mo", "ass", "asss", "vequille", "vequ", "veq", "", "é"]:
        want = max([w for t, w in terms.items() if t.endswith("*") and word.startswith(t[:-1]) or t == word], default=0)
        near = max([w for t, w in terms.items() if len(t) >= 5 and "*" not in t and _distance(t, word) <= 1], default=0)
        assert automaton.match(word)[0] == (want or near), word


def test_quotation_counts_apart():
    found = Scanner(ToxicityModel({"moron": 2.0})).features(['you moron', 'he said “you moron” to me', '"a" moron "b"', "", "mor0n Moron"])
    assert found.tolist() == [[2, 0], [0, 2], [2, 0], [0, 0], [4, 0]]


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = queries.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.toxic == r.predicted for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    rows = [(i, "you moron here" if i % 3 == 0 else f"fine words {i}", int(i % 3 == 0)) for i in range(60)]
    rows += [(100, None, 1), (101, "", 0), (102, "moron " * 50000, None), (103, "m0ron", None), (103, "m0ron", None)]
    docs = spark.createDataFrame([(*r, -1.0) for r in rows], "doc_id long, text string, toxic int, score double")
    found = toxicity.score_toxicity(docs, toxicity.learn(docs)).collect()
    by = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert min(by[0], by[102], by[103]) > 0.5 > max(by[1], by[100], by[101])
    assert toxicity.score_toxicity(docs, toxicity.learn(docs.where("false"))).count() == len(rows)
