import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage, phrase = text(40), text(60)
    rows = {i: text(120) for i in range(30)}
    rows |= {50: rows[3], 51: rows[3].upper(), 52: None, 53: "", 54: "12 34 !", 55: text(100) + " " + passage + " " + text(30),
             56: phrase + " " + text(200), 57: text(200) + " " + phrase, 58: "short text"}
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows.items()], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(30)) | {56, 57, 58}
    assert all(found[i].text == rows[i] and found[i].taken > 0 for i in (*range(30), 56, 58))
    assert found[57].text == " ".join(rows[57].split()[:200]) and found[57].n_chars == len(found[57].text)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_without_language_labels_are_kept(spark, tmp_path):
    texts = {1: "the first short text", 2: "ein anderer kurzer text", 3: "12 34 !", 4: None}
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts.items()], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2}


def test_repeated_rows_count_once(spark, tmp_path):
    rows = [(1, "a text that came three times", "en", "s", 28)] * 3 + [(2, "another one came once", "en", "s", 21)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 2]


def test_short_texts_wanted_languages_and_clashing_columns(spark, tmp_path):
    rows = [(1, "a", "en"), (2, "好", "de"), (3, "the dog and the cat", "en"), (4, "der hund und die katze", "de"), (5, "die katze", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, size int, taken string, _part int"
    docs = spark.createDataFrame([(*r, "s", len(r[1]), 7, "x", 1) for r in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 2, 3, 4, 5} and found[3]["size"] == 5 and found[3].taken >= 5 and found[5].lang == "de"
    german = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path), wanted=["de"])
    assert {4, 5} <= {r.doc_id for r in german.collect()} <= {2, 4, 5} and german.columns == docs.columns
