"""Turn raw documents into a training mix, one filter or deduplication after another.

Each stage takes the documents that the one before it kept and returns those that it keeps; the last
adds how many words the mix takes from each.  Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import decontamination, language, mixing, phrases, simhash
from quoteflow.llm.shared import shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Sequence[str] | None = None) -> DataFrame:
    """Drop documents in no recognisable language: those without any letters.

    `wanted` keeps only documents recognised as one of these languages.  A document without a language
    label gets the recognised one.  A corpus without any labels teaches no languages, so there the
    letters alone decide, and `wanted` can't be used.
    """
    model = language.learn(docs)
    if not model.languages:
        if wanted is not None:
            raise ValueError("no document has a language label to learn from")
        return docs.where(language.has_letters(F.col("text")))
    name = language.recognise(F.col("text"), model)["lang_pred"]
    keep = F.col("_found") != language.UNKNOWN if wanted is None else F.col("_found").isin(list(wanted))
    return docs.withColumn("_found", name).where(keep).withColumn("lang", F.coalesce("lang", "_found")).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row is repeated."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    kept = docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_phrases(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out phrases that an earlier document has; drop documents of which nothing is left.

    A text without such phrases stays as it is, white space included.
    """
    found = phrases.remove_repeated_phrases(docs, width=13, in_place=True).where("n_removed = 0 or n_removed < n_words")
    columns = {c: F.col("text") if c == "text" else F.col("row")[c] for c in docs.columns}
    if "n_chars" in columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, size).otherwise(columns["n_chars"])
    return found.select([column.alias(name) for name, column in columns.items()])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of the benchmark."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_passages(docs, items).where("n_hit > 0 and 20 * n_hit >= n_words")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their `size` in words and `taken`: the words taken of each, repeats counted.

    Columns of these names that documents already have are replaced.
    """
    found = mixing.mix_sources(docs).where("taken > 0").select("doc_id", "size", "taken")
    docs = docs.drop("size", "taken")
    return docs.join(found, "doc_id").select(*docs.columns, "size", "taken")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_phrases),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again.

    Results lie in a new folder below spark.checkpoint.dir, which must be shared by the cluster.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
