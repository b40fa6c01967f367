"""The text operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination,
    embeddings,
    language,
    merkle,
    mixing,
    phrases,
    sharding,
    simhash,
    suffixes,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from .shared import checkpointed, shared_folder

#: Which sites are taken and which are not; the longest rule that fits a URL decides.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A fixed random part of the documents: 0 to parts-1."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a 5:2:1 mix of the sources takes from every document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(_fold(4) != 2))
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.98 and its group."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.98)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and whether it is beyond a context of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), path, budget=2048)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"), "fitting_chars")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and whether that is a twentieth or more."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word phrases that an earlier one has, as counts and a digest."""
    found = phrases.remove_repeated_phrases(_table(spark, folder, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once, as counts and a digest."""
    found = suffixes.remove_repeated_strings(_table(spark, folder, "documents"), width=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(_fold(5) != 0)
    model = toxicity.learn(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "quoted")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof in the manifest, and whether it still verifies.

    A third of the documents stand for damaged ones: their texts are taken in lower case.
    """
    docs = _table(spark, folder, "documents")
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", decontamination.UPPER, decontamination.LOWER)
    damaged = F.when(_fold(3) == 0, merkle.row_digest(*known, lower))
    found = merkle.build_manifest(docs, "doc_id", "lang", merkle.row_digest(*known, F.col("text")), damaged).rows
    beside = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    version = F.when(F.size("copied") > 0, F.element_at("copied", -1)).otherwise(F.col("altered"))
    folded = F.when(F.col("altered").isNull(), merkle.fold(F.col("digest"), F.col("left"), F.col("right"))).otherwise(version)
    return found.select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                        F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first eight whitened components, with copies counted in the fit."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24, equal in bytes, and its row there; the slot map is stored beside checkpoints."""
    measured = checkpointed(sharding.measure(_table(spark, folder, "documents")))
    maps = f"{shared_folder(spark)}/slot-maps-{uuid.uuid4().hex}"
    sharding.save_map(sharding.plan_map(measured, shards=24), maps, version=1)
    return sharding.number_in_shards(measured, sharding.read_map(spark, maps)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("row").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
