"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import line_dedup, mixing, near_duplicates, packing, personal_data, pseudo_likelihood, quality_model, quality_rules, secrets, similarity_search, toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(read(spark, data_dir, "documents"), ranks).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, whether it fails the base test, and whether the learned rules keep it."""
    docs = read(spark, data_dir, "documents")
    rules = quality_rules.fit_rules(docs, read(spark, data_dir, "labels"))
    return quality_rules.judge(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document so that the sources meet their target shares."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies", "extra")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of email addresses, IP addresses, card and phone numbers in every document."""
    base = ["email", "ip", "card", "phone"]
    found = personal_data.find(read(spark, data_dir, "documents"))
    own = F.filter("spans", lambda s: s["kind"].isin(base))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *[count(k) for k in base], F.sha2(personal_data.listed(own), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of credentials in every document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return secrets.find(read(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labelled documents."""
    docs = read(spark, data_dir, "documents")
    return quality_model.score(docs, quality_model.fit(docs, read(spark, data_dir, "labels")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from labelled documents."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether the document stands for its group."""
    return near_duplicates.group(read(spark, data_dir, "documents"))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, among all vectors."""
    vectors = similarity_search.quantised(read(spark, data_dir, "embeddings"))
    return similarity_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable the words of each document are from their neighbours, by a network trained on all documents."""
    docs = read(spark, data_dir, "documents")
    number, model = pseudo_likelihood.fit(docs)
    return pseudo_likelihood.score(docs, number, model)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many it loses because other documents hold them too, and a hash of what is left."""
    return line_dedup.drop_shared_lines(read(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
