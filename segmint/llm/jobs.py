"""Corpus jobs of the form ``(spark, folder) -> DataFrame`` over the documents table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import (
    decontamination, divergence, exact_dedup, jaccard_join, language, line_templates, markov, near_dedup, packing, privacy,
    search, token_counts,
)
from segmint.llm.storage import bound_batches


def documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A document's fold: the checksum of its id, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans to sanitise."""
    found = privacy.sensitive_spans(documents(spark, folder))
    words = F.transform(F.coalesce("words", F.array()), lambda w: F.struct(
        F.lit("word").alias("kind"), w["start"].alias("start"), w["end"].alias("end")))
    counts = [_count(k).alias(f"n_{k}") for k in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
                        _joined(F.concat("spans", words)).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    samples = language.language_samples(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), samples).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the newest document with the same text."""
    return exact_dedup.duplicate_groups(documents(spark, folder), keep="largest")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file(), limit=512)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training windows of 2048 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_file(), with_ids=False)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each that stays."""
    return near_dedup.near_duplicates(documents(spark, folder), words=2)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model trained on nine of ten folds."""
    docs = documents(spark, folder).select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    return markov.score_texts(docs, "held_out")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(documents(spark, folder).select("doc_id", "text"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, copied or reworded."""
    return decontamination.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return jaccard_join.jaccard_components(documents(spark, folder), words=3, percent=90)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each one off."""
    return divergence.source_divergence(documents(spark, folder))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
