"""Ready-to-run corpus jobs: each takes a session and the folder holding the corpus tables as Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (embeddings, exact_dedup, line_dedup, merge_dropout, mixing, outliers, repeats, search, simhash,
                          warc)
from martflow.session import run_dir
from martflow.sources.tables import table_path

# Mean weights of the sources, in turn by name, and the words taken as a share of all words.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
DROPOUT = 0.1


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, in the order in which training reaches them.

    ``position`` is the moment of the run, from 0 to 1, at which the document is first
    read; null for documents that the mix leaves out.
    """
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    curriculum = mixing.cyclic_curriculum(docs.select("source").distinct(), SOURCE_WEIGHTS)
    planned = mixing.plan_mix(docs, curriculum, MIX_SHARE)
    return planned.select("row.doc_id", "row.size", "source_size", "target",
                          (F.col("tokens") * F.size("moments")).alias("taken"),
                          F.array_min("moments").alias("position")).repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines that other documents hold are removed."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document's bytes without the passages that occur earlier in the corpus."""
    return repeats.remove_repeats(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal digits and its group of near-duplicates."""
    found = simhash.near_duplicates(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return outliers.judge(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, and the SHA-256 of the text that they decode to."""
    docs = corpus_table(spark, folder, "documents")
    return merge_dropout.round_trip(docs, piece_model(), DROPOUT).select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near-duplicates and its group; kept marks one vector per group."""
    return embeddings.near_vectors(corpus_table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a web archive written from the pages, each found again by its address."""
    pages, target = corpus_table(spark, folder, "pages"), run_dir(spark, "archive")
    warc.write_archive(pages, target)
    return warc.look_up(spark, target, pages.select("url")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one of equal texts that stays, the last, and the digest of its text in lower case."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.find_copies(docs, keep="last").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.sha2("content", 256).alias("text_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    return search.search(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"), k=20)
