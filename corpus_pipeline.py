"""From raw documents to token ids: judge, remove repeated lines and near-duplicates, mix sources, encode.

Every stage takes all documents that the one before kept, and its result is
stored before the next begins, so a failed run can go on from the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import jobs, line_dedup, merge_dropout, mixing, outliers, simhash
from martflow.llm.common import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the quality rules reject."""
    return outliers.keep_good(docs)


def line_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id holds; n_chars follows the text."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order; those of heavy sources come up to twice, light ones may drop out."""
    sized = docs.withColumn("_words", mixing.word_count(F.col("text")))
    curriculum = mixing.cyclic_curriculum(docs.select("source").distinct(), jobs.SOURCE_WEIGHTS)
    return mixing.mix(sized, curriculum, share=jobs.MIX_SHARE, size_column="_words").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document in the mix."""
    # Small batches, as the stages before leave less memory for this one.
    return merge_dropout.encode_documents(docs, jobs.piece_model(), jobs.DROPOUT, batch_characters=1 << 21)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("near-duplicates", near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each result stored before the next stage."""
    docs = jobs.corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
