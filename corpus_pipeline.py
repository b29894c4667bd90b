"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before it kept, as a DataFrame, and
is written to shared storage before the next one reads it, so a lost executor
never sets the run back by more than a stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favorank.llm import byte_bpe, decontamination, jobs, language_id, near_duplicates, quality_rules
from favorank.llm.storage import bound_batches, saved, without

#: Documents aren't dropped for benchmark items of fewer words, which occur in any text.
LEAST_LEAKED_WORDS = 5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the base rules or come from a host that mostly does."""
    bound_batches(spark)
    return quality_rules.keep_good_documents(docs)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the documents are labelled with."""
    bound_batches(spark)
    return language_id.keep_known_languages(docs, language_id.train_text_model(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    bound_batches(spark)
    groups = near_duplicates.near_duplicate_groups(docs)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"), "doc_id")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least ``LEAST_LEAKED_WORDS`` words."""
    bound_batches(spark)
    leaks = decontamination.contaminated_documents(docs, jobs.table(spark, tables_dir, "benchmark"))
    return without(docs, leaks.where(F.col("n_words") >= LEAST_LEAKED_WORDS).select("doc_id"), "doc_id")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text decoded from them."""
    bound_batches(spark)
    coded = byte_bpe.round_trip_column(byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken")))
    return docs.select("doc_id", "lang", "source", coded("text").alias("coded")).select(
        "doc_id", "lang", "source", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", "coded.decoded_sha256")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", apply_quality_rules),
    ("language identification", identify_language),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("byte-level encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
