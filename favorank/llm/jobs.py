"""The operators applied to a folder of tables; each job is a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favorank.llm import (
    alignment,
    byte_bpe,
    decontamination,
    fingerprints,
    language_id,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sharding,
    spelling,
    token_records,
    warc,
)
from favorank.llm.neighbours import DescendingOrder
from favorank.llm.storage import bound_batches, saved
from favorank.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates; the one with the smallest id is kept."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and the verdict that includes its host."""
    documents = saved(quality_rules.measured(table(spark, tables_dir, "documents")), "rule-counts")
    return quality_rules.judged(documents, quality_rules.host_verdicts(documents)).drop("host")


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Ends each document in token records.
END_ID = 1


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in one long sequence of all documents, as read back from record files."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-records")
    size = token_records.WordEncoder(definition).tokenizer.get_vocab_size()
    token_records.write_token_records(
        table(spark, tables_dir, "documents"), path, token_records.word_encoder(definition), size, END_ID)
    return token_records.token_positions(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of byte-level tokens, with digests of its ids and of the text decoded from them."""
    coded = byte_bpe.round_trip_column(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return table(spark, tables_dir, "documents").select("doc_id", coded("text").alias("coded")).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids_sha256", "coded.decoded_sha256")


#: Written as the capture time of pages, whose table has none.
CAPTURE_DATE = "1970-01-01T00:00:00Z"


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives written from all pages hold for each page."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path, CAPTURE_DATE)
    return warc.read_archives(spark, path, with_data=False).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", (F.col("chunk_number") + 1).alias("n_chunks"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard that holds each document, as read back from the shards' files."""
    path = scratch_path(spark, "shards")
    documents = table(spark, tables_dir, "documents")
    sharding.write_shards(documents, path)
    return spark.read.schema(documents.schema.add("shard", "string")).parquet(path).select(
        "doc_id", F.octet_length("text").alias("n_bytes"), F.substring("shard", 2, 64).alias("shard"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page; the text model learns from the documents' language labels."""
    languages, model = language_id.train_text_model(table(spark, tables_dir, "documents"))
    evidence = saved(language_id.page_evidence(table(spark, tables_dir, "pages"), model), "page-evidence")
    return language_id.identify_languages(evidence, languages).select(
        "page_id", "language", "probability", "declared", "host")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and its edit distance."""
    return decontamination.contaminated_documents(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


#: Documents with at least this probability of the top grade are selected.
LEAST_TOP_PROBABILITY = 0.5


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected grade: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    documents = table(spark, tables_dir, "documents")
    grade = F.when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2)).otherwise(0)
    rated = documents.select("doc_id", "text").join(
        table(spark, tables_dir, "labels").where("quality IS NOT NULL").select("doc_id", grade.alias("grade")), "doc_id")
    model = quality_classifier.train(rated, n_grades=3)
    graded = quality_classifier.with_grades(documents.select("doc_id", "text"), model)
    top = F.element_at("at_least", -1)
    return graded.select("doc_id", "expected_grade", F.element_at("at_least", 1).alias("p_good"), top.alias("p_top"),
                         (top >= LEAST_TOP_PROBABILITY).alias("selected"))


def edited_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited text, and how alike they are.

    In the edited text the last third of the characters makes way for as many
    from the beginning of the next document, in descending order of ids.
    """
    documents = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = DescendingOrder(documents, "doc_id", "text")
    n_edited = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - n_edited), F.col("next_text").substr(F.lit(1), n_edited))
    rows = (
        order.rows.withColumn("next_text", order.next("text"))
        .withColumn("edited", edited)
        .select("doc_id", "_key", "run", "guest", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                fingerprints.fingerprint("text").alias("own"), fingerprints.fingerprint("edited").alias("edited"))
        .withColumn("next", order.next("own"))
    )
    own, edited, following = F.col("own"), F.col("edited"), F.col("next")
    return order.without_guests(rows).select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(edited).alias("edited_fingerprint"), fingerprints.likeness(own, edited).alias("near_edited"),
        fingerprints.likeness(own, following).alias("near_next"))


#: About one in so many words gets a typing error, to see that it is grouped with its word.
TYPO_RATE = 199


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, some with made-up typing errors, and the spelling that each is a variant of."""
    return spelling.spelling_groups(spelling.word_counts(table(spark, tables_dir, "documents"), typo_rate=TYPO_RATE))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's byte-level tokens line up with its word pieces, and how usual these links are."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return alignment.aligned_documents(table(spark, tables_dir, "documents"), byte_level, file.read())
