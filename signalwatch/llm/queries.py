"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.llm.bpe import encode_documents
from signalwatch.llm.decontamination import mark_contamination
from signalwatch.llm.jaccard import Similarity, similarity_classes
from signalwatch.llm.pii import replace_personal_data
from signalwatch.llm.quality import extract_document_features, fit_quality_model
from signalwatch.llm.settings import (
    COUNTING_RANKS,
    SHARDS,
    WORD_TOKENIZER,
    is_held_out,
    surrogate_secret,
    training_labels,
)
from signalwatch.llm.sharding import assign_shards, shard_for_key
from signalwatch.llm.substrings import remove_repeats
from signalwatch.llm.token_counts import count_tokens, split_prose_sections
from signalwatch.llm.vocabulary import tokenizer_path
from signalwatch.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over 4-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return similarity_classes(docs, Similarity(shingle_words=4, percent=85))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, and report the count and types replaced."""
    docs = read_table(spark, sf_dir, "documents")
    return replace_personal_data(docs, surrogate_secret(spark)).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("pii_kinds")), ",").alias("kinds"),
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a digest of the rest."""
    deduplicated_df = remove_repeats(
        read_table(spark, sf_dir, "documents"), min_words=50
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.withColumn("kept_sha256", F.sha2(normalized_text, 256)).drop(
        "text"
    )


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's lead sentence, body and closing line."""
    docs = read_table(spark, sf_dir, "documents")
    counts = count_tokens(
        docs, split_prose_sections("text"), tokenizer_path(COUNTING_RANKS)
    )
    return counts.withColumn("n_tokens", F.col("n_tokens").cast("long"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path(WORD_TOKENIZER),
        splits_at_spaces=True,
        packed=True,
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the 25% holdout set's labels."""
    features_df = extract_document_features(read_table(spark, sf_dir, "documents"))
    model = fit_quality_model(features_df, training_labels(spark, sf_dir))
    scored_df = model.score(features_df, F.col("features"))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after one is added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(docs, SHARDS).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and the items it matches."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
