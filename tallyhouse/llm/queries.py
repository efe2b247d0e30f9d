"""Predefined queries on the `documents` table of a data directory. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tallyhouse.llm.backoff import compute_backoff_scores
from tallyhouse.llm.contamination import find_contamination
from tallyhouse.llm.language import LanguageModel, identify_languages
from tallyhouse.llm.licence_texts import NAMES, NOTICES
from tallyhouse.llm.licences import LicenceIndex, distinct_labels, scan_licences
from tallyhouse.llm.mixing import assign_cyclic_weights, document_sizes, plan_mix
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.repeats import covered_bytes, remove_spans, with_repeats
from tallyhouse.sources.tables import table_path

# Standard mix: round-robin source weights, budget as a multiple of the total word count, and max copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    sizes = document_sizes(docs)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination by pairing each document with the items of the `benchmark` table that it contains."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model built from all other documents (leave-one-out)."""
    return compute_backoff_scores(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_standard_mix(read_corpus(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The base columns describe only matches on licence names, not notices."""
    docs = read_corpus(spark, data_dir)
    name_matches = F.filter("matches", lambda match: match["template"] < len(NAMES))
    return scan_licences(docs, LicenceIndex.build(docs, NAMES + NOTICES)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).cast("long").alias("first_word"),
        array_max(name_matches["start"]).cast("long").alias("last_word"),
        array_join(distinct_labels(name_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts and a digest of the text left after removing repeated 200-byte substrings."""
    return with_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        covered_bytes("repeats").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(remove_spans("text", "repeats"), 256).alias("kept_sha256"),
    )
