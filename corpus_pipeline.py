"""Build a training mix from raw documents in five stages, materializing each stage before the next one starts.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The first four preserve
the columns of `docs`, whatever they are, and all five accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.contamination import drop_contaminated
from tallyhouse.llm.language import LanguageModel, drop_unidentified
from tallyhouse.llm.mixing import apply_mix_plan
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import read_corpus, plan_standard_mix
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.storage import save_result, workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no clear best match among the corpus's language labels."""
    return drop_unidentified(docs, LanguageModel.fit(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, and one of repeated rows. Texts without words stay."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings and drop documents that contain nothing else. Null text stays null."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains an item of the `benchmark` table. Texts without words stay."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document up to two rows, numbered by `copy`, as the standard mix says. Texts without words go."""
    return apply_mix_plan(docs, plan_standard_mix(docs))


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as save:
        for name, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir), name)
        return save_result(last_stage(spark, docs, sf_dir), last_name)
