"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the corpus tables.
All stages except the last only filter rows. Nulls, empty texts, duplicate rows and extra columns are handled as
documented by each stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.llm import settings
from unitledger.llm.corpus import in_fold, read_table
from unitledger.llm.decontamination import drop_contaminated
from unitledger.llm.exact_dedup import drop_exact_duplicates
from unitledger.llm.language_id import filter_by_language_score, train_language_model
from unitledger.llm.mixing import mix_sources
from unitledger.llm.simhash import drop_near_duplicates
from unitledger.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or a low language score. The model is trained on ``docs``."""
    model = train_language_model(docs.where(~in_fold("doc_id", settings.LANGUAGE_FOLD)))
    return filter_by_language_score(docs, model, settings.MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Null text is treated as empty."""
    return drop_near_duplicates(
        docs,
        shingle_words=settings.SHINGLE_WORDS,
        max_distance=settings.MAX_BIT_DISTANCE,
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch, with its domain and token counts. Skips texts with no words."""
    return mix_sources(docs, settings.RECIPE).rows


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
