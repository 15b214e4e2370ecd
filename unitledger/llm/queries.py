"""Named queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm import settings
from unitledger.llm.context_mixing import train_mixing_model, with_mixing_score
from unitledger.llm.corpus import in_fold, read_table
from unitledger.llm.decontamination import build_contamination_report
from unitledger.llm.exact_dedup import find_exact_duplicates
from unitledger.llm.html_extraction import extract_main_text
from unitledger.llm.language_id import train_language_model, with_language
from unitledger.llm.mixing import mix_sources
from unitledger.llm.personal_data import (
    BASE_KINDS,
    with_masking_edits,
    with_personal_data,
)
from unitledger.llm.repeated_passages import with_repeated_spans
from unitledger.llm.simhash import find_near_duplicates
from unitledger.llm.source_divergence import compute_source_divergences
from unitledger.llm.token_counts import apply_edits, with_token_trees
from unitledger.llm.url_filter import classify_urls, extract_path
from unitledger.llm.word_model import train_word_model, score_documents
from unitledger.operators.concurrency import run_concurrently


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the email, IP address, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the representative and size of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix: one row per sampled document and epoch, with domain, language, source and tokens."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), settings.RECIPE)
    return mix.rows.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "tokens_taken"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match location."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII masking, its edits and the characters re-encoded."""
    tokenized = with_token_trees(
        with_masking_edits(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return apply_edits(tokenized.withColumnRenamed("n_tokens", "unmasked")).selectExpr(
        "doc_id",
        "unmasked AS n_tokens",
        "n_tokens AS n_tokens_masked",
        "bigint(size(edits)) AS n_edits",
        "encoded_chars",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word unigram and context-mixing models trained on four folds."""
    docs = _with_held_out_flag(
        read_table(spark, data_dir, "documents"), settings.SCORING_FOLD
    )
    train_docs = docs.where("NOT held_out")
    word_model, mixing_model = run_concurrently(
        spark,
        lambda: train_word_model(train_docs),
        lambda: train_mixing_model(train_docs),
    )
    scored = score_documents(
        with_mixing_score(docs, mixing_model),
        word_model,
        ["doc_id", "held_out", "score", "bits_per_byte"],
    )
    return scored.withColumn(
        "train_tokens", F.lit(word_model.tokens).cast("long")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score from a model trained on four folds."""
    docs = _with_held_out_flag(
        read_table(spark, data_dir, "documents"), settings.LANGUAGE_FOLD
    )
    model = train_language_model(docs.where("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to host reputation.

    A page whose path ends in the ID of a labelled document inherits that document's label: it is bad if the
    document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"/([0-9]+)(?:/|\.html)?$", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    labelled_urls = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    rules = spark.createDataFrame(
        settings.URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, labelled_urls, rules)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum ID in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words=settings.SHINGLE_WORDS,
        max_distance=settings.MAX_BIT_DISTANCE,
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total bytes, removed bytes, repeated span count and a digest of the remaining bytes."""
    removed_bytes = (
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return with_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes} AS n_bytes",
        f"{removed_bytes} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its most overrepresented terms, per language."""
    return compute_source_divergences(read_table(spark, data_dir, "documents"))


def _with_held_out_flag(docs: DataFrame, fold: int) -> DataFrame:
    return docs.withColumn("held_out", in_fold("doc_id", fold))
