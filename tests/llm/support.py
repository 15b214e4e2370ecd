"""Helpers that build small corpora for the operator tests. All texts are synthetic."""

from __future__ import annotations

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["th", "ing", "er", "on", "wh", "ed", "ou", "ly"],
    "de": ["sch", "ung", "ei", "ü", "keit", "ß", "tz", "ge"],
    "ru": ["ост", "ни", "ка", "про", "ть", "ый", "же", "ло"],
}

# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    "row",
    "doc_id_",
    "keep_id",
    "kept",
    "count",
    "score",
    "lang_pred",
    "best",
    "spans",
    "fingerprint",
    "bucket",
    "leaf",
    "epoch",
    "n_tokens",
    "identity",
    "host",
    "shard",
    "item_id",
    "turn",
    "word",
    "edited",
    "a.b",
    "with blank",
)


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def edge_case_texts() -> list[str | None]:
    """Return edge cases: null, empty, blank, non-alphabetic, multi-byte, whitespace-free and very long texts."""
    return [
        None,
        "",
        " \t\n",
        "12 + 34 !?",
        "x",
        "İstanbul ß 中文 😀\u00a0\x00\x1c end",
        "ab" * 20_000,
        prose(1, 60_000),
    ]


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("theirs").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ],
    )


def create_duckdb_connection(data_dir: str, *tables: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in tables:
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return conn
