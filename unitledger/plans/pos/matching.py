"""Match distributor-reported item and serial numbers to products. A rule applies only if its match is unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.text import to_wildcard_pattern, to_yn_flag
from unitledger.operators.joins import flag_matches
from unitledger.operators.picks import (
    select_distinct_keys,
    keep_unique_key_rows,
    aggregate_by_key,
)
from unitledger.operators.wildcards import join_patterns
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables


def match_items(t: Tables, texts: DataFrame) -> DataFrame:
    """Add ``item_id`` and ``tier`` to distinct ``item_text`` values.

    The tiers, in priority order, are the EXACT item number, the text as a WILDCARD pattern against the
    item number without dashes, and the item number with a country SUFFIX.
    """
    texts = materialize(
        texts.withColumns(
            {
                "pattern": to_wildcard_pattern("item_text"),
                "upper_text": F.upper("item_text"),
            }
        )
        .join(
            build_product_lookup(t, "item_number", "item_text", "exact"),
            "item_text",
            "left",
        )
        .join(
            build_product_lookup(
                t, "upper(concat(item_number, '-US'))", "upper_text", "suffix"
            ),
            "upper_text",
            "left",
        )
        .drop("upper_text")
    )
    wildcard_matches = keep_unique_key_rows(
        match_product_patterns(t, texts.where("exact IS NULL")),
        ["pattern"],
        ["item_id"],
    )
    candidates = texts.join(
        wildcard_matches.withColumnRenamed("item_id", "wildcard"), "pattern", "left"
    )
    return _coalesce_match_tiers(candidates, "exact", "wildcard", "suffix").drop(
        "pattern"
    )


def match_serials(t: Tables, texts: DataFrame) -> DataFrame:
    """Add ``item_id`` and ``tier`` to distinct ``serial_text`` values.

    The tiers, in priority order, are an EXACT installed serial, the text as a WILDCARD pattern against
    installed serials, and the same pattern against the serials in distributors' OPENING stock.
    """
    texts = _with_exact_serials(t, texts)
    opening_serials = t.stock_moves.where(
        "source_code = 'MA' AND from_serial IS NOT NULL"
    ).selectExpr("trim(from_serial) AS serial", "item_id", "false AS installed")
    wildcard_matches = aggregate_by_key(
        join_patterns(
            texts.where("exact IS NULL"),
            _get_installed_serials(t).union(opening_serials).distinct(),
            "serial",
        ),
        ["pattern"],
        f"IF({_unique_value_sql('serial', 'installed')} IS NULL, NULL, {_unique_value_sql('item_id', 'installed')}) AS wildcard",
        f"{_unique_value_sql('item_id', 'NOT installed')} AS opening",
    )
    candidates = texts.join(wildcard_matches, "pattern", "left")
    return _coalesce_match_tiers(candidates, "exact", "wildcard", "opening").drop(
        "serial", "pattern", "known"
    )


def flag_known_serials(t: Tables, texts: DataFrame) -> DataFrame:
    """Return ``serial_exists`` per distinct ``serial_text``: Y if it equals or wildcard-matches an installed serial."""
    texts = _with_exact_serials(t, texts)
    matches = join_patterns(
        texts.where("known IS NULL"),
        select_distinct_keys(_get_installed_serials(t), "serial"),
        "serial",
    )
    return flag_matches(
        texts, select_distinct_keys(matches, "pattern"), "matched"
    ).select(
        "serial_text",
        to_yn_flag("serial <> '' AND (known OR matched)").alias("serial_exists"),
    )


def build_product_lookup(
    t: Tables, key_expr: str, key_col: str, item_col: str
) -> DataFrame:
    """Build a lookup from SQL ``key_expr`` (as ``key_col``) to item id (as ``item_col``), excluding ambiguous keys."""
    return t.small(
        keep_unique_key_rows(
            t.products.selectExpr(f"{key_expr} AS {key_col}", f"item_id AS {item_col}"),
            [key_col],
            [item_col],
        )
    )


def match_product_patterns(t: Tables, patterns: DataFrame) -> DataFrame:
    """Return (pattern, undashed, item_id) for every product whose item number, without dashes, matches a pattern."""
    return join_patterns(
        patterns,
        t.products.selectExpr("replace(item_number, '-') AS undashed", "item_id"),
        "undashed",
    )


def get_distinct_item_texts(df: DataFrame) -> DataFrame:
    """Return the distinct item numbers of distributor rows as ``item_text``."""
    return select_distinct_keys(df, "item_number AS item_text")


def get_distinct_serial_texts(df: DataFrame) -> DataFrame:
    """Return the distinct serial numbers of distributor rows as ``serial_text``."""
    return select_distinct_keys(df, "serial_number AS serial_text")


def _get_installed_serials(t: Tables) -> DataFrame:
    return t.install_base.where("serial_number IS NOT NULL").selectExpr(
        "serial_number AS serial", "item_id", "true AS installed"
    )


def _with_exact_serials(t: Tables, texts: DataFrame) -> DataFrame:
    """Add ``pattern``, ``known`` (the text equals an installed serial) and ``exact`` (its item id, if unique)."""
    texts = materialize(
        texts.withColumns(
            {
                "serial": F.trim("serial_text"),
                "pattern": to_wildcard_pattern("serial_text"),
            }
        )
    )
    reported_serials = _get_installed_serials(t).join(
        texts.select("serial"), "serial", "left_semi"
    )
    exact_matches = aggregate_by_key(
        reported_serials,
        ["serial"],
        "true AS known",
        f"{_unique_value_sql('item_id', 'true')} AS exact",
    )
    return materialize(texts.join(exact_matches, "serial", "left"))


def _unique_value_sql(value_expr: str, condition: str) -> str:
    """Build a SQL aggregate returning the value in rows that meet ``condition`` if it is unique, otherwise null."""
    min_expr, max_expr = (
        f"{agg_func}({value_expr}) FILTER (WHERE {condition})"
        for agg_func in ("min", "max")
    )
    return f"IF({min_expr} = {max_expr}, {min_expr}, NULL)"


def _coalesce_match_tiers(candidates: DataFrame, *tiers: str) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {tier} IS NOT NULL THEN '{tier.upper()}'" for tier in tiers
    )
    item_id_expr = f"coalesce({', '.join(tiers)})"
    return candidates.selectExpr(
        "*", f"{item_id_expr} AS item_id", f"CASE {when_clauses} END AS tier"
    ).drop(*tiers)
