"""Suggest candidate products for item texts that no rule matches.

Four kinds of evidence each assign a product a match probability between 0 and 1:

* SPELLING: the text equals, or is within a small edit distance of, a known spelling of the product. Known
  spellings are its item number, its aliases and every text that the rules have matched to it.
* LIKENESS: the text has no SPELLING match, and its similarity to the item number is at least ``MIN_SIMILARITY``.
* SERIAL: rows with this text have serial numbers that belong to the product.
* PATTERN: the text, used as a wildcard pattern, matches this product among others.

The probabilities are combined as independent events (noisy-OR). All else equal, often-reported products rank higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.functions.text import to_wildcard_pattern
from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.operators.similarity import find_similar_texts
from unitledger.plans import masters
from unitledger.plans.pos import matching
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables

# Maximum probability for each kind of evidence. A serial match is weaker than a spelling match,
# because a bundle's serial number belongs to the device inside it.
SPELLING_CHANCE = 0.95
SERIAL_CHANCE = 0.8
LIKENESS_CHANCE = 0.7
PATTERN_CHANCE = 0.4

MIN_SIMILARITY = 0.4

# Multiplier applied to the spelling probability for each Levenshtein edit.
EDIT_PENALTY = 0.9

# Maximum fraction of a score that depends on how often the product is reported.
POPULARITY_WEIGHT = 0.2

_NORMALIZED_TEXT_EXPR = "regexp_replace(upper(item_text), '[^A-Z0-9]', '')"


def find_similar_items(t: Tables, texts: DataFrame, threshold: float) -> DataFrame:
    """Return (item_text, item_id, similarity) for each of the distinct ``texts`` and every product meeting ``threshold``.

    Texts and item numbers are normalized to uppercase ASCII letters and digits. Similarity is the fraction of
    character trigrams that they have in common.
    """
    normalize_sql = "upper(regexp_replace({}, '[^A-Za-z0-9]', ''))".format
    normalized_texts = texts.selectExpr(
        "item_text", f"{normalize_sql('item_text')} AS typed"
    )
    normalized_products = t.products.selectExpr(
        "item_id", f"{normalize_sql('item_number')} AS known"
    )
    similar_pairs = find_similar_texts(
        normalized_texts.select("typed"), normalized_products.select("known"), threshold
    )
    return (
        similar_pairs.join(normalized_texts, "typed")
        .join(normalized_products, "known")
        .select("item_text", "item_id", "similarity")
    )


def rank_similar_items(t: Tables, texts: DataFrame, threshold: float) -> DataFrame:
    """Add a per-text ``match_rank`` to ``find_similar_items``. Unmatched texts keep one row with null match columns."""
    rank_expr = "row_number() OVER (PARTITION BY item_text ORDER BY similarity DESC, item_id) AS match_rank"
    return texts.select("item_text").join(
        find_similar_items(t, texts, threshold).selectExpr("*", rank_expr),
        "item_text",
        "left",
    )


def suggest_items(t: Tables, unit_rows: DataFrame) -> DataFrame:
    """Return every product with any ``evidence`` for each unmatched item text in ``unit_rows``, ranked by ``score``.

    Tied scores share a rank, and results are not truncated; filter on the rank for the top N. A text with
    no evidence gets one row with a null product.
    """
    reported_items = unit_rows.where("item_number IS NOT NULL").selectExpr(
        "item_number AS item_text", "serial_number AS serial_text"
    )
    reported_items = materialize(
        aggregate_by_key(
            reported_items, reported_items.columns, "count(*) AS row_count"
        )
    )
    texts = materialize(
        matching.match_items(
            t,
            aggregate_by_key(
                reported_items, ["item_text"], "sum(row_count) AS row_count"
            ),
        )
    )
    matched = texts.where("item_id IS NOT NULL")
    unmatched = texts.where("item_id IS NULL").select("item_text", "row_count")

    spelling_matches = materialize(_match_by_edit_distance(t, unmatched, matched))
    evidence = (
        spelling_matches.unionByName(
            _match_by_similarity(
                t, unmatched.join(spelling_matches, "item_text", "left_anti")
            )
        )
        .unionByName(
            _match_by_serial(
                t, reported_items.join(unmatched, "item_text", "left_semi")
            )
        )
        .unionByName(_match_by_pattern(t, unmatched))
    )
    candidates = aggregate_by_key(
        evidence,
        ["item_text", "item_id"],
        "1 - exp(sum(log1p(-chance))) AS chance",
        "array_join(sort_array(collect_set(kind)), '+') AS evidence",
    )
    popularity = t.small(
        aggregate_by_key(
            matched, ["item_id"], "sum(row_count) / (sum(row_count) + 5) AS popularity"
        )
    )
    score_expr = (
        f"round(chance * (1 - {POPULARITY_WEIGHT} * (1 - coalesce(popularity, 0))), 4)"
    )
    ranked = (
        candidates.join(popularity, "item_id", "left")
        .join(masters.products(t, "item_id", "item_number"), "item_id")
        .selectExpr("*", f"{score_expr} AS score")
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY item_text ORDER BY score DESC) AS suggestion_rank",
        )
    )
    return unmatched.join(ranked, "item_text", "left").select(
        "item_text",
        "row_count",
        "suggestion_rank",
        "item_id",
        "item_number",
        "score",
        "evidence",
    )


def _match_by_edit_distance(
    t: Tables, unmatched: DataFrame, matched: DataFrame
) -> DataFrame:
    """Match texts to known spellings that are equal after deleting at most one character from each (symmetric delete)."""
    item_numbers = t.products.select("item_number", "item_id")
    aliases = item_numbers.join(
        masters.select_lookup(t, "ITEM_ALIAS", "attribute2", "meaning AS item_number"),
        "item_number",
    )
    known_spellings = (
        matched.select("item_text", "item_id")
        .union(item_numbers)
        .union(aliases.select("attribute2", "item_id"))
        .selectExpr(f"{_NORMALIZED_TEXT_EXPR} AS known", "item_id")
        .distinct()
    )
    normalized_texts = unmatched.selectExpr(
        "item_text", f"{_NORMALIZED_TEXT_EXPR} AS typed"
    ).where("typed <> ''")
    pairs = _with_deletion_variants(normalized_texts, "typed").join(
        _with_deletion_variants(known_spellings, "known"), "variant"
    )
    probability_expr = f"max({SPELLING_CHANCE} * pow({EDIT_PENALTY}, levenshtein(typed, known))) AS chance"
    return aggregate_by_key(
        pairs, ["item_text", "item_id"], probability_expr, "'SPELLING' AS kind"
    )


def _with_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    variants_expr = f"transform(sequence(1, length({text_col}) + 1), at -> xxhash64(overlay({text_col}, '', at, 1)))"
    return df.selectExpr("*", f"explode(array_distinct({variants_expr})) AS variant")


def _match_by_similarity(t: Tables, texts: DataFrame) -> DataFrame:
    return find_similar_items(t, texts, MIN_SIMILARITY).selectExpr(
        "item_text",
        "item_id",
        f"{LIKENESS_CHANCE} * similarity AS chance",
        "'LIKENESS' AS kind",
    )


def _match_by_serial(t: Tables, reported_items: DataFrame) -> DataFrame:
    serial_matches = matching.match_serials(
        t, select_distinct_keys(reported_items, "serial_text")
    ).where("item_id IS NOT NULL")
    votes = aggregate_by_key(
        join_skewed(reported_items, serial_matches, ["serial_text"], "inner"),
        ["item_text", "item_id"],
        "count(*) AS votes",
    )
    vote_share_expr = "votes / (sum(votes) OVER (PARTITION BY item_text) + 0.5D)"
    return votes.selectExpr(
        "item_text",
        "item_id",
        f"{SERIAL_CHANCE} * {vote_share_expr} AS chance",
        "'SERIAL' AS kind",
    )


def _match_by_pattern(t: Tables, unmatched: DataFrame) -> DataFrame:
    """Match texts as wildcard patterns, scoring by the fraction of the item number covered by literal characters."""
    patterns = unmatched.withColumn("pattern", to_wildcard_pattern("item_text")).where(
        "pattern RLIKE '[^%_]'"
    )
    literal_ratio_expr = "length(translate(pattern, '%_', '')) / length(undashed)"
    return (
        matching.match_product_patterns(t, patterns)
        .join(patterns, "pattern")
        .selectExpr(
            "item_text",
            "item_id",
            f"{PATTERN_CHANCE}D * {literal_ratio_expr} AS chance",
            "'PATTERN' AS kind",
        )
    )
