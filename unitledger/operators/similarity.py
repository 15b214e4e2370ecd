"""Exact similarity join: find all pairs of texts whose n-gram sets meet a Jaccard similarity threshold.

The join uses prefix filtering, with each text's n-grams sorted in one global order, rarest first. A text shares at
least ``threshold * size`` of its n-grams with any match, so the first two shared n-grams fall within a short prefix of
both sets. Texts are joined on pairs of n-grams from these prefixes. Single n-grams would also be correct, but their
cardinality is so low that their posting lists would grow with the input. They are used as signatures only for sets
that are too small to share a pair or that would generate too many pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.sources.scratch import materialize

# Sets with up to this many n-grams use n-gram pairs as signatures. This does not affect the results.
PAIRED_GRAMS = 48


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float, ngram_length: int = 3
) -> DataFrame:
    """Return the distinct pairs from two single-column DataFrames that meet ``threshold``, with their ``similarity``.

    A text's n-grams are its distinct substrings of ``ngram_length`` characters. Nulls and shorter texts have none and
    never match. The threshold is interpreted as its printed decimal value and compared using integer arithmetic.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    exact_threshold = Fraction(str(threshold)).limit_denominator(10**9)
    ngram_sets = build_ngram_sets(left, right, ngram_length)
    sides = [
        ngram_sets.where(f"side = '{side}'").selectExpr(
            f"text AS {side}", f"grams AS {side}_grams"
        )
        for side in "ab"
    ]
    return (
        find_candidate_pairs(ngram_sets, exact_threshold)
        .join(sides[0], "a")
        .join(sides[1], "b")
        .selectExpr("*", "bigint(size(array_intersect(a_grams, b_grams))) AS shared")
        .selectExpr("*", "size(a_grams) + size(b_grams) - shared AS either")
        .where(
            f"shared * {exact_threshold.denominator} >= either * {exact_threshold.numerator}"
        )
        .selectExpr("a", "b", "shared / either")
        .toDF(*left.columns, *right.columns, "similarity")
    )


def build_ngram_sets(left: DataFrame, right: DataFrame, ngram_length: int) -> DataFrame:
    """Return (side, text, grams) for the distinct texts of sides ``a`` and ``b``, with n-grams sorted rarest first."""
    left_texts, right_texts = (
        select_distinct_keys(df.toDF("text"), "text") for df in (left, right)
    )
    texts = left_texts.selectExpr("'a' AS side", "text").union(
        right_texts.selectExpr("'b'", "text")
    )
    ngrams_expr = f"regexp_extract_all(text, '(?s)(?=(.{{{ngram_length}}}))')"
    ngrams = texts.selectExpr("*", f"explode(array_distinct({ngrams_expr})) AS gram")
    with_counts = join_skewed(
        ngrams,
        aggregate_by_key(ngrams, ["gram"], "count(*) AS uses"),
        ["gram"],
        "inner",
    )
    sorted_ngrams_expr = "sort_array(collect_list(struct(uses, gram))).gram AS grams"
    return materialize(
        aggregate_by_key(with_counts, ["side", "text"], sorted_ngrams_expr)
    )


def find_candidate_pairs(ngram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (a, b) from ``build_ngram_sets`` that share a signature and pass the positional filter.

    Enough n-grams must follow the signature to reach ``threshold``. This also excludes pairs whose sizes differ too much.
    """
    left, right = (
        _build_signatures(ngram_sets.where(f"side = '{side}'"), threshold).toDF(
            "signature", side, f"{side}_size", f"{side}_most"
        )
        for side in "ab"
    )
    positional_filter = f"least(a_most, b_most) * {threshold.numerator + threshold.denominator} >= (a_size + b_size) * {threshold.numerator}"
    return (
        left.hint("merge")
        .join(right, "signature")
        .where(positional_filter)
        .select("a", "b")
        .distinct()
    )


def _build_signatures(ngram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (signature, text, size, maximum overlap), assuming the signature holds the first shared n-grams."""
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    with_sizes = ngram_sets.selectExpr("*", "bigint(size(grams)) AS size").selectExpr(
        "*", f"{min_overlap} AS needed"
    )
    single_signatures = (
        with_sizes.where(
            f"needed = 1 OR size * {threshold.denominator} > {PAIRED_GRAMS * threshold.numerator}"
        )
        .selectExpr(
            "*", "posexplode(slice(grams, 1, int(size - needed + 1))) AS (at, gram)"
        )
        .selectExpr("gram", "text", "size", "size - at")
    )
    pair_signatures = (
        with_sizes.where(f"size <= {PAIRED_GRAMS}")
        .selectExpr(
            "*", "posexplode(slice(grams, 1, int(size - needed + 2))) AS (at, gram)"
        )
        .selectExpr("*", "explode(slice(grams, 1, at)) AS earlier")
        .selectExpr("concat(earlier, gram)", "text", "size", "size - at + 1")
    )
    return single_signatures.union(pair_signatures)
