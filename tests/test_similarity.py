"""Test the similarity join against a brute-force comparison and check how its candidate count scales."""

from fractions import Fraction
from random import Random
from string import ascii_uppercase, digits

import pytest

from tests.support.tables import bag
from unitledger.operators import similarity


def texts(spark, column_name: str, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def add_random_typo(rng: Random, text: str) -> str:
    position = rng.randrange(len(text) + 1)
    return text[:position] + rng.choice(["", "Q"]) + text[position + rng.randrange(2) :]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7, 1])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = Random(2)
    reference_texts = [
        "".join(rng.choices("AB1é\n", k=rng.choice([2, 3, 4, 5, 7, 12, 55, 70, 150])))
        for _ in range(250)
    ]
    query_texts = [
        add_random_typo(rng, text[: rng.choice([999, 999, 45])])
        for text in reference_texts
    ]
    trigrams = {
        text: {text[n : n + 3] for n in range(len(text) - 2)}
        for text in (*query_texts, *reference_texts)
    }
    overlap_counts = {
        (a, b): (len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a in query_texts
        for b in reference_texts
    }

    matches_df = similarity.find_similar_texts(
        texts(spark, "typed", [*query_texts, None, ""]),
        texts(spark, "known", reference_texts),
        threshold,
    )

    assert matches_df.columns == ["typed", "known", "similarity"]
    assert bag(matches_df) == bag(
        (*pair, intersection / union)
        for pair, (intersection, union) in overlap_counts.items()
        if intersection and Fraction(intersection, union) >= Fraction(str(threshold))
    )


def test_candidate_count_scales_roughly_linearly_with_input_size(spark):
    def count_candidates(row_count: int) -> int:
        rng = Random(row_count)
        alphabet = ascii_uppercase + digits
        reference_texts = [
            rng.choice(["SV10", "RT", "RT"]) + "".join(rng.choices(alphabet, k=8))
            for _ in range(row_count)
        ]
        query_texts = [add_random_typo(rng, text) for text in reference_texts]
        ngram_sets = similarity.build_ngram_sets(
            texts(spark, "typed", query_texts),
            texts(spark, "known", reference_texts),
            3,
        )
        return similarity.find_candidate_pairs(ngram_sets, Fraction(1, 2)).count()

    baseline_count = count_candidates(2_000)
    scaled_count = count_candidates(20_000)

    assert 1_000 < baseline_count < 2_500 and scaled_count < 12 * baseline_count


def test_zero_threshold_raises_value_error(spark):
    with pytest.raises(ValueError, match="threshold"):
        similarity.find_similar_texts(texts(spark, "a", []), texts(spark, "b", []), 0)
