"""Test spelling variant detection against a brute-force comparison of all word pairs."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, edge_case_texts, prose, with_clashing_columns
from tests.support.tables import bag
from unitledger.llm import spelling_variants as variants
from unitledger.llm.fm_index import LEFT, RIGHT, WordIndex


def is_deletion_or_substitution(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    return len(word) == len(other) + 1 and any(
        word[:n] + word[n + 1 :] == other for n in range(len(word))
    )


def find_variants_brute_force(counts: dict[str, int]) -> Counter:
    neighbors = {
        a: [
            b
            for b in counts
            if is_deletion_or_substitution(a, b) or is_deletion_or_substitution(b, a)
        ]
        for a in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return bag(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def create_word_counts_df(spark, counts):
    return spark.createDataFrame(list(counts), "word string, n long")


@settings(deadline=None)
@given(
    st.lists(
        st.text("abé中\0", min_size=1, max_size=5) | st.text("ab", min_size=1),
        min_size=1,
        unique=True,
    )
)
def test_combined_search_schemes_find_each_pair_exactly_once(words):
    index = WordIndex(words)
    word_ids = np.arange(len(words))
    midpoints = index.lengths // 2
    schemes = [(0 * midpoints, midpoints, LEFT), (midpoints, index.lengths, RIGHT)]

    pairs = [
        (words[a], words[b])
        for scheme in schemes
        for a, b in zip(*index.one_edit_away(word_ids, *scheme))
    ]

    assert sorted(pairs) == sorted(
        (a, b) for a in words for b in words if is_deletion_or_substitution(a, b)
    )


def test_preferred_form_requires_double_count_and_breaks_ties_by_code_point(spark):
    counts = {
        "colour": 3,
        "color": 6,
        "colon": 12,
        "colén": 12,
        "cologn": 6,
        "colors": 4,
        "alone": 9,
    }

    result_df = variants.group_variants(create_word_counts_df(spark, counts.items()))

    assert bag(result_df) == find_variants_brute_force(counts)
    assert ("colour", "color", "colon", 3, 1, 6) in bag(result_df) and (
        "colors",
        None,
        "colors",
        4,
        1,
        None,
    ) in bag(result_df)


def test_skewed_cells_are_split_to_size_limit_without_losing_pairs(spark, monkeypatch):
    rng = Random(1)
    cell_sizes = []
    search = variants._search
    words = [
        "sharedhalf" * (n % 3 == 0) + "".join(rng.choices("abç", k=rng.randint(1, 6)))
        for n in range(1500)
    ]
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 2**40]) for word in words}

    def search_spy(members_df, shard_letters):
        sizes_df = (
            members_df.selectExpr("cell", "length(word) AS letters")
            .groupBy("cell")
            .sum("letters")
        )
        cell_sizes.extend(size for _, size in sizes_df.collect())
        return search(members_df, shard_letters)

    monkeypatch.setattr(variants, "_search", search_spy)

    assert bag(
        variants.group_variants(
            create_word_counts_df(spark, counts.items()), shard_letters=300
        )
    ) == find_variants_brute_force(counts)
    assert max(cell_sizes) <= 300


def test_handles_edge_case_texts_and_clashing_columns(spark):
    long_pair = "ab" * 700 + " " + "ab" * 699 + "a"
    texts = [
        *edge_case_texts()[:-1],
        long_pair,
        "ÀÉÎõü×÷ ÀÉÎõüĀ HeLLo hello",
        prose(2, 300, "de"),
    ] * 3
    lowercased = [
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") for text in texts
    ]
    counts = Counter(
        word for text in lowercased for word in re.findall("[a-zÀ-ÿ]{5,}", text)
    )

    result_df = variants.find_spelling_variants(
        with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    )

    assert bag(result_df) == find_variants_brute_force(counts)


def test_excludes_rare_short_and_null_words(spark):
    assert (
        variants.find_spelling_variants(
            documents(spark, ["seldom seldom tiny tiny tiny"])
        ).collect()
        == []
    )
    assert variants.find_spelling_variants(documents(spark, [])).collect() == []
    rows = [(None, 5), ("", 5), ("none", None), ("zero", 0), ("twice", 1), ("twice", 1)]
    assert bag(
        variants.group_variants(create_word_counts_df(spark, rows))
    ) == find_variants_brute_force({"twice": 2})


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        variants.group_variants(create_word_counts_df(spark, []), ratio=1)
