from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.support import edge_case_texts, with_clashing_columns
from tests.support.tables import bag
from unitledger.llm import queries, settings
from unitledger.llm.corpus import read_table
from unitledger.llm.mixing import MixConfig, mix_sources

DOC_SCHEMA = "doc_id long, text string, lang string, source string"


def test_shortfall_is_redistributed_to_siblings_before_other_branches(spark):
    capacity = {
        ("en", "a"): 50,
        ("en", "b"): 900,
        ("de", "a"): 900,
        ("en", "c"): 100,
        ("en", "d"): 900,
        ("en", "e"): 900,
    }
    docs = spark.createDataFrame(
        [(n, "w " * words, *leaf) for n, (leaf, words) in enumerate(capacity.items())],
        DOC_SCHEMA,
    )
    config = MixConfig(
        domains={"a": "web", "b": "web", "c": "books"},
        domain_weights={"web": 2},
        language_weights={"en": 2},
        source_weights={"e": 0},
        total_tokens=1000,
    )

    # Books is 150 tokens short of its 250 budget; web absorbs two thirds. Within web, only b covers a's shortfall.
    assert {
        (row.lang, row.source): row.budget
        for row in mix_sources(docs, config).budgets.collect()
    } == {
        ("en", "a"): 50,
        ("en", "b"): 350,
        ("de", "a"): 200,
        ("en", "c"): 100,
        ("en", "d"): 300,
        ("en", "e"): 0,
    }


def test_budget_allocation_scales_to_many_sources(spark):
    num_sources = 50_000
    docs = spark.range(num_sources).selectExpr(
        "id AS doc_id", "'' AS text", "'en' AS lang", "id AS source"
    )
    docs = docs.withColumn("tokens", F.expr("IF(doc_id % 2 = 0, 2, 100)"))
    budgets = mix_sources(
        docs, MixConfig(total_tokens=10 * num_sources), tokens_col="tokens"
    ).budgets

    assert bag(budgets.groupBy("tokens", "budget").count()) == bag(
        [(2, 2, num_sources // 2), (100, 18, num_sources // 2)]
    )


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    config = settings.RECIPE
    mix = mix_sources(docs.repartition(3), config)
    budgets = {(row.lang, row.source): row.budget for row in mix.budgets.collect()}
    sort_key_cols = [
        F.expr(
            f"shiftrightunsigned(xxhash64({config.seed}L, {n}L, xxhash64(doc_id, text)), 1)"
        )
        for n in (0, 1)
    ]
    streams = defaultdict(list)
    for doc_id, text, lang, source, *sort_keys in docs.select(
        "doc_id", "text", "lang", "source", *sort_key_cols
    ).collect():
        streams[lang, source] += [
            (epoch, sort_key, doc_id, len(text.split()))
            for epoch, sort_key in enumerate(sort_keys)
        ]

    expected = []
    for leaf, stream in streams.items():
        remaining_budget = budgets[leaf]
        for epoch, _, doc_id, tokens in sorted(stream):
            if tokens_taken := min(tokens, remaining_budget):
                expected.append((doc_id, epoch, tokens, tokens_taken))
                remaining_budget -= tokens_taken
    rows = mix.rows.select(
        "doc_id", "epoch", "n_tokens", "tokens_taken", "domain"
    ).collect()
    assert bag(row[:4] for row in rows) == bag(expected)

    total = sum(entry[3] for stream in streams.values() for entry in stream) / 2
    tokens_by_domain = Counter()
    for row in rows:
        tokens_by_domain[row.domain] += row.tokens_taken
    assert tokens_by_domain.total() == total
    assert tokens_by_domain == pytest.approx(
        {"web": 0.5 * total, "news": 0.3 * total, "books": 0.2 * total}, abs=1
    )


def compute_reference_budgets(
    capacity: dict[tuple, int], budget: float, weights: tuple, depth: int = 0
) -> dict[tuple, float]:
    """Allocate ``budget`` by weighted water-filling: cap each child at its capacity and redistribute the excess."""
    if depth == len(weights):
        return dict.fromkeys(capacity, budget)
    subtrees = defaultdict(Counter)
    for leaf, tokens in capacity.items():
        subtrees[leaf[depth]][leaf] = tokens
    active_weights, allocations = {
        name: weights[depth].get(name, 1) for name in subtrees
    }, {}
    while active_weights:
        rate = (budget - sum(allocations.values())) / sum(active_weights.values())
        capped = {
            name: subtrees[name].total()
            for name in active_weights
            if subtrees[name].total() < rate * active_weights[name]
        }
        allocations |= capped or {
            name: rate * weight for name, weight in active_weights.items()
        }
        active_weights = {
            name: weight
            for name, weight in active_weights.items()
            if name not in allocations
        }
    subtree_budgets = (
        compute_reference_budgets(subtrees[name], share, weights, depth + 1)
        for name, share in allocations.items()
    )
    return {
        leaf: tokens for budgets in subtree_budgets for leaf, tokens in budgets.items()
    }


def test_query_tokens_per_leaf_match_reference_budgets(spark, sample_dir):
    config = settings.RECIPE
    capacity = Counter()
    tokens_taken = Counter()
    for text, lang, source in (
        read_table(spark, sample_dir, "documents")
        .select("text", "lang", "source")
        .collect()
    ):
        capacity[
            config.domains.get(source, config.other_domain), lang, source
        ] += config.max_epochs * len(text.split())
    for row in queries.source_mix(spark, sample_dir).collect():
        tokens_taken[row.domain, row.lang, row.source] += row.tokens_taken

    # Allow a tolerance of 3 because each of the three levels rounds to whole tokens.
    expected = compute_reference_budgets(
        capacity, capacity.total() / config.max_epochs, config.weights()
    )
    assert tokens_taken == pytest.approx(expected, abs=3)


def test_handles_edge_cases_and_respects_max_epochs(spark):
    rows = [(n, text, None, None) for n, text in enumerate(edge_case_texts())] + [
        (None, "a b", "en", "s")
    ] * 2
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    mixed_docs = mix_sources(docs, MixConfig(corpus_share=9, max_epochs=2)).rows

    assert bag(mixed_docs.select("doc_id", "epoch", "leaf")) == bag(
        (doc_id, epoch, "theirs")
        for doc_id in (3, 4, 5, 6, 7, None, None)
        for epoch in (0, 1)
    )


def test_duplicate_rows_split_remaining_budget(spark):
    docs = spark.createDataFrame(
        [(1, "a", "en", "s", 10)] * 2 + [(2, "b", "en", "s", None)],
        f"{DOC_SCHEMA}, size long",
    )
    mixed_docs = mix_sources(docs, MixConfig(total_tokens=6), tokens_col="size").rows

    assert bag(mixed_docs.select("doc_id", "n_tokens", "tokens_taken")) == {
        (1, 10, 3): 2
    }


def test_empty_input_produces_empty_mix(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], DOC_SCHEMA), settings.RECIPE
        ).rows.collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        replace(settings.RECIPE, source_weights={"src0": -1})
