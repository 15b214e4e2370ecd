"""Test source divergence against integer-arithmetic and SQL reference implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_duckdb_connection,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support.tables import bag
from unitledger.llm import queries, source_divergence, statements
from unitledger.llm.source_divergence import compute_source_divergences


def compute_reference_divergence(docs: list[tuple], top_terms: int = 200) -> Counter:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    rows = []
    for text, lang, source in docs:
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= 3]

        def compute_shares(term_counts: Counter) -> dict[str, int]:
            total = sum(term_counts[term] for term in vocab) + len(vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab
            }

        overall, by_source = compute_shares(sum(sources.values(), Counter())), {
            name: compute_shares(term_counts) for name, term_counts in sources.items()
        }
        for source, p in by_source.items():
            pairs = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for name, q in by_source.items()
                if name != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in overall.items()
                if sources[source][t] and p[t] > q
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                rows += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return bag(rows)


def create_corpus_df(spark, docs: list[tuple]):
    return spark.createDataFrame(docs, "text string, lang string, source string")


def make_mixed_documents() -> list[tuple]:
    rng = Random(1)
    return [
        (
            prose(n, rng.randrange(40), rng.choice([lang, lang, "de"])),
            lang,
            rng.choice(["hot", "hot", *"abé中"]),
        )
        for n, lang in enumerate(rng.choices(["en", "de", "ru"], k=300))
    ]


@pytest.mark.parametrize(
    "tuning", [{}, {"spill_counts": 100, "block_counts": 200}], ids=str
)
def test_divergences_match_reference_regardless_of_spill_frequency(
    spark, settings, tuning
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs = make_mixed_documents()

    assert bag(
        compute_source_divergences(
            create_corpus_df(spark, docs), top_terms=10, **tuning
        )
    ) == compute_reference_divergence(docs, 10)


def test_combiner_emits_each_term_once_unless_it_spills():
    batches = [
        pa.record_batch(
            {"text": [f"the {'x' * n} The"], "lang": ["en"], "source": ["s"]}
        )
        for n in range(1, 41)
    ]

    (combined_batch,) = source_divergence._combine_document_stripes(1000, iter(batches))
    spills = list(source_divergence._combine_document_stripes(20, iter(batches)))

    assert combined_batch.to_pylist()[0] == {
        "lang": "en",
        "term": "the",
        "documents": 40,
        "counts": [("s", 80)],
    }
    assert len(spills) > 1 and max(map(len, spills)) <= 20


def test_handles_edge_case_texts_groups_and_clashing_columns(spark):
    docs = [
        (text, lang, source)
        for text in edge_case_texts()
        for lang, source in [(None, None), ("", "a"), (None, "")]
    ]
    docs += [
        (None, "mute", "a"),
        ("once", "mute", "b"),
        ("1 2", None, "digits"),
        *[("tie Tic", "lone", "a")] * 3,
    ]

    rows = bag(
        compute_source_divergences(with_clashing_columns(create_corpus_df(spark, docs)))
    )

    assert rows == compute_reference_divergence(docs)
    assert ("mute", "a", "pair", "b", 0, 1) in rows


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergences(create_corpus_df(spark, [])).collect() == []


def test_smoothed_shares_are_exact_for_large_counts():
    counts = [0, 9_223_372_037, 10**14 + 7, 3 * 10**15]
    total = 3 * 10**15 + 1

    shares = source_divergence._compute_smoothed_shares(
        np.array(counts), np.array(total)
    )

    assert shares.tolist() == [1 + 10**9 * (count + 1) // total for count in counts]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        create_duckdb_connection(sample_dir, "documents")
        .execute(statements.SOURCE_DIVERGENCES)
        .fetchall()
    )
    result_df = queries.source_divergence(spark, sample_dir)

    assert bag(result_df) == bag(expected)
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
