"""Test suffix-array deduplication against a brute-force count of all byte windows."""

from collections import Counter
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_duckdb_connection,
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support.tables import bag
from unitledger.llm import prefix_doubling, queries, statements
from unitledger.llm.minimizers import compute_minimizer_runs
from unitledger.llm.repeated_passages import remove_repeated_spans, with_repeated_spans


def find_repeats_brute_force(texts: list[str | None], window: int) -> Counter:
    """Return a multiset with one (text, repeated spans, retained bytes) tuple per text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[n : n + window] for data in encoded for n in range(len(data) - window + 1)
    )
    results = Counter()
    for text, data in zip(texts, encoded):
        repeat_mask = bytearray(len(data))
        for n in range(len(data) - window + 1):
            if window_counts[data[n : n + window]] > 1:
                repeat_mask[n : n + window] = b"\1" * window
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeated
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results[text, tuple((run[0], run[-1] + 1) for run in runs), retained_bytes] += 1
    return results


def found(df) -> Counter:
    return Counter(
        (row.text, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def make_overlapping_texts(seed: int, count: int, max_excerpt_length: int) -> list[str]:
    """Build texts from excerpts of shared passages to produce nested and overlapping repeats of varying length."""
    rng = Random(seed)
    passages = [
        prose(seed, 150, "de"),
        prose(seed, 150, "ru"),
        "ab" * 200,
        "".join(rng.choices("ab", k=900)),
    ]

    def sample_excerpt() -> str:
        passage = rng.choice(
            [*passages, prose(rng.random(), 90), prose(rng.random(), 90)]
        )
        return passage[rng.randrange(len(passage)) :][
            : rng.randrange(max_excerpt_length)
        ]

    return [
        "".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(count)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40), max_size=6), st.integers(1, 30))
def test_runs_cover_each_window_once_and_equal_windows_share_minimizer(texts, window):
    runs = compute_minimizer_runs(pa.array(texts, pa.string()), window)
    expanded = [
        (t, n, value)
        for t, start, windows, value, _ in zip(*runs)
        for n in range(start, start + windows)
    ]

    assert [(t, n) for t, n, _ in expanded] == [
        (t, n) for t, s in enumerate(texts) for n in range(len(s) - window + 1)
    ]
    minimizers = {(texts[t][n : n + window], value) for t, n, value in expanded}
    assert len(minimizers) == len(dict(minimizers))


@pytest.mark.parametrize(
    ("window", "tuning"),
    [(200, {}), (1, {}), (21, {"first_bytes": 3, "bucket_positions": 8})],
    ids=str,
)
def test_spans_match_brute_force(spark, window, tuning):
    texts = make_overlapping_texts(window, 60, 3 * window + 2)

    assert found(
        with_repeated_spans(documents(spark, texts), window, **tuning)
    ) == find_repeats_brute_force(texts, window)


def test_prefix_doubling_stops_at_threshold_and_ignores_shorter_repeats(
    spark, monkeypatch
):
    offsets, pair_fn = [], prefix_doubling._paired
    monkeypatch.setattr(
        prefix_doubling,
        "_paired",
        lambda df, offset: offsets.append(offset) or pair_fn(df, offset),
    )
    long_text = prose(1)[:200]
    short_text = prose(2)[:199]
    split_text = prose(3)[:250]
    texts = [
        f"<{long_text}>",
        f"[{long_text}]",
        f"<{short_text}>",
        f"[{short_text}]",
        split_text,
        split_text[:125],
        split_text[125:],
    ]

    rows = with_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()

    assert [bytes(row.kept).decode() for row in rows] == ["<>", "[]", *texts[2:]]
    assert offsets == [50, 100]


def test_skewed_passage_uses_distributed_ranking(spark, monkeypatch):
    calls = []
    rank_skewed = prefix_doubling._rank_crowds
    monkeypatch.setattr(
        prefix_doubling,
        "_rank_crowds",
        lambda df, n: calls.append(1) or rank_skewed(df, n),
    )
    texts = [
        prose(n, 9) + prose(-1, 70) * (n % 3 == 0) + prose(n + 0.5, 50)
        for n in range(2, 600)
    ]

    result_df = with_repeated_spans(documents(spark, texts), bucket_positions=128)

    assert found(result_df) == find_repeats_brute_force(texts, 200)
    assert calls


def test_handles_edge_case_texts_ids_and_clashing_columns(spark):
    long_text = prose(1, 60_000)
    texts = [
        *edge_case_texts(),
        long_text[65_200:65_700],
        prose(5, 80),
        prose(5, 80),
        prose(6, 80),
        prose(7, 80),
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [*range(len(texts) - 4), 77, 77, None, None])
    )

    result_df = with_repeated_spans(docs_df)

    assert found(result_df) == find_repeats_brute_force(texts, 200)
    assert set(result_df.columns) == set(docs_df.columns)


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(documents(spark, [])).collect() == []


def test_removal_drops_characters_split_by_span_boundaries(spark):
    texts = ["eins ä--shared--ö zwei", "drei Ф--shared--ü vier", "untouched �", None]

    cleaned_df = remove_repeated_spans(documents(spark, texts), min_bytes=10)

    assert bag(cleaned_df) == bag(
        enumerate(["eins  zwei", "drei  vier", "untouched �", None])
    )


def test_removal_preserves_existing_replacement_characters_and_drops_split_multibyte_characters(
    spark,
):
    texts = ["�a�--shared--�b�", "c--shared--d", "e😀==common==😀f", "g🙀==common==😁h"]

    cleaned_df = remove_repeated_spans(documents(spark, texts), min_bytes=10)

    assert bag(cleaned_df) == bag(enumerate(["�a��b�", "cd", "ef", "gh"]))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = (
        create_duckdb_connection(data_dir, "documents")
        .execute(statements.REPEATED_PASSAGES)
        .fetchall()
    )

    assert bag(queries.suffix_array_dedup(spark, data_dir)) == bag(expected)
    assert {spans for _, _, _, spans, _ in expected} > {0, 1}
