from collections import Counter
from math import log, prod
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    create_duckdb_connection,
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from unitledger.llm import queries
from unitledger.llm.language_id import (
    DEFAULT_VOCABULARY,
    Lattice,
    PieceTrie,
    filter_by_language_score,
    train_language_model,
    with_language,
)
from unitledger.llm.vocabulary import read_ranks

WORDS = ["a", "there", "größe", "нет", "aaaaaaa", "中文"]


@pytest.fixture(scope="module")
def trie():
    return PieceTrie(list(read_ranks(DEFAULT_VOCABULARY)))


def enumerate_segmentations(
    word: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    prefixes = [
        word[:length]
        for length in range(1, len(word) + 1)
        if word[:length] in piece_ids
    ]
    return [
        [piece_ids[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], piece_ids)
    ] or [[]]


def test_forward_backward_matches_brute_force_enumeration(trie):
    probs = np.random.default_rng(0).uniform(0.01, 0.3, (len(trie.pieces), 2))
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(trie.pieces)}
    languages = np.arange(len(WORDS)) % 2
    word_counts = np.arange(len(WORDS)) + 1
    log_likelihoods = []
    reference_counts = np.zeros(probs.shape)
    for word, language, count in zip(WORDS, languages, word_counts):
        segmentations = enumerate_segmentations(f" {word}".encode(), piece_ids)
        total = sum(prod(probs[seg]) for seg in segmentations)
        log_likelihoods.append([log(value) for value in total])
        for seg in segmentations:
            np.add.at(
                reference_counts[:, language],
                seg,
                count * prod(probs[seg, language]) / total[language],
            )

    lattice = Lattice(pa.array(WORDS), trie)
    actual_counts = np.zeros(probs.shape)
    lattice.add_expected_counts(actual_counts, np.log(probs), languages, word_counts)
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probs)), log_likelihoods, atol=1e-4
    )
    np.testing.assert_allclose(actual_counts, reference_counts, rtol=1e-4)


def test_query_matches_brute_force_training_and_scoring(spark, trie, tmp_path):
    languages = sorted(SYLLABLES)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(trie.pieces)}
    # Use one short word per text and deliberately mislabel every seventh, so posteriors do not saturate at 1.
    docs = [
        (n, prose(n, 1, languages[n % 3])[:4], languages[(n + (n % 7 == 0)) % 3])
        for n in range(150)
    ]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    segmentations = {
        text: enumerate_segmentations(f" {text}".encode(), piece_ids)
        for _, text, _ in docs
    }
    training_set = [
        (text, languages.index(lang))
        for n, text, lang in docs
        if crc32(str(n).encode()) % 5
    ]
    piece_counts = np.zeros((len(piece_ids), len(languages)))
    for _ in range(4):
        probs = 0.999 * piece_counts / np.maximum(
            piece_counts.sum(axis=0), 1
        ) + 0.001 / len(piece_ids)
        piece_counts = np.zeros_like(piece_counts)
        for text, language in training_set:
            weights = [prod(probs[seg, language]) for seg in segmentations[text]]
            for seg, weight in zip(segmentations[text], weights):
                np.add.at(piece_counts[:, language], seg, weight / sum(weights))
    priors = [
        count
        for _, count in sorted(
            Counter(language for _, language in training_set).items()
        )
    ]
    joint = np.array(
        [
            priors * sum(prod(probs[seg]) for seg in segmentations[text])
            for _, text, _ in docs
        ]
    )

    rows = queries.language_id(spark, str(tmp_path)).orderBy("doc_id").collect()

    assert [row.lang_pred for row in rows] == [
        languages[lang_idx] for lang_idx in joint.argmax(axis=1)
    ]
    assert [row.score for row in rows] == pytest.approx(
        joint.max(axis=1) / joint.sum(axis=1), abs=1e-4
    )
    assert min(row.score for row in rows) < 0.9


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        create_duckdb_connection(sample_dir, "documents")
        .execute("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    rows = queries.language_id(spark, sample_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.98
    )


def test_trains_on_edge_cases_and_classifies_using_full_text(spark):
    training_set = [(prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(9)]
    training_set += [(text, "en") for text in edge_case_texts()] + [
        (prose(1, 900, "ru"), None)
    ]
    model = train_language_model(
        with_clashing_columns(
            spark.createDataFrame(training_set, "text string, lang string")
        )
    )
    texts = [
        *edge_case_texts()[:4],
        prose(50, 5, "ru").upper(),
        f"{prose(51, 3000)} {prose(52, 9000, 'de')}",
        "ab" * 50_000,
    ]
    docs = with_clashing_columns(documents(spark, texts))

    predictions = with_language(docs, model).collect()
    assert model.languages == ["de", "en", "ru"]
    assert [(row.lang_pred, round(row.score)) for row in predictions] == [
        *[("und", 0)] * 4,
        ("ru", 1),
        ("de", 1),
        ("en", 1),
    ]
    assert filter_by_language_score(docs, model).collect() == docs.collect()[4:]
    assert with_language(docs.limit(0), model).collect() == []


def test_language_is_undetermined_without_labels(spark):
    docs = spark.createDataFrame(
        [(prose(1), None), ("1 + 1", None)], "text string, lang string"
    )
    model = train_language_model(docs)

    assert with_language(docs, model).first()[2:] == ("und", 0)
    assert filter_by_language_score(docs, model).collect() == docs.take(1)


def test_tie_splits_score_and_predicts_first_language(spark):
    docs = spark.createDataFrame(
        [("same", "b"), ("same", "a")], "text string, lang string"
    )
    assert with_language(docs, train_language_model(docs, iterations=1)).first()[
        2:
    ] == ("a", 0.5)


def test_long_words_match_reference_forward_backward(trie):
    words = [
        "ab" * 127,
        "ab" * 128,
        "a" * 511,
        "short",
        "中文我们" * 90,
        prose(1, 1800).replace(" ", ""),
    ]
    log_probs = np.log(
        np.random.default_rng(1).uniform(0.01, 0.3, (len(trie.pieces), 1))
    )
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(trie.pieces)}
    log_likelihoods = []
    reference_counts = np.zeros(log_probs.shape)
    for data in (f" {word}".encode() for word in words):
        spans = [
            (start, end)
            for start in range(len(data))
            for end in range(start + 1, min(start + 40, len(data)) + 1)
        ]
        arcs = [
            (start, end, piece_ids[data[start:end]])
            for start, end in spans
            if data[start:end] in piece_ids
        ]
        forward, backward = np.full((2, len(data) + 1), -np.inf)
        forward[0] = backward[-1] = 0
        for start, end, piece in arcs:
            forward[end] = np.logaddexp(
                forward[end], forward[start] + log_probs[piece, 0]
            )
        for start, end, piece in reversed(arcs):
            backward[start] = np.logaddexp(
                backward[start], backward[end] + log_probs[piece, 0]
            )
            reference_counts[piece] += np.exp(
                forward[start] + log_probs[piece, 0] + backward[end] - forward[-1]
            )
        log_likelihoods.append([forward[-1]])

    lattice = Lattice(pa.array(words), trie)
    actual_counts = np.zeros(log_probs.shape)
    lattice.add_expected_counts(
        actual_counts, log_probs, np.zeros(len(words), int), np.ones(len(words))
    )

    np.testing.assert_allclose(
        lattice.log_likelihoods(log_probs), log_likelihoods, rtol=1e-5
    )
    np.testing.assert_allclose(actual_counts, reference_counts, rtol=2e-3)
