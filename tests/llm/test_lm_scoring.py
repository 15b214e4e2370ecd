from dataclasses import replace
from math import log10
from random import Random
from statistics import mean
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_duckdb_connection,
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from unitledger.llm import context_mixing, queries
from unitledger.llm.context_mixing import (
    BLOCK_BYTES,
    byte_windows,
    code_lengths,
    train_mixing_model,
    with_mixing_score,
)
from unitledger.llm.statements import WORD_UNIGRAM_SCORES
from unitledger.llm.word_model import train_word_model, score_documents

TRAINING_TEXTS = [prose(n, 300) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(documents(spark, TRAINING_TEXTS), table_bits=18)


def bits(model, *texts: str) -> np.ndarray:
    return code_lengths(pa.array(texts), model)


def without_window_cache(model):
    return replace(
        model,
        frequent=SimpleNamespace(
            value=context_mixing.FrequentWindowCache(np.full(2, -1))
        ),
    )


def assert_matches_reference_sql(rows, conn, training_ids) -> None:
    conn.register("training", pa.table({"doc_id": pa.array(training_ids, pa.int64())}))
    expected = sorted(conn.execute(WORD_UNIGRAM_SCORES).fetchall())
    assert [row[:-1] for row in sorted(rows)] == [row[:-1] for row in expected]
    assert [row[-1] for row in sorted(rows)] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9, abs=1e-9
    )


def test_query_matches_unigram_baseline_and_compresses_held_out_text(spark, sample_dir):
    conn = create_duckdb_connection(sample_dir, "documents", "labels")
    rows = queries.lm_scores(spark, sample_dir).collect()

    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert_matches_reference_sql(
        [row[:1] + row[2:6] for row in rows],
        conn,
        [row.doc_id for row in rows if not row.held_out],
    )
    assert mean(row.bits_per_byte for row in rows if row.held_out) < 2.6


@pytest.mark.parametrize(
    ("training_ids", "broadcast_words"), [([0, 4, 5, 8, 9], 20), ([], 20)]
)
def test_word_scores_match_reference_sql_on_edge_cases(
    spark, training_ids, broadcast_words
):
    docs = documents(spark, [*edge_case_texts(), prose(3, 900), prose(3, 200).upper()])
    word_model = train_word_model(
        docs.where(docs.doc_id.isin(training_ids)), broadcast_words=broadcast_words
    )
    rows = score_documents(
        with_clashing_columns(docs), word_model, ["doc_id"]
    ).collect()
    conn = create_duckdb_connection("")
    conn.register("documents", docs.toArrow())

    assert len(word_model.frequent) <= broadcast_words
    assert_matches_reference_sql(
        [(*row[:3], word_model.tokens, row[3]) for row in rows], conn, training_ids
    )


@pytest.mark.parametrize("length", [0, 3, 3 * BLOCK_BYTES + 7])
def test_next_byte_probabilities_sum_to_one(model, length, monkeypatch):
    windows, _ = byte_windows(
        pa.array([prose(999, 200, "de").encode()[:length].decode(errors="ignore")])
    )
    prefix = windows[:-1]
    context = windows[-1] & (1 << 40) - 1
    streams = [
        prefix,
        *[np.append(prefix, context | byte << 40) for byte in range(256)],
    ]
    offsets = np.cumsum([0, *map(len, streams)])
    monkeypatch.setattr(
        context_mixing, "byte_windows", lambda _: (np.concatenate(streams), offsets)
    )

    prefix_bits, *extended_bits = bits(model, *[""] * len(streams))
    assert sum(2 ** (prefix_bits - np.array(extended_bits))) == pytest.approx(
        1, abs=1e-3
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [prose(n, n * 7 % 90) for n in range(500, 600)] + ["", "a"]
    assert bits(model, *texts) == pytest.approx(
        [bits(model, text)[0] for text in texts], rel=1e-6
    )


def test_frequent_window_cache_does_not_change_scores(model):
    texts = [prose(600), prose(601, 60, "de"), "\x00" * 9]
    assert bits(model, *texts) == pytest.approx(
        bits(without_window_cache(model), *texts), rel=1e-6
    )


def test_every_training_bit_is_counted_by_every_predictor(model):
    assert (
        model.counts.value.sum(dtype=float)
        == sum(len(text) + 1 for text in TRAINING_TEXTS) * 8 * 5
    )


def test_in_domain_text_compresses_better_than_shuffled_or_foreign_text(model):
    text = prose(777, 400)
    # Synthetic control: the same characters in random order.
    shuffled = "".join(Random(0).sample(text, len(text)))
    in_domain_bits, shuffled_bits, foreign_bits = bits(
        model, text, shuffled, prose(777, 500, "de")[: len(text)]
    )

    assert in_domain_bits < 1.8 * len(text) and 2 * in_domain_bits < min(
        shuffled_bits, foreign_bits
    )
    assert in_domain_bits < bits(
        replace(
            without_window_cache(model), parameters=context_mixing._initial_parameters()
        ),
        text,
    )


def test_online_learning_reduces_code_length(model, monkeypatch):
    out_of_domain_text = "".join(Random(1).choices("thinger ", k=4000))
    adaptive_bits = bits(model, out_of_domain_text)
    monkeypatch.setattr(context_mixing, "_TEXT_RATE", 0)
    assert adaptive_bits < 0.9 * bits(model, out_of_domain_text)


def test_scores_match_bit_by_bit_reference_implementation(model):
    data = prose(778, 70).encode() + b"\xff"
    counts = model.counts.value
    parameters = model.parameters.astype(float)
    padded = b"\xff" * 5 + data
    weights = np.tile([1.0, 0, 0, 0, 0, 0], (8, 1))
    gradients = np.zeros((8, 6))
    expected_bits = 0
    for pos, byte in enumerate(data):
        contexts = [
            int.from_bytes(padded[pos + 5 - order : pos + 5] + b"\1", "little")
            for order in range(1, 6)
        ]
        slots = context_mixing._hash_to_slots(np.array(contexts), len(counts))
        bit_prefix = 1
        for bit_pos, bit in enumerate(map(int, f"{byte:08b}")):
            zeros = counts[slots ^ 2 * bit_prefix].astype(float)
            ones = counts[slots ^ 2 * bit_prefix + 1].astype(float)
            logits = np.log((ones + 0.2) / (zeros + 0.2))
            weight_set = min(int(np.log2(1 + zeros[-1] + ones[-1])), 7) * 8 + bit_pos
            mixed_logit = parameters[5 * weight_set : 5 * weight_set + 5] @ logits
            refined_logit = mixed_logit + np.interp(
                mixed_logit,
                np.arange(-12, 13),
                parameters[len(parameters) - 25 * bit_prefix :][:25],
            )
            inputs = np.append(refined_logit, logits)
            prob_one = 1 / (1 + np.exp(-weights[bit_pos] @ inputs))
            expected_bits -= np.log2(prob_one if bit else 1 - prob_one)
            gradients[bit_pos] += (bit - prob_one) * inputs
            bit_prefix = 2 * bit_prefix + bit
        if (pos + 1) % BLOCK_BYTES == 0:
            weights = weights + (0.001 * gradients).clip(-0.02, 0.02)
            gradients = np.zeros((8, 6))

    assert bits(model, data[:-1].decode()) == pytest.approx([expected_bits], rel=1e-4)


def test_untrained_model_scores_eight_bits_per_byte_on_edge_cases(spark):
    docs = with_clashing_columns(documents(spark, edge_case_texts() * 2))
    rows = with_mixing_score(
        docs, train_mixing_model(docs.limit(0), table_bits=10)
    ).collect()

    assert [row.bits_per_byte for row in rows] == pytest.approx(
        [8] * len(rows), rel=1e-4
    )
    assert rows[0].score == pytest.approx(log10(1 / 256), rel=1e-4)
