import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_texts, prose, with_clashing_columns
from unitledger.llm import queries
from unitledger.llm.corpus import read_table
from unitledger.llm.personal_data import mask_personal_data
from unitledger.llm.token_counts import (
    DEFAULT_VOCABULARY,
    LEAF_CHARS,
    PRE_TOKENIZER_PATTERN,
    TokenTree,
    apply_edits,
    make_token_counter,
    compute_tree_sums,
    with_token_trees,
)
from unitledger.llm.vocabulary import read_ranks

FRAGMENTS = [
    *" \n\t'.,!sé中😀7\x1c\x85\u00a0\u0301",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "2024",
    "...",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def count():
    return make_token_counter(read_ranks(DEFAULT_VOCABULARY))


@settings(max_examples=500, deadline=None, database=None)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 30), TEXTS), max_size=6),
    st.integers(1, 9),
)
def test_incremental_count_matches_full_encoding_after_each_edit(
    count, text, edits, leaf_chars
):
    tree = TokenTree(text, *compute_tree_sums(text, count, leaf_chars))
    assert tree.tokens[1] == count(text)
    for start, length, replacement in edits:
        start, end = min(start, len(text)), min(start + length, len(text))
        text = text[:start] + replacement + text[end:]
        tree.edit(start, end, replacement, count, leaf_chars)
        assert (tree.text, tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            count(text),
        )


@pytest.mark.parametrize("inserted_words", [1, 2000])
def test_edit_reencodes_only_nearby_leaves(count, inserted_words):
    text = prose(1, 50_000)
    insertion = prose(2, inserted_words)
    encoded_leaves = []
    tree = TokenTree(text, *compute_tree_sums(text, count))

    encoded_chars = tree.edit(
        100_000,
        100_020,
        insertion,
        lambda leaf: encoded_leaves.append(leaf) or count(leaf),
    )
    assert (
        encoded_chars == sum(map(len, encoded_leaves)) < len(insertion) + 3 * LEAF_CHARS
    )
    assert tree.tokens[1] == count(text[:100_000] + insertion + text[100_020:])


def test_query_matches_full_encoding(spark, sample_dir, count):
    docs = mask_personal_data(
        read_table(spark, sample_dir, "documents").withColumn("original", F.col("text"))
    ).collect()
    rows = queries.token_counts(spark, sample_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (doc.doc_id, count(doc.original), count(doc.text)) for doc in docs
    )
    assert (
        0
        < sum(row.encoded_chars for row in rows)
        < 0.05 * sum(len(doc.text) for doc in docs)
    )


def test_stored_trees_handle_edge_case_edits_and_rows(spark, tmp_path, count):
    texts = [*edge_case_texts(), "twice the same", "twice the same"]
    with_token_trees(with_clashing_columns(documents(spark, texts))).write.parquet(
        str(tmp_path / "trees")
    )
    edits_sql = """CAST(array(
        struct(3, 8, 'B'), struct(-2, 5, 'A'), NULL, struct(NULL, 2, 'x'),
        struct(9999999, NULL, ' Z'), struct(9, 10, NULL)
    ) AS array<struct<start: int, end: int, replacement: string>>)"""
    trees_df = spark.read.parquet(str(tmp_path / "trees")).withColumn(
        "edits", F.expr(f"IF(doc_id = 4, NULL, {edits_sql})")
    )

    expected = [
        text if n == 4 else f"AB{(text or '')[8:9]}{(text or '')[10:]} Z"
        for n, text in enumerate(texts)
    ]
    edited_rows = apply_edits(trees_df).orderBy("doc_id").collect()
    assert [(row.text, row.n_tokens, row.edited) for row in edited_rows] == [
        (text, count(text), "theirs") for text in expected
    ]
    assert apply_edits(with_token_trees(trees_df.limit(0))).collect() == []


def test_counts_match_tiktoken_on_long_whitespace_runs(count):
    ranks = read_ranks(DEFAULT_VOCABULARY)
    tokenizer = tiktoken.Encoding(
        "plain", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    runs = [
        (whitespace * 2000)[:n]
        for whitespace in ("\n", " ", "\n\n \u00a0")
        for n in (999, 1000, 1001, 1002, 1503)
    ]
    texts = [
        f"{prefix}{run}{suffix}"
        for run in runs
        for prefix in ("", "so")
        for suffix in ("", "the", "'s", "\x1c")
    ]

    assert list(map(count, texts)) == [
        len(tokenizer.encode_ordinary(text)) for text in texts
    ]
    assert count("a" + "\n" * 5_000_001 + "b") == 1 + 2_500_000 + 1 + 1
