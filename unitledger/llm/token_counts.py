"""Maintain exact token counts incrementally, without re-encoding whole documents after edits.

A byte-pair tokenizer first splits text into pre-tokens and never merges across them. Each document is stored as a
segment tree whose leaves are short runs of whole pre-tokens, and whose nodes hold the character and token counts of
their subtrees. An edit locates the affected leaves by character count, re-encodes only those, and updates their
ancestors. Trees are plain array columns, so they can be stored with the documents and edited in later jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate, pairwise, zip_longest
from operator import add

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from unitledger.llm.batches import map_texts
from unitledger.llm.corpus import pack_row, sanitize_text, unpack_row
from unitledger.llm.vocabulary import read_ranks

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 256

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches pre-token boundaries that depend only on the two adjacent characters.
_SAFE_BOUNDARY_PATTERN = (
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[\p{L}\p{N}])(?=\p{P})"
)
_NEXT_BOUNDARY_RE = regex.compile(rf"{_SAFE_BOUNDARY_PATTERN}|\Z")

# Long whitespace pre-tokens are handled separately because they would overflow the tokenizer's regex stack.
_LONG_WHITESPACE_CHARS = 1000
_LONG_WHITESPACE_RE = regex.compile(
    rf"(?<!\p{{White_Space}})(\p{{White_Space}}{{{_LONG_WHITESPACE_CHARS},}}(?!\P{{White_Space}}))"
)

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_RESULT_SCHEMA = (
    f"struct<text: string, token_tree: {_TREE_SCHEMA}, encoded_chars: long>"
)

TokenCounter = Callable[[str], int]


def make_token_counter(ranks: dict[bytes, int]) -> TokenCounter:
    """Return a function that counts the tokens in a text, treating special tokens as ordinary text."""
    encoding = tiktoken.Encoding(
        "counting",
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    @cache
    def get_unsplit_encoding() -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str) -> int:
        if len(text) < _LONG_WHITESPACE_CHARS:
            return len(encoding.encode_ordinary(text))
        parts = _LONG_WHITESPACE_RE.split(text)
        return sum(
            len((get_unsplit_encoding() if i % 2 else encoding).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return count_tokens


def compute_tree_sums(
    text: str, count_tokens: TokenCounter, leaf_chars: int = LEAF_CHARS
) -> tuple[list[int], list[int]]:
    """Encode a text leaf by leaf and return the character and token sums for its ``TokenTree``."""
    leaves = _split_leaves(text, leaf_chars)
    return _build_sum_tree(map(len, leaves)), _build_sum_tree(map(count_tokens, leaves))


class TokenTree:
    """Segment tree of a text's character and token counts.

    Nodes are stored in heap order: node 1 is the root, and the second half of each array holds the leaves.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        first_leaf = len(chars) // 2
        bounds = pairwise(accumulate(chars[first_leaf:], initial=0))
        self.leaves = {
            node: text[start:end]
            for node, (start, end) in enumerate(bounds, first_leaf)
        }

    @property
    def text(self) -> str:
        """The current text, with all edits applied."""
        return "".join(self.leaves.values())

    def edit(
        self,
        start: int,
        end: int,
        replacement: str,
        count_tokens: TokenCounter,
        leaf_chars: int = LEAF_CHARS,
    ) -> int:
        """Replace ``text[start:end]`` and return the number of characters re-encoded.

        The re-encoded region includes the unchanged character on each side, so its outer boundaries remain valid.
        If it no longer fits in its leaves, the tree is rebuilt, reusing the token counts of all other leaves.
        """
        first_node, offset = self._leaf_at(max(start - 1, 0))
        last_node, _ = self._leaf_at(max(min(end, self.chars[1] - 1), 0))
        affected_nodes = range(first_node, last_node + 1)
        region = "".join(self.leaves[node] for node in affected_nodes)
        region = region[: start - offset] + replacement + region[end - offset :]
        if len(region) <= 2 * leaf_chars * len(affected_nodes):
            leaves = _split_leaves(region, len(region) // len(affected_nodes) + 1)
            for node, leaf in zip_longest(affected_nodes, leaves, fillvalue=""):
                self._set_leaf(node, leaf, count_tokens(leaf))
        else:
            leaf_counts = [
                (leaf, self.tokens[node])
                for node, leaf in self.leaves.items()
                if leaf and node < first_node
            ]
            leaf_counts += [
                (leaf, count_tokens(leaf)) for leaf in _split_leaves(region, leaf_chars)
            ]
            leaf_counts += [
                (leaf, self.tokens[node])
                for node, leaf in self.leaves.items()
                if leaf and node > last_node
            ]
            leaves, token_counts = zip(*leaf_counts)
            self.chars, self.tokens = _build_sum_tree(
                map(len, leaves)
            ), _build_sum_tree(token_counts)
            self.leaves = dict(enumerate(leaves, len(self.chars) // 2))
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def _set_leaf(self, node: int, leaf: str, n_tokens: int) -> None:
        self.leaves[node] = leaf
        char_delta = len(leaf) - self.chars[node]
        token_delta = n_tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _split_leaves(text: str, leaf_chars: int) -> list[str]:
    leaves, start = [], 0
    while start < len(text):
        end = _NEXT_BOUNDARY_RE.search(text, start + leaf_chars).start()
        leaves.append(text[start:end])
        start = end
    return leaves


def _build_sum_tree(leaves: Iterable[int]) -> list[int]:
    level = list(leaves)
    level += [0] * ((1 << max(len(level) - 1, 0).bit_length()) - len(level))
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def with_token_trees(
    docs: DataFrame,
    text_col: str = "text",
    vocabulary: str = DEFAULT_VOCABULARY,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` columns. The count matches encoding the whole text at once.

    Null and empty texts have no tokens. Texts are not truncated and rows are not deduplicated.
    """
    counter_factory = _make_worker_counter_factory(docs.sparkSession, vocabulary)

    def build_trees(texts: pa.Array) -> list[tuple]:
        count_tokens = counter_factory()
        return [
            compute_tree_sums(text, count_tokens, leaf_chars)
            for text in texts.to_pylist()
        ]

    trees = docs.withColumn(
        "token_tree", map_texts(sanitize_text(text_col), build_trees, _TREE_SCHEMA)
    )
    return trees.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))


def apply_edits(
    docs: DataFrame,
    edits_col: str = "edits",
    text_col: str = "text",
    vocabulary: str = DEFAULT_VOCABULARY,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits to ``with_token_trees`` output: update the text, tree and ``n_tokens``, and add ``encoded_chars``.

    ``edits_col`` is an array of (start, end, replacement). Positions are code-point offsets into the input text, with
    an exclusive end. Edits are applied in position order. Positions are clamped to the text bounds, and to the end of
    the previous edit where two overlap. An edit with a null start is ignored, a null end inserts, and a null
    replacement deletes. A null text is edited as an empty string. Rows with null or empty edits are unchanged, and
    their texts never leave the JVM.
    """
    counter_factory = _make_worker_counter_factory(docs.sparkSession, vocabulary)
    arrow_type = to_arrow_type(DataType.fromDDL(_EDIT_RESULT_SCHEMA))

    def edit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = counter_factory()
        for batch in batches:
            yield pa.array(
                [
                    row and _edit_document(row, count_tokens, leaf_chars)
                    for row in batch.to_pylist()
                ],
                arrow_type,
            )

    udf_input = F.struct(
        sanitize_text(text_col).alias("text"),
        "token_tree",
        F.col(edits_col).alias("edits"),
    )
    rows = pack_row(
        docs,
        edited=F.arrow_udf(edit_batches, _EDIT_RESULT_SCHEMA)(
            F.when(F.size(edits_col) > 0, udf_input)
        ),
    )
    text = F.coalesce("edited.text", F.col("row")[text_col])
    rows = rows.select(
        F.col("row").withField(text_col, text).alias("row"),
        F.coalesce("edited.token_tree", "row.token_tree").alias("token_tree"),
        F.coalesce("edited.encoded_chars", F.lit(0)).alias("encoded_chars"),
    )
    rows = rows.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))
    return unpack_row(rows, "token_tree", "n_tokens", "encoded_chars")


def _make_worker_counter_factory(
    spark: SparkSession, vocabulary: str
) -> Callable[[], TokenCounter]:
    """Broadcast the vocabulary and return a token counter factory, so executors do not need the vocabulary file."""
    broadcast_ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))
    return lambda: make_token_counter(broadcast_ranks.value)


def _edit_document(
    row: dict, count_tokens: TokenCounter, leaf_chars: int
) -> tuple[str, tuple, int]:
    tree = TokenTree(row["text"], **row["token_tree"])
    original_length = len(row["text"])
    edits = [edit for edit in row["edits"] if edit and edit["start"] is not None]
    edits = sorted(
        (edit["start"], edit["end"] or 0, edit["replacement"] or "") for edit in edits
    )
    cursor = encoded_chars = 0
    for start, end, replacement in edits:
        start = min(max(start, cursor), original_length)
        cursor = min(max(end, start), original_length)
        shift = tree.chars[1] - original_length
        encoded_chars += tree.edit(
            start + shift, cursor + shift, replacement, count_tokens, leaf_chars
        )
    return tree.text, (tree.chars, tree.tokens), encoded_chars
