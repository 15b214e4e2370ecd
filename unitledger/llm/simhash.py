"""SimHash near-duplicate detection using an inverted index of positional bytes with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) key to a posting list of distinct fingerprints. Candidate pairs from a list are filtered by their
number of matching bytes, then verified by Hamming distance.

A byte has only 256 values, so a single key's posting list holds a fixed fraction of the corpus. Lists are therefore
intersected before pairs are generated: two initially, and more while a list exceeds the size limit. A list that is
still oversized at the minimum match count is a dense cluster of near duplicates. Comparing within bounded-size
blocks connects most of it, and only members outside its largest component are compared with the whole list. Each
task emits only a spanning forest of its edges. The connected components are identical to those of the full graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from unitledger.llm.batches import map_texts
from unitledger.llm.corpus import (
    keep_representatives,
    select_keyed_texts,
    sanitize_text,
)
from unitledger.operators.graphs import connected_components
from unitledger.operators.joins import join_skewed
from unitledger.operators.merge import union_all
from unitledger.operators.picks import aggregate_by_key
from unitledger.session import configure
from unitledger.sources.scratch import materialize_for_join, materialize

HASH_SEED = 42
FINGERPRINT_BYTES = 8

# Longer lists are intersected further or split into blocks. This bounds the work per task without affecting results.
MAX_POSTING_LIST_SIZE = 1024

_SHINGLE_CHUNK_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by bitwise majority vote over its shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        "<u8",
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_CHUNK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each document's doc_id, fingerprint (long) and component_id, the minimum ID in its connected component.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle forms a single
    shingle. Null or blank text has fingerprint 0, which is matched like any other. Duplicate rows are preserved.
    Null IDs are ignored when choosing the component ID. Empty input produces empty output.
    """
    configure(docs.sparkSession)

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    fingerprint_expr = map_texts(sanitize_text(text_col), compute_fingerprints, "long")
    doc_fingerprints = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), fingerprint_expr.alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_skewed(
        doc_fingerprints,
        join_skewed(members, component_ids, ["component"]),
        ["fingerprint"],
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the minimum ID, columns unchanged."""
    members = find_near_duplicates(
        select_keyed_texts(docs, id_col, text_col),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return keep_representatives(
        docs, members.withColumnRenamed("component_id", "keep_id"), id_col, text_col
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = 4,
    list_limit: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Build edges (one, other) between distinct ``fingerprint`` values, preserving the full graph's connectivity."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            "Only fingerprints within 7 bits of each other are sure to share a byte."
        )
    min_shared_bytes = FINGERPRINT_BYTES - max_distance
    postings = distinct_fingerprints.selectExpr(
        "fingerprint", "0L AS mask", "-1 AS position"
    )
    lists = []
    for key_length in range(1, min_shared_bytes + 1):
        postings = _extend_posting_keys(
            postings, last_position=max_distance + key_length - 1
        )
        if key_length < min(2, min_shared_bytes):
            continue
        skewed_keys = materialize_for_join(
            postings.groupBy("mask", "bytes").count().where(F.col("count") > list_limit)
        )
        lists.append(
            _collect_posting_lists(
                postings.join(skewed_keys, ["mask", "bytes"], "left_anti")
            )
        )
        if skewed_keys.isEmpty():
            return _links_within(union_all(lists), max_distance)
        postings = materialize(postings.join(skewed_keys, ["mask", "bytes"]))

    skewed_postings = postings.withColumn("block", _assign_block("count", list_limit))
    edges = materialize(
        _links_within(
            union_all([*lists, _collect_posting_lists(skewed_postings, "block")]),
            max_distance,
        )
    )
    return edges.union(
        _links_within(
            _build_unmerged_block_pairs(
                skewed_postings, connected_components(edges), list_limit
            ),
            max_distance,
        )
    )


def _extend_posting_keys(postings: DataFrame, last_position: int) -> DataFrame:
    """Extend each key by one byte, using every later position that leaves room to reach the minimum match count."""
    return (
        postings.selectExpr(
            "fingerprint",
            "mask",
            f"explode(sequence(position + 1, {last_position})) AS position",
        )
        .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("bytes", F.expr("fingerprint & mask"))
    )


def _collect_posting_lists(postings: DataFrame, *part: str) -> DataFrame:
    lists = postings.groupBy("mask", "bytes", *part).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return lists.where("size(members) > 1").select("members")


def _assign_block(count_col: str, block_size: int) -> Column:
    return F.expr(
        f"pmod(xxhash64(fingerprint, mask), ceil({count_col} / {block_size}))"
    )


def _build_unmerged_block_pairs(
    skewed_postings: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Pair each block of an oversized posting list with each block of the members outside its largest component."""
    members = skewed_postings.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    sizes = aggregate_by_key(
        members, ["mask", "bytes", "component"], "count(*) AS size"
    )
    largest_components = aggregate_by_key(
        sizes,
        ["mask", "bytes"],
        "max(struct(size, component)).component AS core",
        "sum(size) - max(size) AS strays",
    )
    members = join_skewed(
        members, largest_components.where("strays > 0"), ["mask", "bytes"], "inner"
    ).repartition("fingerprint")

    def explode_block_ids(count_col: str) -> Column:
        return F.explode(F.expr(f"sequence(0, ceil({count_col} / {block_size}) - 1)"))

    replicated = members.withColumn("stray_block", explode_block_ids("strays"))
    unmerged = members.where("component <> core").withColumn(
        "stray_block", _assign_block("strays", block_size)
    )
    return _collect_posting_lists(
        replicated.unionByName(
            unmerged.withColumn("block", explode_block_ids("count"))
        ),
        "block",
        "stray_block",
    )


def _links_within(lists: DataFrame, max_distance: int) -> DataFrame:
    return lists.mapInArrow(
        partial(_compute_edge_batches, max_distance=max_distance),
        "one long, other long",
    )


def _compute_edge_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["members"]
        members = lists.flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_verified_pairs(members, sizes, max_distance):
            roots = _union_sets(roots, node_indices[left], node_indices[right])
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def _iter_verified_pairs(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of near-duplicate pairs within each flattened posting list, one index offset at a time."""
    indices = np.arange(len(members))
    num_following = np.repeat(np.cumsum(sizes), sizes) - indices - 1
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[num_following[indices] >= offset]
        diff_bits = (members[indices] ^ members[indices + offset]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        is_candidate = shared_bytes >= FINGERPRINT_BYTES - max_distance
        verified = indices[is_candidate][
            np.bitwise_count(diff_bits[is_candidate]) <= max_distance
        ]
        yield verified, verified + offset


def _union_sets(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using vectorized union-find with full path compression."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
