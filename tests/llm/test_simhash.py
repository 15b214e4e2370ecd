import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    create_duckdb_connection,
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support.tables import bag
from unitledger.llm import queries, simhash
from unitledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicates,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_pairs_brute_force(fingerprints: dict, max_distance: int) -> list[tuple]:
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    return [
        (ids[a], ids[b])
        for a, b in np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_distance
        )
    ]


@pytest.mark.parametrize("number", range(10))
def test_fingerprint_matches_reference(number):
    text = [*edge_case_texts()[1:], "One Two\tÜ", "a b c d e", "a a a a a a b"][number]
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_query_matches_brute_force(spark, sample_dir):
    texts = (
        create_duckdb_connection(sample_dir, "documents")
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    component_ids = reference_connected_components(
        fingerprints, find_pairs_brute_force(fingerprints, 4)
    )

    assert bag(queries.simhash_dedup(spark, sample_dir)) == bag(
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    )
    assert any(fingerprints[n] != fingerprints[component_ids[n]] for n in fingerprints)


@pytest.mark.parametrize(("distance", "list_limit"), [(4, 1024), (4, 6), (7, 20)])
def test_intersecting_and_tiling_long_posting_lists_preserves_components(
    spark, distance, list_limit
):
    rng = Random(distance)

    def flip_bits(value: int, num_bits: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    cluster = [flip_bits(12345, rng.randint(3, 14), range(28)) for _ in range(150)]
    random_values = [rng.getrandbits(64) for _ in range(300)]
    neighbors = [
        flip_bits(value, distance + n % 2, range(n % 8, 64, 8))
        for n, value in enumerate(random_values)
    ]
    values = {value - 2**63 for value in cluster + random_values + neighbors}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )

    edges = build_fingerprint_edges(fingerprints_df, distance, list_limit).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, find_pairs_brute_force({v: v for v in values}, distance)
    )


def test_dense_cluster_is_connected_without_comparing_all_blocks(spark, monkeypatch):
    cluster = [n << 32 for n in range(1024)]
    captured_dfs = []
    find_edges = simhash._links_within
    monkeypatch.setattr(
        simhash,
        "_links_within",
        lambda df, bits: captured_dfs.append(df) or find_edges(df, bits),
    )

    edges = build_fingerprint_edges(
        spark.createDataFrame([(n,) for n in cluster], "fingerprint long"), 7, 64
    ).collect()
    assert set(reference_connected_components(cluster, edges).values()) == {0}
    assert (
        max(len(row.members) for row in captured_dfs[0].collect()) < 2 * 64
        and captured_dfs[1].isEmpty()
    )


def test_deduplication_keeps_one_row_per_group_on_edge_cases(spark):
    long_text = prose(1, 60_000)
    texts = [long_text, long_text + " more", None, " ", "a b", "A B", "a b", prose(2)]
    ids = [5, 3, 2, 1, None, 8, 8, None]
    docs_df = with_clashing_columns(documents(spark, [*texts, prose(2)], [*ids, None]))
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id")) == bag([(3,), (1,), (8,), (None,)])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
