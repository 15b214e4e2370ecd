import re

import pytest

from tests.llm.support import (
    create_duckdb_connection,
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support.tables import bag, physical_plan
from unitledger.llm import queries
from unitledger.llm.exact_dedup import (
    HashIndex,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from unitledger.llm.statements import EXACT_DUPLICATES


def stated(docs):
    conn = create_duckdb_connection("")
    conn.register("documents", docs.toArrow())
    return bag(conn.execute(EXACT_DUPLICATES).fetchall())


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.exact_dedup(spark, sample_dir)

    assert bag(result_df) == bag(
        create_duckdb_connection(sample_dir, "documents")
        .execute(EXACT_DUPLICATES)
        .fetchall()
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", physical_plan(result_df))


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    texts = [
        *edge_case_texts(),
        "a b",
        "a \t\r\n\x0b\x0c b",
        "a\nb",
        " a b",
        "A b",
        "a\u00a0b",
        *map(prose, range(40)),
    ]
    docs = documents(spark, texts * 3)
    index = build_index(docs, str(tmp_path), bucket_bytes=9000, hash_bits=3)

    assert bag(index.copies()) == stated(docs)
    assert index.chains.selectExpr("max(link)").first()[0] > 3
    assert {row.pages > 1 for row in index.directory.collect()} == {True, False}


def test_directory_doubles_only_for_hot_key_that_overflows_into_pages(spark, tmp_path):
    docs = documents(spark, [prose(max(n, 300), 10) for n in range(900)])
    index = build_index(docs, str(tmp_path), bucket_bytes=6000)
    slots = index.directory.collect()
    global_depth = max(slot.local_depth for slot in slots)

    assert bag(index.copies()) == stated(docs)
    assert sorted(slot.slot for slot in slots) == list(range(2**global_depth))
    assert all(
        slot.bucket == slot.slot - slot.slot % 2 ** (global_depth - slot.local_depth)
        for slot in slots
    )
    assert min(slot.local_depth for slot in slots) < global_depth
    assert [slot.local_depth for slot in slots if slot.pages > 1] == [global_depth]
    assert max(bag(index.entries.select("bucket", "page")).values()) < 100


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_key_with_single_id_is_split_across_pages_and_deduplicated(
    spark, tmp_path, doc_id
):
    docs = spark.range(0, 9600, numPartitions=24).selectExpr(
        f"bigint({doc_id or 'NULL'}) AS doc_id", "'a b' AS text"
    )
    index = build_index(docs, str(tmp_path), bucket_bytes=6000)

    assert max(bag(index.entries.select("bucket", "page")).values()) <= 1200
    assert bag(index.copies().select("keep_id", "group_size", "kept")) == {
        (doc_id, 9600, True): 1,
        (doc_id, 9600, False): 9599,
    }


def test_looks_up_new_documents_in_persisted_index(spark, tmp_path):
    indexed_docs = documents(
        spark, [None, "a b", "a\tb", *map(prose, range(20))], [None, *range(1, 23)]
    )
    build_index(indexed_docs, str(tmp_path), hash_bits=2)
    new_docs = documents(
        spark,
        ["", "a\n b", "a\n b", "a c", prose(5), prose(99)],
        [50, 51, 51, 52, 53, 54],
    )

    assert bag(
        HashIndex.open(spark, str(tmp_path)).look_up(new_docs, indexed_docs)
    ) == {(50, None): 1, (51, 1): 2, (53, 8): 1}


def test_keeps_one_row_per_duplicate_group_with_null_ids_last(spark):
    docs = documents(
        spark,
        ["a", "a", "a", "b", "b", "c", None, ""],
        [None, 4, 4, None, None, 4, 9, 7],
    )
    docs = with_clashing_columns(docs)
    deduped_docs = drop_exact_duplicates(docs)

    assert deduped_docs.schema.simpleString() == docs.schema.simpleString()
    assert bag(row[:3] for row in deduped_docs.collect()) == bag(
        (*row, "theirs") for row in [(4, "a"), (None, "b"), (4, "c"), (7, "")]
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
