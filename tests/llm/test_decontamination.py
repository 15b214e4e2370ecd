import re
import tracemalloc
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    create_duckdb_connection,
    documents,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support.tables import bag
from unitledger.llm import decontamination, queries
from unitledger.llm.decontamination import (
    LeakFinder,
    LeakRule,
    find_benchmark_leaks,
    drop_contaminated,
)


def folded(text: str) -> str:
    return re.sub(r"[\W_]+", " ", f" {text} ".lower())


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP table."""
    characters = np.array(list(text))
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != char))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def find_leaks_brute_force(texts: list[str], items: list[str], rule: LeakRule):
    for doc_id, text in enumerate(map(folded, texts)):
        for item_id, item in enumerate(map(folded, items)):
            edits = [
                min_substring_edit_distance(
                    item[start : start + rule.passage_chars], text
                )
                for start in rule.passage_starts(len(item))
            ]
            if within_budget := [
                count for count in edits if count <= rule.edit_budget(len(item))
            ]:
                yield doc_id, item_id, min(within_budget), len(within_budget) / len(
                    edits
                )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    """Return a synthetic variant of ``text`` with up to ``num_edits`` random character edits."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "e", "x", "ö"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 19, 150])
@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(40, 20, 0.2), LeakRule(90, 45, 0.25), LeakRule(30, 15, 0.0)],
)
def test_leak_finder_matches_brute_force(rule, hits_at_once, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(rule.passage_chars)
    items = [
        prose(n, words, lang)
        for n, (words, lang) in enumerate([(2, "en"), (5, "ru"), (9, "en"), (22, "de")])
    ]
    texts = [
        prose(n, rng.choice([0, 9]))
        + apply_random_edits(rng.choice(items), rng.randrange(18), rng)
        + prose(-n, n % 2 * 7)
        for n in range(100, 180)
    ]
    texts += [
        items[3][:40] + "x" * num_inserted + items[3][40:]
        for num_inserted in range(4, 26, 3)
    ]

    leaks = (
        LeakFinder(items, rule)
        .leaks(texts)
        .select(["text", "item", "edits", "coverage"])
    )
    assert bag(row.values() for row in leaks.to_pylist()) == bag(
        find_leaks_brute_force(texts, items, rule)
    )
    assert 5 < len(set(leaks["text"].to_pylist())) < len(texts)


def test_detects_edited_excerpt_at_any_item_offset():
    item = prose(11, 40)
    # Synthetic corrupted excerpts: six characters in each are replaced by a digit that does not occur in the item.
    excerpts = [
        "".join(
            "7" if pos % 10 == 6 else char
            for pos, char in enumerate(item[start : start + 64])
        )
        for start in range(len(item) - 63)
    ]
    leaks = LeakFinder([item], LeakRule()).leaks(
        [f"0000000000{excerpt}0000000000" for excerpt in excerpts]
    )

    assert sorted(leaks["text"].to_pylist()) == list(range(len(excerpts)))
    assert set(leaks["edits"].to_pylist()) == {6}


def test_match_does_not_cross_document_boundaries():
    item = prose(5, 10)
    assert not LeakFinder([item], LeakRule()).leaks(
        [item[: len(item) // 2], item[len(item) // 2 :]]
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    conn = create_duckdb_connection(sample_dir, "documents", "benchmark")
    expected_ids = conn.execute(
        "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(upper(d.text), upper(b.text))"
    )
    expected_ids = bag(expected_ids.fetchall())
    rows = queries.decontamination(spark, sample_dir).collect()

    assert (len(rows),) == conn.execute("SELECT count(*) FROM documents").fetchone()
    assert (
        bag((row.doc_id,) for row in rows if row.contaminated) == expected_ids
        and expected_ids
    )


def test_benchmark_split_into_blocks_finds_same_leaks_on_edge_cases(spark):
    german_item = prose(7, 30, "de")
    russian_item = prose(8, 30, "ru")
    items = [
        (1, german_item),
        (1, german_item),
        (None, russian_item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    long_text = prose(1, 60_000)
    texts = [
        *edge_case_texts(),
        f"{long_text} {german_item}",
        *[f"😀 {russian_item.upper().replace(' ', ',\n')}"] * 2,
    ]
    docs = with_clashing_columns(documents(spark, texts, [*range(9), None, None]))

    leaks = find_benchmark_leaks(
        docs, with_clashing_columns(benchmark), block_chars=len(german_item)
    ).collect()
    assert bag(row[:2] + row[4:] for row in leaks) == bag(
        [(8, 1, 0, 1.0), *[(None, None, 0, 1.0)] * 2]
    )
    assert [texts[8][row.start : row.end].strip() for row in leaks if row.doc_id] == [
        german_item
    ]
    assert bag(drop_contaminated(docs, benchmark)) == bag(docs.take(8))


@pytest.mark.parametrize(("blocks_per_scan", "scans"), [(32, 1), (4, 3)])
def test_benchmark_blocks_share_corpus_scans(
    spark, settings, monkeypatch, blocks_per_scan, scans
):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCAN", blocks_per_scan)
    monkeypatch.setattr(decontamination, "_HELD_BYTES", 600)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rng = Random(3)
    items = [prose(n, 40)[:79] for n in range(10)]
    texts = [
        f"{prose(100 + n, 9)} {apply_random_edits(items[n % 10], n // 2, rng)}"
        for n in range(40)
    ]
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts).mapInArrow(
        count_rows_read, "doc_id long, text string"
    )
    leaks = bag(
        find_benchmark_leaks(docs, benchmark, block_chars=80).select(
            "doc_id", "item_id", "edits", "coverage"
        )
    )

    assert leaks == bag(find_leaks_brute_force(texts, items, LeakRule()))
    assert len({leak[1] for leak in leaks}) == 10 and rows_read.value == scans * len(
        texts
    )


def test_query_reports_highest_coverage_leak(spark, tmp_path):
    rng = Random(5)
    items = [prose(n, 12) for n in range(3)]
    edited_items = (
        [
            apply_random_edits(item, rng.randrange(20), rng)
            for item in rng.sample(items, n % 3)
        ]
        for n in range(30)
    )
    texts = [
        " ".join([prose(50 + n, 8), *passages])
        for n, passages in enumerate(edited_items)
    ]
    documents(spark, [*texts, None]).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, items).withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    leaks_by_doc = {doc_id: [] for doc_id in range(len(texts) + 1)}
    for doc_id, *leak in find_leaks_brute_force(texts, items, LeakRule()):
        leaks_by_doc[doc_id].append(leak)

    assert {len(doc_leaks) for doc_leaks in leaks_by_doc.values()} == {0, 1, 2}
    assert bag(
        queries.decontamination(spark, str(tmp_path)).drop("start", "end")
    ) == bag(
        (
            doc_id,
            bool(doc_leaks),
            len(doc_leaks),
            *max(doc_leaks, key=lambda leak: leak[2], default=[None] * 3),
        )
        for doc_id, doc_leaks in leaks_by_doc.items()
    )


def test_empty_inputs_produce_no_leaks(spark):
    docs = documents(spark, [prose(1)])
    benchmark = docs.withColumnRenamed("doc_id", "item_id")

    assert find_benchmark_leaks(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_repetitive_texts_and_items_are_aligned_in_bounded_memory():
    items = ["0" * 500, "ab " * 40 + "end"]
    rule = LeakRule()
    texts = ["0" * 150, "x " + "ab " * 30, "0" * 57 + "x"]
    leaks = (
        LeakFinder(items, rule)
        .leaks(texts)
        .select(["text", "item", "edits", "coverage"])
    )
    assert bag(row.values() for row in leaks.to_pylist()) == bag(
        find_leaks_brute_force(texts, items, rule)
    )

    tracemalloc.start()
    (leak,) = LeakFinder(items, rule).leaks(["0" * 200_000]).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (leak["start"], leak["end"], leak["coverage"]) == (
        0,
        200_000,
        1,
    ) and peak_bytes < 100 << 20
