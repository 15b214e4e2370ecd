from itertools import pairwise

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.support import prose, with_clashing_columns
from tests.support.tables import bag

DOC_SCHEMA = "doc_id long, text string, lang string, source string"


def write_corpus(spark, data_dir, rows, benchmark_rows) -> str:
    with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, monkeypatch):
    long_text = prose(100, 30_000)
    benchmark_text = prose(200, 30, "de")
    clean_rows = [
        (n, prose(n, 80, lang), lang, f"src{n}")
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    clean_rows += [(20, long_text, None, None), (None, prose(21), "en", "src1")]
    expected_drops = [
        [(30, None, "en", "src0"), (31, "", None, None), (32, "12 - 34", "de", "src0")],
        [(40, clean_rows[0][1].replace(" ", "\n "), "en", "src3"), clean_rows[1]],
        [(50, f"{long_text.upper()} thing", "en", "src4")],
        [(60, f"{prose(60)} {benchmark_text} {prose(61)}", "en", "src5")],
    ]
    rows = clean_rows + [row for group in expected_drops for row in group]
    results = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: results.append(materialize(df)) or results[-1],
    )

    mix_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    )
    snapshots = [
        bag(rows),
        *[bag(df.select("doc_id", "text", "lang", "source")) for df in results[:-1]],
    ]
    assert [before - after for before, after in pairwise(snapshots)] == list(
        map(bag, expected_drops)
    )
    assert snapshots[-1] == bag(clean_rows)
    assert {df.schema for df in results[:-1]} == {
        spark.read.parquet(f"{tmp_path}/documents.parquet").schema
    }
    assert sum(row.tokens_taken for row in mix_df.collect()) == sum(
        len(row[1].split()) for row in clean_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_output_is_unchanged_after_task_retries(spark, tmp_path, name):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("This task is lost on purpose.")
            yield batch[len(batch) // 2 :]

    rows = [
        (n, prose(n % 30, 80, lang), lang, f"src{n % 20}")
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*rows, (40, None, "en", "src0")], [(1, rows[0][1])]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = docs_df.select("doc_id", "text", "lang", "source")

    retried_df = corpus_pipeline.materialize(
        stage(spark, docs_df.mapInArrow(fail_first_attempt, DOC_SCHEMA), data_dir)
    )
    assert bag(retried_df) == bag(stage(spark, docs_df, data_dir)) != bag(docs_df)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
