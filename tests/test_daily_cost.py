"""Test that incremental runs scan and shuffle the day's changes rather than the full history."""

import re
from random import Random

import pytest
from tests.support.reads import recorded
from tests.support.stops import run_with_commit_failures
from tests.support.tables import bag, physical_plan
from unitledger.operators.pruning import MAX_RANGES, KeyRanges
from unitledger.plans.orders import jobs as orders
from unitledger.sources.store import Table
from unitledger.sources.workspace import step

STOCK = Table("stock", "id bigint, day bigint, units int", ("id",), "day")
HISTORY = 20_000


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [5, 5, -(2**63), 2**63 - 1],
        [*range(3000), *Random(0).sample(range(10**12), 20)],
    ],
    ids=len,
)
def test_integer_ranges_cover_keys_tightly_within_max_ranges(spark, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    non_null_keys = [(key,) for key in keys if key is not None]

    ranges = KeyRanges.of(keys_df, "key")

    assert bag(ranges.prune(keys_df, "key")) == bag(non_null_keys)
    assert len(ranges.bounds) <= MAX_RANGES and sum(
        high - low + 1 for low, high in ranges.bounds
    ) == len(set(non_null_keys))


@pytest.mark.parametrize(
    "keys",
    [
        [None],
        [
            "",
            "",
            "it's",
            "back\\slash",
            "${x}",
            "{}",
            "Müller",
            "\uffff",
            "😀",
            "z" * 5000,
        ],
        [
            *(f"SC{n:06d}" for n in range(500_000, 503_000)),
            "SC000007",
            "SC900000",
            "W1",
        ],
        [*("long" * 9 + str(n) for n in range(2000)), "SC1"],
    ],
    ids=len,
)
def test_string_ranges_cover_all_keys_and_prune_distant_values(spark, keys):
    keys_df, out_of_range_df = (
        spark.createDataFrame([(key,) for key in values], "key string")
        for values in (keys, ["SC300000", "T"])
    )

    ranges = KeyRanges.of(keys_df, "key")

    assert bag(ranges.prune(keys_df.union(out_of_range_df), "key")) == bag(
        (key,) for key in keys if key is not None
    )
    assert len(ranges.bounds) <= MAX_RANGES


def test_bucketed_table_merges_changes_without_shuffle_and_prunes_partitions(
    spark, settings, workspace, tangled_dir, tmp_path, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    workspace(tangled_dir).append(
        STOCK,
        spark.range(800).selectExpr("id", "nullif(id DIV 10, 7) AS day", "0 AS units"),
    )
    organize_step = step(lambda ws: ws.organize(STOCK, partitions=8, buckets=2))
    with monkeypatch.context() as patch:
        assert (
            run_with_commit_failures(
                patch, "store", lambda: organize_step(workspace(tangled_dir))
            )
            == 1
        )
    for (table_name,) in (
        spark.sql("SHOW TABLES LIKE 'unitledger_*'").select("tableName").collect()
    ):
        spark.sql(f"DROP TABLE {table_name}")

    ws = workspace(tangled_dir)
    ws.append(STOCK, spark.sql("SELECT 800L AS id, 50L AS day, 1 AS units"))
    ws.update(STOCK, spark.createDataFrame([(500, 2), (800, 3)], "id long, units int"))
    ws.upsert(STOCK, spark.sql("SELECT 3L AS id, 50L AS day, 4 AS units"))

    expected = {n: (n, None if n // 10 == 7 else n // 10, 0) for n in range(800)}
    expected |= {500: (500, 50, 2), 800: (800, 50, 3), 3: (3, 50, 4)}
    assert bag(ws.read(STOCK)) == bag(expected.values())
    scan_ancestors = get_ancestor_operators(
        physical_plan(ws.read(STOCK)), "Bucketed: true"
    )
    assert (
        scan_ancestors.count("SortMergeJoin") == 2 and "Exchange" not in scan_ancestors
    )
    with recorded(spark, tmp_path) as metrics:
        assert bag(ws.read(STOCK, KeyRanges(((50, 50),)))) == bag(
            row for row in expected.values() if row[1] == 50
        )
    assert 2 <= metrics.files("stock") < 10


def get_ancestor_operators(plan: str, leaf: str) -> list[str]:
    depth, ancestors = None, []
    for line in reversed(plan[: plan.index(leaf)].split("\n")):
        operator = re.search(r"\w+", line)
        if depth is None or operator.start() < depth:
            depth = operator.start()
            ancestors = [*ancestors, operator[0]]
    return ancestors
