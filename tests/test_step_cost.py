"""Tests that the steps of a full extract prune history to the open entries without changing the results."""

from random import Random

import pytest
from tests.support.tables import connect
from unitledger.operators.pruning import MAX_RANGES, KeyRanges
from unitledger.plans.orders import jobs as orders
from unitledger.sources import tables


@pytest.fixture
def long_history(monkeypatch, history_dir) -> str:
    monkeypatch.setattr(tables, "SHORT_HISTORY_BYTES", 0)
    return history_dir


@pytest.mark.parametrize("as_key", [int, "S{:05d}".format], ids=["numbers", "texts"])
def test_spanning_ranges_cover_all_spans_and_prune_gaps(spark, as_key):
    rng = Random(0)
    starts = [*rng.sample(range(1000), 40), *rng.sample(range(8000, 9000), 40)]
    spans = [
        *((start, start + rng.randrange(30)) for start in starts),
        (100, 2500),
        (6000, 5000),
    ]
    key_spans = [
        *((as_key(low), as_key(high)) for low, high in spans),
        (as_key(4000), None),
        (None, as_key(4000)),
    ]
    spans_df = spark.createDataFrame(key_spans, ["low", "high"])
    keys_df = spark.createDataFrame(
        [(n, as_key(n)) for n in range(10_000)], ["n", "key"]
    )

    ranges = KeyRanges.spanning(spans_df, "low", "high")

    retained = {row.n for row in ranges.prune(keys_df, "key").collect()}
    assert {
        n for low, high in spans for n in range(low, high + 1)
    } <= retained and retained.isdisjoint(range(2501, 8000))
    endpoints = [endpoint for pair in ranges.bounds for endpoint in pair]
    assert len(ranges.bounds) <= MAX_RANGES and endpoints == sorted(endpoints)
    assert (
        KeyRanges.spanning(spans_df.where("false"), "low", "high")
        .prune(keys_df, "key")
        .isEmpty()
    )
