"""Test the generic operators against brute-force results on multi-partition inputs."""

import re
from collections import defaultdict
from itertools import accumulate, product
from random import Random

import pytest

from tests.support.tables import bag, physical_plan
from unitledger.operators import graphs, ranges
from unitledger.operators.concurrency import run_concurrently
from unitledger.operators.graphs import (
    connected_components,
    with_connected_group,
    follow_pointers,
)
from unitledger.operators.joins import join_substrings, join_skewed, join_prefixes
from unitledger.operators.merge import update_by_key
from unitledger.operators.numbering import (
    find_first_id_gap,
    assign_sequential_ids,
    rank_by_id,
    rank_within_key,
    with_running_totals,
)
from unitledger.operators.picks import (
    first_row_per_key,
    keep_unique_key_rows,
    aggregate_by_key,
    apply_optional_filters,
)
from unitledger.operators.wildcards import find_candidate_pairs, join_patterns


@pytest.fixture
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def words(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product(alphabet, repeat=length)
    ]


def create_string_df(spark, column_name: str, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def test_sequential_ids_and_running_totals_span_partitions(spark, many_slices):
    rng = Random(1)
    rows = [(key, rng.choice([None, 0, 5, 2**31 - 1])) for key in [*range(500), None]]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key int, weight int")

    assert bag(assign_sequential_ids(df, ["key"], "id", after=10)) == bag(
        (*row, n) for n, row in enumerate(rows, 11)
    )
    totals = accumulate(weight or 0 for _, weight in rows)
    assert bag(with_running_totals(df, ["key"], {"total": "weight"})) == bag(
        (*row, total) for row, total in zip(rows, totals)
    )


def test_hot_key_is_ranked_across_partitions(spark, many_slices):
    rng = Random(2)
    rows = sorted(
        (rng.choice([0, 0, rng.randrange(40)]), n)
        for n in rng.sample(range(-(10**6), 10**6), 900)
    )
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key int, id bigint")
    expected = bag(
        (key, n, sum(k == key and m <= n for k, m in rows)) for key, n in rows
    )

    assert bag(rank_by_id(df, ["key"], "id", "rank")) == expected
    assert bag(rank_within_key(df, ["key"], ["id"], "rank")) == expected


def test_large_range_is_exploded_across_partitions(spark):
    range_end = 5 * ranges.CHUNK_ROWS + 1
    df = spark.createDataFrame(
        [("long", range_end), ("one", 1), ("empty", 0), ("unknown", None)],
        "name string, n int",
    )
    exploded_df = ranges.explode_range(df, "1", "n", "i").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    summary_df = aggregate_by_key(
        exploded_df, ["name"], "count(*)", "sum(i)", "count(DISTINCT task) > 1"
    )

    assert bag(summary_df) == bag(
        [
            ("long", range_end, range_end * (range_end + 1) // 2, True),
            ("one", 1, 1, False),
        ]
    )


def test_range_join_matches_strings_within_inclusive_bounds(spark, many_slices):
    rng = Random(3)
    texts = words("aB 😀", 3)
    points = [(rng.randrange(2), rng.choice(texts)) for _ in range(120)]
    intervals = [
        (rng.randrange(3), rng.choice([*texts, None]), rng.choice(texts))
        for _ in range(80)
    ] * 2
    joined_df = ranges.join_ranges(
        spark.createDataFrame(intervals, "key int, low string, high string"),
        "low",
        "high",
        spark.createDataFrame(points, "key int, point string"),
        "point",
        ["key"],
    )
    expected = {
        (key, low, high, point)
        for key, low, high in intervals
        for point_key, point in points
        if point_key == key and low is not None and low <= point <= high
    }
    assert bag(joined_df.drop("ordinal")) == bag(expected)
    assert "Broadcast" not in physical_plan(joined_df)


def test_pattern_join_returns_each_match_once(spark):
    long_text = "ab" * 30
    patterns = [
        *words("ab%_", 4),
        "%aba%",
        "_ab%",
        ".",
        "\\%",
        "😀_",
        "a%\n",
        f"{long_text}%",
        f"%{long_text}%",
        f"%{long_text}",
    ]
    texts = [
        *words("ab", 5),
        ".",
        "\\a",
        "%",
        "😀😀",
        "a\n\n",
        long_text,
        f"x{long_text}x",
        f"{long_text[:-1]}x",
    ]
    expected = [
        (t, p)
        for p in patterns
        for t in texts
        if re.fullmatch(re.escape(p).replace("%", ".*").replace("_", "."), t, re.S)
    ]

    joined_df = join_patterns(
        create_string_df(spark, "pattern", patterns * 2),
        create_string_df(spark, "text", texts),
        "text",
    )
    assert bag(joined_df.select("text", "pattern")) == bag(set(expected))


def test_patterns_with_common_prefix_select_candidates_by_rarest_substring(spark):
    texts_df = create_string_df(
        spark, "text", [f"FG100D-0000-K{n:04}Z-7" for n in range(5000)]
    )
    patterns_df = create_string_df(
        spark, "pattern", [f"FG100D%0000%K{n:04}%" for n in range(500)]
    )

    assert find_candidate_pairs(patterns_df, texts_df, "text").count() == 500


def test_new_ids_start_in_first_large_enough_gap(spark):
    base = 3 * 10**18
    used_ids_df = spark.createDataFrame(
        [(base + n,) for n in (-5, 2, 2, 5, 6, 10, 13)] + [(2**63 - 1,), (None,)],
        "n long",
    )

    assert [
        find_first_id_gap(used_ids_df, base, count) - base for count in (0, 1, 2, 3, 4)
    ] == [0, 0, 2, 6, 13]


def test_prefix_and_substring_joins_treat_wildcards_as_literals(spark):
    texts = words("a_%", 4)
    substrings = [*words("a_%", 2), "a_%a", "aaaaa"]
    texts_df = create_string_df(spark, "text", [*texts, None]).selectExpr(
        "1 AS key", "text"
    )
    substrings_df = create_string_df(spark, "part", substrings)

    prefix_matches_df = join_prefixes(
        texts_df, "text", substrings_df.selectExpr("1 AS key", "part"), "part", ["key"]
    )
    assert bag(prefix_matches_df.select("text", "part")) == bag(
        (t, p) for t in texts for p in substrings if t.startswith(p)
    )
    substring_matches_df = join_substrings(texts_df, "text", substrings_df, "part")
    assert bag(substring_matches_df.select("text", "part")) == bag(
        (t, p) for t in texts for p in substrings if p in t
    )


def test_join_to_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 20 = 0, id, 1) AS key", "id"
    )
    joined_df = join_skewed(
        skewed_df, aggregate_by_key(skewed_df, ["key"], "count(*) AS n"), ["key"]
    ).selectExpr("count(n)", "sum(id)")

    assert joined_df.collect()[0][0] == 200_000
    assert "skew=true" in physical_plan(joined_df)


def test_follow_pointers_resolves_deep_chains_and_detects_cycles(spark):
    chain = [(0, None), *[(n, n - 1) for n in range(1, 150)]]
    cycle_with_tail = [(200, 201), (201, 202), (202, 200), (203, 202)]
    roots_df = follow_pointers(
        spark.createDataFrame(chain + cycle_with_tail, "node bigint, parent bigint")
    )

    assert bag(roots_df) == bag(
        [*[(n, 0, n) for n, _ in chain], *[(n, None, None) for n, _ in cycle_with_tail]]
    )


def test_groups_merge_through_shared_links(spark):
    members = [
        (5, "a"),
        (2, "a"),
        (2, "b"),
        (9, "b"),
        (9, "c"),
        (1, "c"),
        (7, "d"),
        (8, "d"),
        (3, "e"),
    ]
    grouped_df = with_connected_group(
        spark.createDataFrame(members, "node int, link string"), "node", "link"
    )

    assert dict(grouped_df.select("node", "group").collect()) == {
        1: 1,
        2: 1,
        5: 1,
        9: 1,
        7: 7,
        8: 7,
        3: 3,
    }


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    chain = Random(0).sample(range(1, 200), 199)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (-3, -4), (-4, -3), (0, 0)], "one long, other long"
    )
    iterations = []
    monkeypatch.setattr(
        graphs,
        "follow_pointers",
        lambda pointers: iterations.append(1) or follow_pointers(pointers),
    )

    assert bag(connected_components(edges_df)) == bag(
        [*[(node, 1) for node in chain], (-3, -4), (-4, -4)]
    )
    assert len(iterations) <= 7


def allocate_sequentially(
    offers: list[tuple], requests: list[tuple], releases: list[tuple]
) -> list[tuple]:
    available_units, allocations = {
        unit for _, _, unit, _, is_available, _ in offers if is_available
    }, []
    units_by_queue = defaultdict(list)
    ambiguous_units = defaultdict(list)
    for _, queue, unit, _, _, ambiguity_count in sorted(
        offers, key=lambda offer: offer[3]
    ):
        units_by_queue[queue].append(unit)
        ambiguous_units[queue] += [unit] * ambiguity_count
    for _, unit, *request in sorted(
        [
            *releases,
            *[(sequence_number, None, *rest) for _, sequence_number, *rest in requests],
        ]
    ):
        available_units.add(unit)
        request_id, queues, consumes_unit = request or (None, [], False)
        for priority, queue in enumerate(queues):
            candidate = next(
                filter(available_units.__contains__, units_by_queue[queue]), None
            )
            if (
                candidate
                and sum(unit in available_units for unit in ambiguous_units[queue]) <= 1
            ):
                allocations.append((request_id, priority, queue, candidate))
                available_units -= {candidate} if consumes_unit else set()
                break
    return allocations


def generate_random_groups(seed: int) -> tuple[list[tuple], list[tuple], list[tuple]]:
    rng = Random(seed)
    offers = []
    requests = []
    releases = []
    sequence_numbers = iter(rng.sample(range(9000), 9000))
    for group in range(600):
        queues = [f"{group}{suffix}" for suffix in "abc"]
        ambiguity_counts = rng.choice([[0], [0], [1, 1, 1, 2]])
        for queue in queues:
            for unit in rng.sample(range(group * 8, group * 8 + 9), rng.randrange(4)):
                offers.append(
                    (
                        str(group),
                        queue,
                        str(unit),
                        next(sequence_numbers),
                        unit % 5 > 0,
                        rng.choice(ambiguity_counts),
                    )
                )
        for _ in range(rng.randrange(5)):
            requests.append(
                (
                    str(group),
                    next(sequence_numbers),
                    len(requests),
                    rng.sample([*queues, None], 2),
                    rng.random() < 0.8,
                )
            )
        if rng.random() < 0.1:
            releases.append((next(sequence_numbers), str(group * 8 + rng.randrange(8))))
    return offers, requests, releases


def test_row_selection_preserves_nulls_and_drops_ambiguous_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, "late"), ("b", 3, "alone")],
        "key string, id int, value string",
    )

    assert bag(first_row_per_key(df, ["key"], "id", ["value"])) == bag(
        [("a", None), ("b", "alone")]
    )
    assert bag(keep_unique_key_rows(df, ["key"], ["value"])) == bag([("b", "alone")])
    assert [
        apply_optional_filters(df, key=None, id=ids).count()
        for ids in (None, 1, [1, 3], [], df.limit(1))
    ] == [3, 1, 2, 0, 1]


def test_update_by_key_can_set_null_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "old", "kept"), (2, "old", "kept")], "id int, a string, b string"
    )
    updates_df = spark.createDataFrame(
        [(1, None, "ignored"), (3, "new", "ignored")], target_df.schema
    )

    assert bag(update_by_key(target_df, updates_df, ["id"], ["a"])) == bag(
        [(1, None, "kept"), (2, "old", "kept")]
    )


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
