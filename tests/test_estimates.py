"""Test approximate and predictive queries against exact results and held-out data."""

from collections import defaultdict
from datetime import date
from random import Random
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel

from tests.support.tables import bag, query_expected_rows, write_tables
from unitledger import Tables
from unitledger.plans.channel import jobs, lag_model, queries
from unitledger.plans.pos import suggestions


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_reach_estimates_close(spark, data_dir: str) -> None:
    exact = {
        row[:3]: row[3:] for row in query_expected_rows(data_dir, "exact_partner_reach")
    }
    estimated = {
        row[:3]: row[3:] for row in bag(queries.partner_reach_estimate(spark, data_dir))
    }

    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.03)


def test_reach_estimate_approximates_distinct_counts(spark, data_dir):
    assert_reach_estimates_close(spark, data_dir)


def test_reach_estimate_is_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    sale = {"status": "CLOSED", "quantity": 1, "sale_date": date(2025, 1, 1)}
    lines = [
        {**sale, "account_id": n % 3, "end_customer": f"made-up customer {n % 100_000}"}
        for n in range(150_000)
    ]
    assert_reach_estimates_close(spark, write_tables(tmp_path, resale_lines=lines))


def test_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    lags_by_account = defaultdict(list)
    for _, account, _, _, lag in query_expected_rows(data_dir, "sell_through_lags"):
        if lag is not None:
            lags_by_account[account].append(lag)
    estimated = queries.sell_through_lag_quantiles(spark, data_dir).collect()

    assert {row.account_id: row.unit_count for row in estimated} == {
        account: len(lags) for account, lags in lags_by_account.items()
    }
    for account, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in [
                lag
                for rank, lag in enumerate(sorted(lags_by_account[account]), 1)
                if abs(rank - quantile * count) <= 1
            ]


def test_lag_model_beats_median_baseline_on_holdout_and_can_be_reloaded(
    spark, workspace, data_root
):
    data_dir = str(data_root / "sf0.1")
    split_date = queries.LAG_TRAINING_END
    ws = workspace(data_dir)
    predictions_df = jobs.predict_lags(ws, split_date)
    lags = query_expected_rows(data_dir, "sell_through_lags")
    median_lag = median(
        lag for *_, ship_date, lag in lags if ship_date < split_date and lag is not None
    )
    resold_rows = predictions_df.where("lag_days IS NOT NULL").collect()
    (report,) = ws.read(jobs.LAG_MODELS).collect()

    holdout_rows = bag(row for row in lags if row[3] >= split_date)
    assert (
        bag(
            predictions_df.select(
                "unit_row_id", "account_id", "item_id", "ship_date", "lag_days"
            )
        )
        == holdout_rows
    )
    assert report.constant_error == pytest.approx(
        mean(abs(row.lag_days - median_lag) for row in resold_rows)
    )
    assert report.model_error == pytest.approx(
        mean(abs(row.lag_days - row.predicted_days) for row in resold_rows)
    )
    assert report.model_error < 0.9 * report.constant_error

    features_df = predictions_df.select("unit_row_id", *lag_model.FEATURES)
    rescored_df = lag_model.predict(PipelineModel.load(report.path), features_df)
    assert bag(rescored_df) == bag(predictions_df.select(rescored_df.columns))


@pytest.mark.parametrize(("lags", "prediction"), [([], 0), ([-4], 0), ([20, 20], 20)])
def test_lag_model_handles_small_training_sets_and_unseen_categories(
    spark, lags, prediction
):
    schema = "distributor string, family string, category string, lag_days int"
    model = lag_model.fit(
        spark.createDataFrame([("1", "A", "B", lag) for lag in lags], schema)
    )

    assert (
        lag_model.predict(model, spark.createDataFrame([("2", "?", "B", None)], schema))
        .first()
        .predicted_days
        == prediction
    )


def test_suggestions_recover_products_from_unseen_typos(spark, sample_dir):
    tables = Tables.load(spark, sample_dir)
    rng = Random(0)
    # Corrupt each item number by replacing one character and changing its separators and case.
    ground_truth = {}
    for item_id, item_number in rng.sample(
        sorted(tables.products.select("item_id", "item_number").collect()), 300
    ):
        position = rng.randrange(len(item_number))
        ground_truth[
            f"{item_number[:position]}j{item_number[position + 1:]}".replace(
                "-", " "
            ).lower()
        ] = item_id
    serial_number, serial_item_id = (
        tables.install_base.groupBy("serial_number")
        .agg({"item_id": "min"})
        .dropna()
        .orderBy("serial_number")
        .first()
    )
    item_id, item_number = max(
        tables.products.select("item_id", "item_number").collect(),
        key=lambda row: (len(row[1]), row),
    )
    double_typo = f"{item_number[0]}jj{item_number[1:]}"
    input_df = spark.createDataFrame(
        [
            *[(text, None) for text in (*ground_truth, double_typo, "?")],
            ("the box", serial_number),
        ],
        "item_number string, serial_number string",
    )

    suggested = suggestions.suggest_items(tables, input_df).collect()
    hit_ranks = [
        row.suggestion_rank
        for row in suggested
        if ground_truth.get(row.item_text) == row.item_id
    ]
    assert len(hit_ranks) > 0.9 * len(ground_truth)
    assert hit_ranks.count(1) > 0.7 * len(ground_truth)
    top_suggestions = {
        row.item_text: (row.item_id, row.evidence)
        for row in suggested
        if row.suggestion_rank in (1, None)
    }
    assert [top_suggestions[text] for text in ("the box", double_typo, "?")] == [
        (serial_item_id, "SERIAL"),
        (item_id, "LIKENESS"),
        (None, None),
    ]
    assert max(row.suggestion_rank or 0 for row in suggested) > 3
