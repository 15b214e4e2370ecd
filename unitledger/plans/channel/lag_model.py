"""Regression model for sell-through lag: the days from shipment to a distributor until resale.

Distributor, product family and product category each have a multiplicative effect on the lag, so
the model is a ridge regression on its logarithm. This approximates the median lag, which
minimises the absolute error. Feature values unseen in training have no effect.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from unitledger.operators.picks import aggregate_by_key
from unitledger.plans import masters
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables

FEATURES = ["distributor", "family", "category"]

# Regularisation strength as a pseudo-count: each factor shrinks towards 1 as if about this many units showed no effect.
PRIOR_UNITS = 2.0


def with_features(units: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``FEATURES`` columns, all known at shipment, to units with ``account_id`` and ``item_id``."""
    products = masters.products(
        tables, "item_id", "product_family AS family", "product_category AS category"
    )
    enriched_units = units.join(products, "item_id", "left").selectExpr(
        "*", "string(account_id) AS distributor"
    )
    return enriched_units.fillna("?", FEATURES)


def fit(training_data: DataFrame) -> PipelineModel:
    """Fit the model on units with features and ``lag_days``. If the input is empty, the model predicts 0.

    Labels are first averaged per feature combination using decimal arithmetic. The regression then
    trains on one weighted row per combination, whose label does not depend on input row order.
    """
    feature_groups = materialize(
        aggregate_by_key(
            training_data,
            FEATURES,
            "count(*) AS units",
            "double(avg(CAST(log1p(greatest(lag_days, 0)) AS decimal(12,9)))) AS label",
        )
    )
    unit_count = feature_groups.selectExpr("sum(units)").first()[0]
    if not unit_count:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    index_cols = [f"{name}_index" for name in FEATURES]
    vector_cols = [f"{name}_vector" for name in FEATURES]
    stages = [
        StringIndexer(
            inputCols=FEATURES,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LinearRegression(
            weightCol="units", regParam=PRIOR_UNITS / unit_count, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(feature_groups)


def predict(model: PipelineModel, units: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to units with features."""
    return model.transform(units).selectExpr(
        *units.columns, "round(greatest(expm1(prediction), 0), 2) AS predicted_days"
    )


def compute_model_errors(training_data: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error on resold units for the model and for a training-median baseline."""
    median_lag = training_data.selectExpr("coalesce(median(lag_days), 0)").first()[0]
    return predictions.selectExpr(
        "count(lag_days) AS resold_units",
        "avg(abs(lag_days - predicted_days)) AS model_error",
        f"{median_lag}D AS constant_days",
        f"avg(abs(lag_days - {median_lag}D)) AS constant_error",
    )
