"""Pipeline steps that maintain resale line links and train the lag model on them.

``batches`` is a list of resale batch ids, or a DataFrame with a ``resale_batch_id`` column.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.picks import aggregate_by_key, apply_optional_filters
from unitledger.plans.channel import lag_model, linking, sell_through
from unitledger.sources.scratch import materialize
from unitledger.sources.store import Table
from unitledger.sources.workspace import RESALE_LINES, Workspace, step

LINK_COLUMNS = ("link_doc", "link_ref", "link_message")
LINK_COUNTS = Table(
    "link_counts",
    "run_id bigint, resale_batch_id bigint, linked bigint, rejected bigint",
)
LAG_MODELS = Table(
    "lag_models",
    "run_id bigint, path string, resold_units bigint, model_error double, constant_days double, constant_error double",
)


@step
def link_lines(
    ws: Workspace, batches: DataFrame | list[int] | None = None
) -> DataFrame:
    """Link pending lines in the given batches (all by default), log the counts and return the changed lines."""
    tables = ws.tables
    lines = apply_optional_filters(tables.resale_lines, resale_batch_id=batches)
    changes = ws.update(
        RESALE_LINES, linking.compute_link_changes(tables, lines), LINK_COLUMNS
    )
    counts = aggregate_by_key(
        changes.where("was_pending"),
        ["resale_batch_id"],
        "count_if(outcome <> 'REJECTED') AS linked",
        "count_if(outcome = 'REJECTED') AS rejected",
    )
    ws.append(LINK_COUNTS, ws.stamp(counts))
    return changes


@step
def delink_batches(ws: Workspace, batches: DataFrame | list[int]) -> DataFrame:
    """Clear the links of the batches' processed lines so they can be relinked, and return the cleared lines."""
    linked_lines = ws.tables.resale_lines.where(
        f"status = 'PROCESSED' AND coalesce({', '.join(LINK_COLUMNS)}) IS NOT NULL"
    )
    cleared_lines = apply_optional_filters(
        linked_lines, resale_batch_id=batches
    ).selectExpr(
        "resale_line_id", *[f"string(NULL) AS {column}" for column in LINK_COLUMNS]
    )
    return ws.update(RESALE_LINES, cleared_lines)


@step
def predict_lags(ws: Workspace, training_end: date) -> DataFrame:
    """Fit the lag model on shipments before ``training_end`` and return predictions for those on or after it.

    The saved model can be read with ``PipelineModel.load``; ``LAG_MODELS`` records its path and error metrics.
    """
    tables = ws.tables
    units = materialize(
        lag_model.with_features(sell_through.compute_unit_lags(tables), tables)
    )
    training_data = units.where(
        f"ship_date < DATE '{training_end}' AND lag_days IS NOT NULL"
    )
    model = lag_model.fit(training_data)
    model_path = f"{ws.store.root}/models/lag_{uuid4().hex}"
    model.save(model_path)
    predictions = ws.save(
        lag_model.predict(model, units.where(f"ship_date >= DATE '{training_end}'"))
    )
    ws.append(
        LAG_MODELS,
        ws.stamp(
            lag_model.compute_model_errors(training_data, predictions).withColumn(
                "path", F.lit(model_path)
            )
        ),
    )
    return predictions
