"""Channel linking, inventory and sell-through queries over a data directory. Writes go to a trial workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unitledger.operators.picks import aggregate_by_key
from unitledger.plans.channel import (
    audits,
    inventory,
    jobs,
    linking,
    pool,
    sell_through,
)
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import Workspace

ROLLFORWARD_DATE_RANGE = (date(2024, 1, 1), date(2025, 6, 30))
LAG_TRAINING_END = date(2025, 1, 1)


def ending_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distributor stock not yet resold, consumed by a co-term or credited, and register it as a temp view."""
    stock = inventory.ending_inventory(Tables.load(spark, data_dir)).select(
        "source",
        "source_id",
        "account_id",
        "invoice_line_id",
        "unit_ref",
        "item_id",
        "po_number",
        "serial_number",
        "invoice_number",
        "invoice_date",
        "quantity",
        "net_price",
        "ext_net_price",
        "ext_cost",
    )
    stock.createOrReplaceTempView("ending_inventory")
    return stock


def ending_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ending inventory report for accounting, with customer, order, item, list price and end customer."""
    return inventory.build_inventory_report(Tables.load(spark, data_dir))


def channel_inventory_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's unsold stock by product family and age, to spot slow-moving stock and return risk."""
    return inventory.compute_inventory_aging(Tables.load(spark, data_dir))


def channel_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's monthly rollforward: opening, received, resold, returned and closing units."""
    return inventory.compute_rollforward(
        Tables.load(spark, data_dir), *ROLLFORWARD_DATE_RANGE
    )


def channel_unit_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipped units and opening stock that resale lines can link to, with their state flags."""
    tables = Tables.load(spark, data_dir)
    return pool.with_credited_flag(
        pool.with_resale_state(pool.build_unit_pool(tables), tables), tables
    ).select(
        "source",
        "source_id",
        "unit_ref",
        "doc",
        "party_id",
        "account_id",
        "item_id",
        "serial_number",
        "po_number",
        "unit_date",
        "sold",
        "returned",
        "credited",
    )


def pos_link_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link resales and returns of serialized products to exactly one unit by serial number."""
    return _load_and_link(spark, data_dir, "SERIAL").select(
        "resale_line_id", "link_ref", "link_doc"
    )


def pos_link_by_po(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link resales and returns of non-serialized products FIFO, by exact purchase order and then by fallback tiers."""
    return _load_and_link(spark, data_dir, "PO").select(
        "resale_line_id", "tier", "link_ref", "link_doc"
    )


def pos_link_coterm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link co-term resales to a whole purchase order of service units, consuming each purchase order once."""
    return _load_and_link(spark, data_dir, "COTERM").select(
        "resale_line_id", "source", "link_ref", "link_doc"
    )


def pos_link_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every pending resale line and return the updated resale table with each line's outcome."""
    ws = Workspace.trial(spark, data_dir)
    outcomes = jobs.link_lines(ws).select("resale_line_id", "outcome")
    return ws.tables.resale_lines.join(outcomes, "resale_line_id", "left").selectExpr(
        "resale_line_id",
        "resale_batch_id",
        "link_ref",
        "link_doc",
        "coalesce(outcome, 'UNTOUCHED') AS outcome",
    )


def pos_delink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the links of each distributor's latest batch and return the updated resale table."""
    ws = Workspace.trial(spark, data_dir)
    reported_lines = ws.source.resale_lines.where("account_id IS NOT NULL")
    latest_batches = aggregate_by_key(
        reported_lines, ["account_id"], "max(resale_batch_id) AS resale_batch_id"
    )
    cleared_lines = jobs.delink_batches(ws, latest_batches).selectExpr(
        "resale_line_id", "true AS cleared"
    )
    return ws.tables.resale_lines.join(
        cleared_lines, "resale_line_id", "left"
    ).selectExpr(
        "resale_line_id",
        "resale_batch_id",
        *jobs.LINK_COLUMNS,
        "cleared IS TRUE AS cleared",
    )


def pos_repeated_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers with duplicate resales that are not offset by returns."""
    return sell_through.find_repeated_serials(Tables.load(spark, data_dir))


def sell_through_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel revenue and cost recognised on resale each month, plus deferred and returned amounts."""
    return audits.compute_channel_revenue(Tables.load(spark, data_dir))


def claim_resale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each special-price claim against its resale, to find rebates paid twice or for units never resold."""
    return audits.audit_claims(Tables.load(spark, data_dir))


def partner_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct end customers and resellers per quarter, for each distributor and the channel overall."""
    return sell_through.estimate_partner_reach(Tables.load(spark, data_dir))


def sell_through_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the days from shipment to resale, per distributor."""
    return sell_through.compute_lag_percentiles(Tables.load(spark, data_dir))


def sell_through_lag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lag model on earlier shipments and predict the days to resale for later ones."""
    return jobs.predict_lags(
        Workspace.trial(spark, data_dir), LAG_TRAINING_END
    ).selectExpr(
        "unit_row_id",
        "account_id",
        "item_id",
        "ship_date",
        "lag_days AS actual_days",
        "predicted_days",
    )


def _load_and_link(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    tables = Tables.load(spark, data_dir)
    return linking.link_by_method(tables, tables.resale_lines, method)
