"""Queries that compute order-line attributes from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.plans.lines import hierarchy
from unitledger.plans.lines.attributes import Attribute, enrich
from unitledger.plans.lines.classification import with_unit_tracking
from unitledger.plans.lines.completeness import with_missing_order_values
from unitledger.plans.lines.costing import with_cost
from unitledger.plans.lines.ledger import LEDGER_ACCOUNT_COLUMNS, with_ledger_accounts
from unitledger.plans.lines.parties import (
    with_country_grace,
    with_customer,
    with_end_customer,
    with_payment_terms,
    with_region,
    with_ship_site,
)
from unitledger.plans.lines.pricing import with_exchange_rates, with_list_price
from unitledger.plans.lines.service import (
    with_grace_days,
    with_revenue_flags,
    with_service_class,
)
from unitledger.sources.tables import Tables


def line_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the children of each top-level line: bundle members, linked lines and services attached to either."""
    t = Tables.load(spark, data_dir)
    return hierarchy.get_child_lines(t, t.order_lines)


def line_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's root at any depth, identifying cycles and lines nested too deeply to be extracted."""
    return hierarchy.find_family_roots(Tables.load(spark, data_dir))


def line_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that lack values required for revenue accounting, listing the missing fields."""
    return (
        _load_enriched_lines(spark, data_dir, with_missing_order_values)
        .where("line_category = 'ORDER' AND missing <> ''")
        .selectExpr(
            "line_id", "missing", "regexp_count(missing, ':=:') AS missing_count"
        )
    )


def line_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's list price and its source: the line itself, its price list or a secondary list."""
    return _load_enriched_lines(spark, data_dir, with_list_price).select(
        "line_id", "list_price", "price_source"
    )


def line_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's cost, based on its stock issues, kit components, FIFO cost or return receipt."""
    return _load_enriched_lines(spark, data_dir, with_cost).select(
        "line_id", "cost_basis", "total_cost", "unit_cost"
    )


def line_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked line amounts in ledger currency and US dollars at the booking date's rates."""
    booked_lines = _load_enriched_lines(spark, data_dir, with_exchange_rates).where(
        "booked_flag = 'Y'"
    )
    return booked_lines.select(
        "line_id",
        "ledger_rate",
        "reporting_rate",
        "ledger_amount",
        "usd_amount",
        "rate_missing",
    )


def line_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's revenue, cost, deferred revenue and deferred cost accounts."""
    lines = _load_enriched_lines(spark, data_dir, with_ledger_accounts)
    return lines.selectExpr(
        "line_id", *LEDGER_ACCOUNT_COLUMNS, "accounts_complete AS complete"
    )


def line_service_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's revenue period and whether its service is embedded in a hardware sale."""
    lines = _load_enriched_lines(spark, data_dir, with_service_class)
    return lines.select(
        "line_id", "rule_start", "rule_end", "duration_days", "service_class"
    )


def line_grace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days each service may remain unregistered before revenue recognition starts automatically."""
    return _load_enriched_lines(spark, data_dir, with_grace_days).select(
        "line_id", "grace_days"
    )


def line_country_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general, service and configured (even if inactive) grace periods of each line's bill-to country."""
    return _load_enriched_lines(spark, data_dir, with_country_grace).select(
        "line_id",
        "bill_country",
        "general_grace_days",
        "country_grace_days",
        "listed_grace_days",
    )


def line_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's order class, whether it is a channel sale and whether it is tracked by unit."""
    return _load_enriched_lines(spark, data_dir, with_unit_tracking).select(
        "line_id",
        "order_class",
        "line_source",
        "keeps_dates",
        "is_partner",
        "channel_flag",
        "non_serial",
    )


def line_revenue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's accounting flags, implied-support days and channel-lag days."""
    return _load_enriched_lines(spark, data_dir, with_revenue_flags).select(
        "line_id",
        "software_rule_flag",
        "dual_basis_flag",
        "allocation_flag",
        "support_flag",
        "undelivered_flag",
        "implied_days",
        "lag_days",
    )


def line_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's sold-to, end-customer, bill-to and ship-to details, sales region and payment terms."""
    lines = _load_enriched_lines(
        spark,
        data_dir,
        with_customer,
        with_end_customer,
        with_region,
        with_ship_site,
        with_payment_terms,
    )
    return lines.select(
        "line_id",
        *[f"customer_{field}" for field in ("name", "number", "class")],
        *[
            f"end_customer_{field}"
            for field in ("name", "number", "state", "postal_code")
        ],
        *[
            f"{site}_{field}"
            for site in ("bill", "ship")
            for field in ("country", "state", "territory", "sales_area")
        ],
        "region",
        "prepay_flag",
        "payment_days",
    )


def _load_enriched_lines(
    spark: SparkSession, data_dir: str, *attributes: Attribute
) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return enrich(t.order_lines, t, *attributes)
