"""Derive revenue recognition periods and registration grace periods for service lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.dates import parse_text_date
from unitledger.functions.text import to_yn_flag
from unitledger.operators.joins import flag_matches
from unitledger.operators.picks import select_distinct_keys, first_row_per_key
from unitledger.plans import masters
from unitledger.plans.lines.attributes import attribute
from unitledger.plans.lines.classification import with_channel, with_order_class
from unitledger.plans.lines.parties import with_bill_site, with_product, with_region
from unitledger.sources.tables import Tables

# Contract and coverage statuses that count as in force and as not terminated, respectively.
IN_FORCE_STATUSES = "('ACTIVE', 'SIGNED')"
NON_TERMINATED_STATUSES = "('ACTIVE', 'SIGNED', 'EXPIRED')"

# Product lines that the customer has to register.
REGISTERED_PRODUCT_LINES = (
    "TIME BASED SOFTWARE (REG)",
    "SAAS SOFTWARE",
    "REGISTERABLE PROFESSIONAL SERVICES",
)

# Product lines that are delivered over time rather than at shipment.
UNDELIVERED_PRODUCT_LINES = (
    "REGISTERABLE PROFESSIONAL SERVICES",
    "SOW PROFESSIONAL SERVICES",
    "TIME BASED SOFTWARE (REG)",
    "TIME BASED SOFTWARE (NONREG)",
    "HARDWARE PCS",
    "SOFTWARE PCS",
    "TRAINING",
)


@attribute("rule_start")
def with_revenue_period(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``rule_start``, ``rule_end`` and ``duration_days`` (inclusive of both dates).

    Time-based services in a bundle often have no service dates. They fall back to the dates
    entered on the line, then to those of the line's first in-force coverage.
    """
    return (
        lines.join(_compute_fallback_periods(t), "line_id", "left")
        .selectExpr(
            "* EXCEPT (fallback_start, fallback_end)",
            "coalesce(service_start, fallback_start) AS rule_start",
            "coalesce(service_end, fallback_end) AS rule_end",
        )
        .withColumn("duration_days", F.expr("datediff(rule_end, rule_start) + 1"))
    )


@attribute("with_hardware")
def with_hardware_flag(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``with_hardware``, which is true if the line's order has hardware under the same line number."""
    hardware_items = masters.products(
        t, "item_id", where="product_category = 'HARDWARE'"
    )
    hardware_line_keys = select_distinct_keys(
        t.order_lines.join(hardware_items, "item_id", "left_semi"),
        "order_number",
        "line_number",
    )
    return flag_matches(lines, hardware_line_keys, "with_hardware")


@attribute("service_class", needs=(with_revenue_period, with_hardware_flag))
def with_service_class(lines: DataFrame, t: Tables) -> DataFrame:
    """Classify lines with a revenue period by category, prefixed ``E_`` (with hardware) or ``S_`` (stand-alone)."""
    service_class_sql = (
        "concat(IF(with_hardware, 'E_', 'S_'), coalesce(product_category, ''))"
    )
    return (
        with_product(lines, t)
        .withColumn(
            "service_class",
            F.expr(f"IF(rule_start IS NULL, NULL, {service_class_sql})"),
        )
        .drop("with_hardware")
    )


@attribute("grace_days", needs=(with_service_class, with_order_class, with_region))
def with_grace_days(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the days a service may remain unregistered before revenue recognition starts automatically."""
    embedded_grace = masters.select_lookup(
        t,
        "EMBEDDED_GRACE",
        "lookup_code AS grace_code",
        "coalesce(number1, 0) AS embedded_days",
    )
    days_to_auto_start_sql = """CASE
        WHEN auto_start IS NULL THEN 0
        WHEN service_start IS NOT NULL THEN datediff(auto_start, service_start)
        WHEN alt_start_text IS NOT NULL THEN coalesce(datediff(auto_start, alt_start), 0)
    END"""
    grace_days_sql = f"""CASE
        WHEN line_source = 'AUTO REGISTERED' OR rule_start IS NULL OR service_class = 'E_SUPPORT' THEN 0
        WHEN service_class IN ('S_SUPPORT', 'S_SUBSCRIPTION') THEN country_grace_days
        WHEN service_class = 'E_SUBSCRIPTION' THEN IF(auto_start_text IS NULL, embedded_days, {days_to_auto_start_sql})
        WHEN product_line IN {REGISTERED_PRODUCT_LINES} THEN country_grace_days
        ELSE 0
    END"""
    return (
        lines.join(
            embedded_grace,
            F.expr("concat(order_type, '|', bill_sales_area) = grace_code"),
            "left",
        )
        .withColumns(
            {
                "auto_start": parse_text_date("auto_start_text"),
                "alt_start": parse_text_date("alt_start_text"),
            }
        )
        .withColumn("grace_days", F.expr(grace_days_sql))
        .drop("grace_code", "embedded_days", "auto_start", "alt_start")
    )


@attribute("support_flag", needs=(with_service_class, with_channel, with_bill_site))
def with_revenue_flags(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the product's accounting flags and, for embedded support, the implied-support and channel-lag days."""
    code_sql_by_column = {
        "implied_days": "IF(bill_country IN ('US', 'CA'), 'US_CA', 'OTHER')",
        "lag_days": "IF(is_partner, 'LAG', NULL)",
    }
    for days_column, code_sql in code_sql_by_column.items():
        lookup = masters.select_lookup(
            t, "IMPLIED_SUPPORT", "lookup_code", f"number1 AS {days_column}", live=True
        )
        join_condition = F.expr(
            f"service_class = 'E_SUPPORT' AND {code_sql} = lookup_code"
        )
        lines = lines.join(lookup, join_condition, "left").drop("lookup_code")
    return lines.withColumns(
        {
            "software_rule_flag": to_yn_flag(
                "fair_value_basis IS DISTINCT FROM 'BESP'"
            ),
            "dual_basis_flag": to_yn_flag("upper(fair_value_basis) = 'BESP OR VSOE'"),
            "allocation_flag": to_yn_flag(
                "product_line IS DISTINCT FROM 'NON-ALLOCATED ITEMS'"
            ),
            "support_flag": to_yn_flag(
                "product_category IN ('SUPPORT', 'SUBSCRIPTION', 'SERVICE BUNDLE')"
            ),
            "undelivered_flag": to_yn_flag(
                f"product_line IN {UNDELIVERED_PRODUCT_LINES}"
            ),
        }
    )


def join_first_coverage(lines: DataFrame, t: Tables, *extra_columns: str) -> DataFrame:
    """Add ``extra_columns`` and the revenue period of each line's first in-force coverage, preferring entered dates."""
    in_force_coverages = t.install_base.where(
        f"cover_status IN {IN_FORCE_STATUSES}"
    ).withColumns(
        {"line_id": F.col("service_line_id"), "item_id": F.col("service_item_id")}
    )
    columns = [
        *extra_columns,
        "start_date",
        "end_date",
        "rule_start_text",
        "rule_end_text",
    ]
    first_coverages = first_row_per_key(
        in_force_coverages, ["line_id", "item_id"], "record_id", columns
    )
    return lines.join(first_coverages, ["line_id", "item_id"], "left").withColumns(
        {
            "rule_start": F.coalesce(parse_text_date("rule_start_text"), "start_date"),
            "rule_end": F.coalesce(parse_text_date("rule_end_text"), "end_date"),
        }
    )


def _compute_fallback_periods(t: Tables) -> DataFrame:
    """Compute fallback periods only for the few lines that need them, because parsing text dates is expensive."""
    undated_lines = t.order_lines.where(
        "line_kind = 'INCLUDED' AND uom <> 'EA' AND (service_start IS NULL OR service_end IS NULL)"
    )
    return join_first_coverage(undated_lines, t).select(
        "line_id",
        F.coalesce(parse_text_date("alt_start_text"), "rule_start").alias(
            "fallback_start"
        ),
        F.coalesce(parse_text_date("alt_end_text"), "rule_end").alias("fallback_end"),
    )
