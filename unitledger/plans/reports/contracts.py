"""Service contract reports: dates, registrations and contract count mismatches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.dates import is_in_date_range, parse_text_date
from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.events.registrations import IS_REGISTRATION, with_coverage_dates
from unitledger.plans.lines.classification import IS_COTERM
from unitledger.plans.lines.service import (
    IN_FORCE_STATUSES,
    join_first_coverage,
    with_service_class,
)
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables

# Service items with this item number prefix are excluded from the registration report.
EXCLUDED_ITEMS = "SVX"

# The revenue system's code for the contingency "not yet registered".
REGISTRATION_CONTINGENCY = 10001

# The service classes for which contracts are issued.
CONTRACT_CLASSES = (
    "E_SUPPORT",
    "E_SUBSCRIPTION",
    "S_SUPPORT",
    "S_SUBSCRIPTION",
    "S_SOFTWARE",
    "S_PROFESSIONAL SERVICE",
)

# Maps each registration report column to its header in the output file.
REGISTRATION_HEADERS = {
    "customer": "Sold To Customer",
    "order_number": "Order Number",
    "contract_number": "Contract Number",
    "product_category": "Product Category",
    "registered_text": "Registration Date",
    "rule_start_text": "Revenue Start Date",
    "rule_end_text": "Revenue End Date",
    "start_date": "Contract Start Date",
    "end_date": "Contract End Date",
    "serial_number": "Serial Number",
    "service_class": "Service Type",
    "auto_start_text": "Auto Start Date",
    "child_count": "Child Count",
}


def get_active_contracts(t: Tables) -> DataFrame:
    """Return the first active coverage's dates and the active coverage count for each contract that has one."""
    coverages = t.install_base.where(
        f"contract_number IS NOT NULL AND cover_status IN {IN_FORCE_STATUSES}"
    )
    contracts = aggregate_by_key(
        coverages,
        ["contract_number"],
        "min_by(struct(start_date, end_date, registered_text, rule_start_text, rule_end_text), record_id) AS first",
        "count(*) AS cover_count",
    )
    return with_coverage_dates(
        contracts.selectExpr("contract_number", "first.*", "cover_count")
    ).select(
        "contract_number",
        "start_date",
        "end_date",
        "registration_date",
        "rule_start",
        "rule_end",
        "cover_count",
    )


def get_service_line_dates(t: Tables) -> DataFrame:
    """Return the revenue start, revenue end and auto-start dates of each order line's first active coverage.

    Lines without active coverage are excluded. Explicit revenue dates take precedence over the coverage's own dates.
    Auto-registered lines use the coverage start date as their auto-start date.
    """
    auto_start = F.when(
        F.expr("auto_register_flag = 'Y'"), F.col("start_date")
    ).otherwise(parse_text_date("auto_start_text"))
    lines = t.order_lines.select("line_id", "item_id", "auto_register_flag")
    return (
        join_first_coverage(lines, t, "record_id", "contract_number", "auto_start_text")
        .where("record_id IS NOT NULL")
        .select(
            "line_id",
            "contract_number",
            "rule_start",
            "rule_end",
            auto_start.alias("auto_start"),
        )
    )


def registrations(
    t: Tables, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return coverages confirmed by a registration message in the date range, grouping and counting identical rows."""
    messages = t.inbound_feed.where(IS_REGISTRATION).where(
        is_in_date_range("event_at", first_day, last_day)
    )
    group_keys = ["contract_number", "registration_date"]
    event_counts = aggregate_by_key(
        messages.selectExpr("*", "date(event_at) AS registration_date"),
        group_keys,
        "count(DISTINCT event_at) AS times",
    )
    # Using datediff keeps the date out of the join key, so it is parsed only for contracts in the date range.
    coverages = join_skewed(
        t.install_base, event_counts, ["contract_number"], "inner"
    ).where(F.datediff(parse_text_date("registered_text"), "registration_date") == 0)
    coverages = materialize(coverages)
    reported_lines = t.order_lines.where(
        f"NOT startswith(ordered_item, '{EXCLUDED_ITEMS}') AND ({IS_COTERM}) IS NOT TRUE"
    )
    reported_lines = occurring_in(
        reported_lines, coverages.selectExpr("service_line_id AS line_id"), "line_id"
    )
    service_lines = with_service_class(reported_lines, t).selectExpr(
        "line_id AS service_line_id",
        "item_id AS service_item_id",
        "order_number",
        "service_class",
    )
    service_items = masters.products(
        t, "item_id AS service_item_id", "item_number", "product_category"
    )
    report_df = (
        coverages.join(service_lines, ["service_line_id", "service_item_id"], "left")
        .join(service_items, "service_item_id", "left")
        .where(
            f"IF(service_line_id IS NULL, NOT startswith(item_number, '{EXCLUDED_ITEMS}'), order_number IS NOT NULL)"
        )
        .join(masters.get_party_names(t), "party_id", "left")
        .withColumnRenamed("party_name", "customer")
    )
    return aggregate_by_key(
        report_df, list(REGISTRATION_HEADERS)[:-1], "sum(times) AS child_count"
    )


def contract_mismatches(t: Tables) -> DataFrame:
    """Return registered contracts that could replace a held one, for lines whose contract count and quantity differ."""
    hold_keys = ["order_number", "contract_number"]
    holds = t.release_holds.where(f"""deferred_amount > 0 AND invoice_id IS NOT NULL
        AND contingency_code = {REGISTRATION_CONTINGENCY} AND contingency_flag = 'N'""")
    service_lines = with_service_class(t.order_lines, t).where(
        f"service_class IN {CONTRACT_CLASSES}"
    )
    held_units = occurring_in(
        t.order_units.select(*hold_keys, "line_id"), holds, *hold_keys
    )
    held_service_units = join_skewed(
        held_units, service_lines.select("line_id", "quantity"), ["line_id"], "inner"
    )
    held_contracts = aggregate_by_key(
        held_service_units,
        hold_keys,
        "min(line_id) AS service_line_id",
        "min_by(quantity, line_id) AS quantity",
    )
    active_contracts = t.install_base.where(
        f"contract_status IN {IN_FORCE_STATUSES} AND service_line_id IS NOT NULL"
    )
    contract_counts = aggregate_by_key(
        active_contracts, ["service_line_id"], "count(*) AS contract_count"
    )
    mismatches = join_skewed(
        held_contracts, contract_counts, ["service_line_id"], "inner"
    ).where("contract_count <> quantity")
    replacements = active_contracts.where(
        f"cover_status IN {IN_FORCE_STATUSES} AND registered_text IS NOT NULL"
    )
    mismatches = mismatches.withColumnRenamed("contract_number", "old_contract")
    return join_skewed(
        replacements, mismatches, ["service_line_id"], "inner"
    ).selectExpr(
        "order_number",
        "old_contract",
        "record_id",
        "contract_number AS new_contract",
        "service_line_id",
        "quantity",
        "contract_count",
        "start_date",
        "end_date",
        "registered_text",
        "rule_start_text",
        "rule_end_text",
    )
