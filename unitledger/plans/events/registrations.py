"""Registration events: the customer has activated a contract or license, so revenue recognition can start.

Each event builder takes the ``release_holds`` rows to process.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from unitledger.functions.dates import is_in_date_range, parse_text_date
from unitledger.functions.text import extract_support_package
from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.lines.service import NON_TERMINATED_STATUSES, with_service_class
from unitledger.sources.tables import Tables

IS_REGISTRATION = "kind IN ('REGISTRATION', 'WARRANTY')"

# The latest registration date that the named queries release events for.
DEFAULT_CUTOFF = date(2025, 6, 15)

EVENT_DATE_COLUMNS = ("registration_date", "rule_start", "rule_end")


def with_coverage_dates(coverages: DataFrame) -> DataFrame:
    """Parse the registration and revenue dates stored as text in install-base rows."""
    return coverages.withColumns(
        {
            "registration_date": parse_text_date("registered_text"),
            "rule_start": parse_text_date("rule_start_text"),
            "rule_end": parse_text_date("rule_end_text"),
        }
    )


def filter_successful_registrations(
    messages: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return the successful contract registration messages up to the cutoff date."""
    return messages.where(f"{IS_REGISTRATION} AND status = 'SUCCESS'").where(
        is_in_date_range("event_at", None, cutoff)
    )


def get_registered_contracts(messages: DataFrame, cutoff: date | None) -> DataFrame:
    """Return the distinct contract numbers with a successful registration. Supports streaming DataFrames."""
    return select_distinct_keys(
        filter_successful_registrations(messages, cutoff), "contract_number"
    )


def build_contract_events(
    t: Tables, holds: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Build events for holds on registered ``contracts`` that were sold on an order line.

    Coverages with the same serial number and dates are grouped into one event and counted in ``child_count``.
    The service line must have been extracted with this contract and must match the hold's service type, if set.
    """
    contract_holds = _get_contract_holds(holds, contracts, "ERP", "service_type")
    event_cols = [
        "order_number",
        "service_class",
        "serial_number",
        *EVENT_DATE_COLUMNS,
        "contract_number",
    ]
    return (
        contract_holds.join(
            aggregate_by_key(
                get_sold_coverages(t), event_cols, "count(*) AS child_count"
            ),
            "contract_number",
        )
        .where("service_type IS NULL OR service_type = service_class")
        .select("hold_id", *event_cols, "child_count")
    )


def build_converted_contract_events(
    t: Tables, holds: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Build events for holds on registered ``contracts`` that predate the order history.

    These contracts have no order line to join on, so a coverage must match the hold's support package.
    """
    return (
        _get_contract_holds(holds, contracts, "HISTORY", "support_type")
        .join(get_support_package_coverages(t), ["contract_number", "support_type"])
        .selectExpr(
            "hold_id",
            "record_id",
            "contract_number",
            "support_type",
            "serial_number",
            *EVENT_DATE_COLUMNS,
            "1L AS child_count",
        )
    )


def build_serial_events(t: Tables, holds: DataFrame) -> DataFrame:
    """Build events by joining on order line and serial number, for holds whose contract was reissued."""
    hold_keys = select_distinct_keys(
        holds.where("event_type = 'REG'"), "hold_id", "line_id", "serial_number"
    )
    event_cols = ["contract_number", *EVENT_DATE_COLUMNS, "line_id", "serial_number"]
    coverages = (
        with_coverage_dates(t.install_base)
        .where("registration_date IS NOT NULL")
        .selectExpr(
            "service_line_id AS line_id",
            "service_item_id AS item_id",
            "contract_number",
            "serial_number",
            *EVENT_DATE_COLUMNS,
        )
        .join(t.order_lines, ["line_id", "item_id"], "left_semi")
    )
    return hold_keys.join(
        coverages.select(event_cols).distinct(), ["line_id", "serial_number"]
    ).select("hold_id", *event_cols)


def license_events(t: Tables, holds: DataFrame) -> DataFrame:
    """Build events for software holds from every registered license on the same order."""
    software_holds = holds.where(
        "event_type = 'REG' AND module_code = 'IB'"
    ).selectExpr("hold_id", "order_number", "line_id AS held_line_id")
    event_cols = ["line_id", "registration_date", "rule_start"]
    return (
        aggregate_by_key(
            get_registered_licenses(t),
            event_cols,
            "count(DISTINCT instance_id) AS license_count",
        )
        .join(t.order_lines.select("line_id", "order_number"), "line_id")
        .join(software_holds.distinct(), "order_number")
        .selectExpr(
            "hold_id",
            *event_cols,
            "order_number",
            "license_count",
            "line_id <=> held_line_id AS own_line",
        )
    )


def get_sold_coverages(t: Tables) -> DataFrame:
    """Return the registered coverages whose service line was extracted with the same contract.

    Each row includes that line's order number and service class.
    """
    service_lines = with_service_class(t.order_lines, t).where(
        "service_class IS NOT NULL"
    )
    coverages = _get_registered_coverages(t).selectExpr(
        "service_line_id AS line_id",
        "service_item_id AS item_id",
        "contract_number",
        "serial_number",
        *EVENT_DATE_COLUMNS,
    )
    return occurring_in(coverages, t.order_units, "line_id", "contract_number").join(
        service_lines.select("line_id", "item_id", "order_number", "service_class"),
        ["line_id", "item_id"],
    )


def get_support_package_coverages(t: Tables) -> DataFrame:
    """Return the registered coverages whose service item encodes a support package, with its ``support_type``."""
    packages = masters.get_lookup_rows(t, "SUPPORT_PACKAGE").selectExpr(
        "lookup_code AS package", "meaning AS support_type"
    )
    support_types = (
        t.products.withColumn("package", extract_support_package("item_number"))
        .join(t.small(packages), "package")
        .selectExpr("item_id AS service_item_id", "support_type")
    )
    return _get_registered_coverages(t).join(t.small(support_types), "service_item_id")


def get_registered_licenses(t: Tables) -> DataFrame:
    """Return the registered licenses in the install base, with the ``line_id`` they were sold on."""
    licenses = with_coverage_dates(t.install_base.where("license_number IS NOT NULL"))
    return licenses.where("registration_date IS NOT NULL").withColumnRenamed(
        "sold_line_id", "line_id"
    )


def _get_contract_holds(
    holds: DataFrame, contracts: DataFrame, data_source: str, type_col: str
) -> DataFrame:
    registration_holds = holds.where(
        f"event_type = 'REG' AND data_source = '{data_source}'"
    ).select("hold_id", "contract_number", type_col)
    return join_skewed(
        registration_holds, contracts, ["contract_number"], "left_semi"
    ).distinct()


def _get_registered_coverages(t: Tables) -> DataFrame:
    coverages = t.install_base.where(
        f"cover_status IN {NON_TERMINATED_STATUSES} AND instance_status IS DISTINCT FROM 'EXPIRED'"
    )
    return with_coverage_dates(coverages).where("registration_date IS NOT NULL")
