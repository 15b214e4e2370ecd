"""Validate distributor unit rows: a valid row has a known sender, a known item and a date in an open period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.concurrency import run_concurrently
from unitledger.operators.joins import (
    flag_matches,
    join_substrings,
    join_skewed,
    occurring_in,
)
from unitledger.operators.picks import (
    select_distinct_keys,
    keep_unique_key_rows,
    aggregate_by_key,
)
from unitledger.plans import masters
from unitledger.plans.channel import pool
from unitledger.plans.pos import matching
from unitledger.sources.tables import Tables

# File name marker for mass files, which contain rows from multiple distributors.
MASS_FILE_MARKER = "MULTI_POS"

PARTNER_COLUMNS = (
    "account_id",
    "party_id",
    "party_type",
    "ship_site_id",
    "bill_site_id",
)
VALIDATION_RESULT_COLUMNS = ("item_id", "status", "reason", "message")


def with_partner(df: DataFrame, t: Tables) -> DataFrame:
    """Add ``mass_file``, the sender's ``account_number`` and the ``PARTNER_COLUMNS``.

    The sender is derived from the file name. In a mass file, each row specifies its own sender, which must be a
    distributor.
    """
    senders = masters.select_lookup(
        t, "POS_PARTNER", "lookup_code", "attribute1 AS sender_number"
    )
    file_senders = join_substrings(
        df.select("file_name").distinct(), "file_name", senders, "lookup_code"
    )
    file_senders = keep_unique_key_rows(file_senders, ["file_name"], ["sender_number"])
    return (
        join_skewed(
            df.drop("account_number", *PARTNER_COLUMNS), file_senders, ["file_name"]
        )
        .selectExpr("*", f"contains(file_name, '{MASS_FILE_MARKER}') AS mass_file")
        .selectExpr(
            "* EXCEPT (sender_number)",
            "IF(mass_file, disti_cust_number, sender_number) AS account_number",
        )
        .join(
            t.small(_get_unambiguous_partners(t)),
            ["mass_file", "account_number"],
            "left",
        )
    )


def validate(t: Tables, units: DataFrame) -> DataFrame:
    """Add the partner columns and the ``VALIDATION_RESULT_COLUMNS``.

    The status is V (valid), E (error) or N (not checked: no sender, or a quantity other than 1 or -1).
    Items are matched by item text, then by serial number, then by the sender's aliases. Rows
    without a serial number skip the alias lookup, and only mass files may omit the item text.
    """
    is_checkable = "(account_id IS NOT NULL AND quantity IN (1, -1)) IS TRUE"
    df = with_partner(units, t).selectExpr("*", f"{is_checkable} AS checked")
    return _with_validation_result(
        t,
        _with_item_matches(df, units, t),
        by_serial="item_number IS NOT NULL OR mass_file",
        by_alias="serial_number IS NOT NULL",
    )


def revalidate(t: Tables, failed_df: DataFrame) -> DataFrame:
    """Revalidate failed rows. Item text is always required, but aliases also apply to rows without a serial number."""
    df = _with_item_matches(failed_df.selectExpr("*", "true AS checked"), failed_df, t)
    return _with_validation_result(
        t, df, by_serial="item_number IS NOT NULL", by_alias="true"
    )


def check_against_shipments(t: Tables, valid_df: DataFrame) -> DataFrame:
    """Flag already reported serials, and match each valid row's serial and PO against shipments to the sender."""
    df = pool.with_holders(valid_df, t).selectExpr(
        "*", "upper(serial_number) AS serial_key", "upper(po_number) AS po_key"
    )
    unpivot_expr = "stack(2, 'serial', serial_key, 'po', po_key) AS (label, value)"
    lookup_keys = (
        df.selectExpr(
            "record_id",
            "split_no",
            "item_id",
            "opening_holder",
            "shipped_holder",
            unpivot_expr,
        )
        .where("value IS NOT NULL")
        .selectExpr("*", "explode(array(opening_holder, shipped_holder)) AS holder")
    )
    join_keys = ["holder", "item_id", "label", "value"]
    shipments = occurring_in(
        pool.build_unit_pool(t).selectExpr("source", "holder", "item_id", unpivot_expr),
        lookup_keys,
        *join_keys,
    ).distinct()
    shipment_matches = aggregate_by_key(
        join_skewed(lookup_keys, shipments, join_keys, "inner"),
        ["record_id", "split_no"],
        "min(source) FILTER (WHERE label = 'serial') AS serial_source",
        "bool_or(label = 'po') AS po_known",
    )
    reported_serials = select_distinct_keys(
        t.resale_lines.where(f"{pool.IS_ACCEPTED} AND link_ref IS NOT NULL"),
        "serial_number",
    )
    return (
        flag_matches(valid_df, reported_serials, "reported")
        .join(shipment_matches, ["record_id", "split_no"], "left")
        .selectExpr(
            "record_id",
            "split_no",
            "reported AND quantity <=> 1 AS already_reported",
            "serial_source",
            "po_known IS TRUE AS po_known",
        )
    )


def _get_unambiguous_partners(t: Tables) -> DataFrame:
    """Return accounts whose number is unique among all accounts or, for mass files, among distributors."""
    eligible_accounts = (
        masters.accounts(t)
        .selectExpr("*", "explode(array(false, true)) AS mass_file")
        .where("NOT mass_file OR sales_channel = 'CHANNEL_PARTNER'")
    )
    primary_sites = aggregate_by_key(
        keep_unique_key_rows(
            t.customer_sites.where("primary_flag = 'Y'"),
            ["account_id", "site_use_code"],
            ["site_use_id"],
        ),
        ["account_id"],
        "min(site_use_id) FILTER (WHERE site_use_code = 'SHIP_TO') AS ship_site_id",
        "min(site_use_id) FILTER (WHERE site_use_code = 'BILL_TO') AS bill_site_id",
    )
    return (
        keep_unique_key_rows(
            eligible_accounts,
            ["mass_file", "account_number"],
            ["account_id", "party_id"],
        )
        .join(t.small(primary_sites), "account_id", "left")
        .selectExpr("*", "'DS' AS party_type")
    )


def _with_item_matches(df: DataFrame, source_df: DataFrame, t: Tables) -> DataFrame:
    """Add the item IDs matched by item text and by serial. Each distinct text in ``source_df`` is matched once."""
    unmatched_df = source_df.join(
        matching.build_product_lookup(t, "item_number", "item_number", "item_id"),
        "item_number",
        "left_anti",
    )
    item_matches, serial_matches = run_concurrently(
        t.spark,
        lambda: matching.match_items(t, matching.get_distinct_item_texts(source_df)),
        lambda: matching.match_serials(
            t, matching.get_distinct_serial_texts(unmatched_df)
        ),
    )
    df = df.join(
        item_matches.selectExpr("item_text AS item_number", "item_id AS text_item"),
        "item_number",
        "left",
    )
    serial_lookup = serial_matches.selectExpr(
        "serial_text AS serial_number", "item_id AS serial_item"
    )
    return df.join(serial_lookup, "serial_number", "left")


def _with_validation_result(
    t: Tables, df: DataFrame, by_serial: str, by_alias: str
) -> DataFrame:
    """Validate the ``checked`` rows. ``by_serial`` and ``by_alias`` are SQL predicates enabling each item fallback."""
    df = df.drop(*VALIDATION_RESULT_COLUMNS).join(
        t.small(_get_item_aliases(t)), ["account_number", "item_number"], "left"
    )
    df = _with_period_open(df, t)
    item_id_expr = f"coalesce(text_item, IF({by_serial}, serial_item, NULL), IF({by_alias}, alias_item, NULL))"
    reason_expr = """CASE
        WHEN NOT checked THEN NULL
        WHEN item_id IS NULL THEN IF(period_open, 'ITEM', 'BOTH')
        WHEN NOT period_open THEN 'PERIOD'
    END"""
    message_expr = """CASE
        WHEN account_id IS NULL THEN 'The sender is unknown or ambiguous'
        WHEN NOT checked THEN 'The quantity is neither 1 nor -1'
        WHEN reason = 'ITEM' THEN 'No product matches the item or serial number'
        WHEN reason = 'PERIOD' THEN 'The date is not in an open period'
        WHEN reason = 'BOTH' THEN 'No product matches, and the date is not in an open period'
    END"""
    return (
        df.selectExpr("*", f"IF(checked, {item_id_expr}, NULL) AS item_id")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "*",
            "IF(checked, IF(reason IS NULL, 'V', 'E'), 'N') AS status",
            f"{message_expr} AS message",
        )
        .drop("checked", "text_item", "serial_item", "alias_item", "period_open")
    )


def _get_item_aliases(t: Tables) -> DataFrame:
    aliases = masters.get_lookup_rows(t, "ITEM_ALIAS", live=True).selectExpr(
        "attribute1 AS account_number", "attribute2 AS item_number", "meaning"
    )
    product_lookup = matching.build_product_lookup(
        t, "item_number", "meaning", "alias_item"
    )
    return (
        keep_unique_key_rows(aliases, ["account_number", "item_number"], ["meaning"])
        .join(product_lookup, "meaning")
        .drop("meaning")
    )


def _with_period_open(df: DataFrame, t: Tables) -> DataFrame:
    """Add ``period_open``. Periods are exploded by month, which turns the range join into an equi-join."""
    open_periods = masters.get_lookup_rows(t, "GL_PERIOD").where(
        "tag = 'O' AND start_date <= end_date"
    )
    periods_by_month = aggregate_by_key(
        open_periods.selectExpr(
            "*",
            "explode(sequence(trunc(start_date, 'MM'), end_date, INTERVAL 1 MONTH)) AS month",
        ),
        ["month"],
        "collect_list(struct(start_date, end_date)) AS periods",
    )
    date_expr = "coalesce(date_invoiced, date_shipped)"
    return (
        df.join(
            t.small(periods_by_month),
            F.expr(f"trunc({date_expr}, 'MM') = month"),
            "left",
        )
        .selectExpr(
            "*",
            f"exists(periods, p -> {date_expr} BETWEEN p.start_date AND p.end_date) IS TRUE AS period_open",
        )
        .drop("month", "periods")
    )
