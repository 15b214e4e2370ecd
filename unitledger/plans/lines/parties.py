"""Enrich order lines with product, customer and site attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.text import to_yn_flag
from unitledger.plans import masters
from unitledger.plans.lines.attributes import attribute
from unitledger.sources.tables import Tables

# Product category columns required for revenue accounting, keyed by the label used in messages.
PRODUCT_CATEGORIES = {
    "Product Family": "product_family",
    "Product Category": "product_category",
    "Product Line": "product_line",
    "Product Class": "product_class",
    "Product Group": "product_group",
}

_PRODUCT_COLUMNS = (
    "item_number",
    "description AS item_description",
    "item_type",
    "contract_item_type",
    "serial_control",
    "fair_value_basis",
    "sales_account",
    "cost_account",
    "fifo_cost",
)
_SITE_COLUMNS = (
    "account_id",
    "account_number",
    "party_name",
    "country",
    "state",
    "city",
    "postal_code",
    "territory",
    "sales_area",
    "prepay_flag",
)


@attribute("item_number")
def with_product(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the product's number, type, categories and accounts. ``item_number`` is null for unknown items."""
    return lines.join(
        masters.products(t, "item_id", *_PRODUCT_COLUMNS, *PRODUCT_CATEGORIES.values()),
        "item_id",
        "left",
    )


@attribute("customer_name")
def with_customer(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the sold-to account details. ``customer_name`` is null for unknown accounts."""
    sold_to = masters.account(
        t,
        "account_id",
        "party_name AS customer_name",
        "account_number AS customer_number",
        "customer_class",
        "upper(sales_channel) AS sales_channel",
    )
    return lines.join(sold_to, "account_id", "left")


@attribute("end_customer_name")
def with_end_customer(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the end customer's name, number, state and postal code."""
    end_customer = masters.account(
        t,
        "account_id AS end_account_id",
        "party_name AS end_customer_name",
        "account_number AS end_customer_number",
        "state AS end_customer_state",
        "postal_code AS end_customer_postal_code",
    )
    return lines.join(end_customer, "end_account_id", "left")


@attribute("bill_party_name")
def with_bill_site(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the bill-to site as ``bill_`` columns, which are null unless the site's use code is BILL_TO."""
    return _with_site(lines, t, "BILL_TO", "bill")


@attribute("ship_party_name")
def with_ship_site(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the ship-to site as ``ship_`` columns, which are null unless the site's use code is SHIP_TO."""
    return _with_site(lines, t, "SHIP_TO", "ship")


@attribute("region", needs=(with_bill_site,))
def with_region(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the bill-to country's ledger segment and, if its lookup row is active, its region and grace days."""
    is_active = masters.is_active_sql(t)
    regions = masters.select_lookup(
        t,
        "REGION",
        "lookup_code AS bill_country",
        "tag AS region_segment",
        f"IF({is_active}, meaning, NULL) AS region",
        f"IF({is_active}, number1, NULL) AS country_grace_days",
    )
    return lines.join(regions, "bill_country", "left")


@attribute("general_grace_days", needs=(with_region,))
def with_country_grace(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the bill-to country's grace periods other than ``country_grace_days``, which covers stand-alone services.

    ``general_grace_days`` applies to any sale in the country: ``attribute1`` of the active REGION row, if it is an
    integer. ``listed_grace_days`` is the configured service grace period, even if the row is inactive.
    """
    parsed_days_sql = (
        "try_cast(regexp_extract(attribute1, r'^ *([+-]?[0-9]+) *\\z') AS int)"
    )
    grace_periods = masters.select_lookup(
        t,
        "REGION",
        "lookup_code AS bill_country",
        f"IF({masters.is_active_sql(t)}, {parsed_days_sql}, NULL) AS general_grace_days",
        "number1 AS listed_grace_days",
    )
    return lines.join(grace_periods, "bill_country", "left")


@attribute("payment_days", needs=(with_bill_site,))
def with_payment_terms(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the days until payment is due (0 if unknown) and a flag for customers who must prepay."""
    terms = masters.select_lookup(
        t, "TERM", "lookup_code AS payment_term", "number1 AS payment_days"
    )
    return lines.join(terms, "payment_term", "left").withColumns(
        {
            "payment_days": F.expr("coalesce(payment_days, 0)"),
            "prepay_flag": to_yn_flag("bill_prepay_flag IN ('Y', 'y')"),
        }
    )


def _with_site(
    lines: DataFrame, t: Tables, site_use_code: str, prefix: str
) -> DataFrame:
    sites = t.customer_sites.where(f"site_use_code = '{site_use_code}'").selectExpr(
        f"site_use_id AS {prefix}_site_id",
        *[f"{name} AS {prefix}_{name}" for name in _SITE_COLUMNS],
    )
    return lines.join(t.small(sites), f"{prefix}_site_id", "left")
