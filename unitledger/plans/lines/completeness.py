"""Completeness checks for the line values that revenue accounting requires."""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.functions.text import format_failed_checks
from unitledger.plans import masters
from unitledger.plans.lines.attributes import attribute
from unitledger.plans.lines.ledger import with_account_templates
from unitledger.plans.lines.parties import PRODUCT_CATEGORIES, with_product, with_region
from unitledger.plans.lines.pricing import with_list_price
from unitledger.plans.lines.service import with_revenue_period
from unitledger.sources.tables import Tables

CATEGORY_CHECKS = {
    label: f"{column} IS NULL" for label, column in PRODUCT_CATEGORIES.items()
}

# Maps each label, as operators see it in queue messages, to its failure condition.
ORDER_CHECKS = {
    **CATEGORY_CHECKS,
    "Price List": "price_list IS NULL",
    "Revenue COGS": "revenue_template IS NULL",
    "Unearned COGS": "unearned_template IS NULL",
    "Deferred COGS": "deferred_cogs_template IS NULL",
    "Unit List Price": "coalesce(list_price, 0) = 0",
    "Region": "region IS NULL",
    "Service Information": """line_kind IN ('INCLUDED', 'SERVICE') AND uom IN ('YR', 'MTH')
        AND duration_days IS NULL AND NOT checks_waived""",
}
RETURN_CHECKS = {
    **CATEGORY_CHECKS,
    "Unit List Price": "list_price IS NULL",
    "Region": "region IS NULL",
}


@attribute("checks_waived")
def with_waiver(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``checks_waived``: true for orders in the SKIP_ORDER lookup, which are extracted without service checks."""
    return masters.flag_in_lookup(
        lines, t, "SKIP_ORDER", "string(order_number)", "checks_waived"
    )


@attribute(
    "missing",
    needs=(
        with_revenue_period,
        with_product,
        with_list_price,
        with_region,
        with_account_templates,
        with_waiver,
    ),
)
def with_missing_order_values(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``missing``: the labels of the ``ORDER_CHECKS`` that an order line fails, or empty if all pass."""
    return lines.withColumn("missing", format_failed_checks(ORDER_CHECKS))


@attribute("missing", needs=(with_product, with_list_price, with_region))
def with_missing_return_values(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``missing``: the labels of the ``RETURN_CHECKS`` that a return line fails, or empty if all pass."""
    return lines.withColumn("missing", format_failed_checks(RETURN_CHECKS))
