"""Derive the ledger accounts that each order line posts to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.accounts import (
    NATURAL_SEGMENT,
    REGION_SEGMENT,
    account_segments,
)
from unitledger.operators.picks import first_row_per_key
from unitledger.plans import masters
from unitledger.plans.lines.attributes import attribute
from unitledger.plans.lines.parties import with_product, with_region
from unitledger.sources.tables import Tables

LEDGER_ACCOUNT_COLUMNS = (
    "revenue_account",
    "cogs_account",
    "deferred_account",
    "deferred_cogs_account",
)


@attribute("revenue_template")
def with_account_templates(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the default account templates configured for each line's order type and warehouse."""
    order_types = masters.select_lookup(
        t,
        "ORDER_TYPE",
        "lookup_code AS order_type",
        "attribute1 AS revenue_template",
        "attribute2 AS unearned_template",
    )
    warehouses = masters.select_lookup(
        t,
        "WAREHOUSE",
        "lookup_code AS warehouse",
        "attribute1 AS deferred_cogs_template",
    )
    return lines.join(order_types, "order_type", "left").join(
        warehouses, "warehouse", "left"
    )


@attribute("cogs_account", needs=(with_product, with_region, with_account_templates))
def with_ledger_accounts(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the four ledger accounts and ``accounts_complete``, filling region and product segments into the templates.

    Each account is also added as an array, such as ``revenue_account_segments``. For the deferred
    revenue account, the completeness check requires only the company segment.
    """
    category_segments = masters.get_lookup_rows(t, "DEFERRED_ACCOUNT").selectExpr(
        "upper(lookup_code) AS deferred_category",
        "lookup_code",
        "tag AS deferred_segment",
    )
    deferred_lookup = first_row_per_key(
        category_segments, ["deferred_category"], "lookup_code", ["deferred_segment"]
    )
    region_override = {REGION_SEGMENT: "region_segment"}
    accounts = {
        "revenue_account": account_segments(
            "revenue_template", region_override | {NATURAL_SEGMENT: "sales_account"}
        ),
        "cogs_account": account_segments(
            "revenue_template", region_override | {NATURAL_SEGMENT: "cost_account"}
        ),
        "deferred_account": account_segments(
            "unearned_template", {NATURAL_SEGMENT: "deferred_segment"}
        ),
        "deferred_cogs_account": account_segments("deferred_cogs_template"),
    }
    required_segments_sql = """concat(revenue_account_segments, cogs_account_segments, deferred_cogs_account_segments,
        slice(deferred_account_segments, 1, 1))"""
    return (
        lines.join(
            t.small(deferred_lookup),
            F.expr("upper(product_category) = deferred_category"),
            "left",
        )
        .withColumns(
            {f"{name}_segments": segments for name, segments in accounts.items()}
        )
        .selectExpr(
            "* EXCEPT (deferred_category, deferred_segment)",
            *[f"array_join({name}_segments, '.') AS {name}" for name in accounts],
            f"NOT array_contains({required_segments_sql}, '') AS accounts_complete",
        )
    )
