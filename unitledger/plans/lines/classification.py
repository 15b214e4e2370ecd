"""Sales classification of order lines, which determines how their revenue is tracked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.plans import masters
from unitledger.plans.lines.attributes import attribute
from unitledger.plans.lines.parties import with_customer, with_product
from unitledger.sources.tables import Tables

IS_COTERM = "order_source = 'Co-Term with Quote'"
IS_ONLINE_RENEWAL = "order_source = 'Online Renewals'"
IS_AUTO_REGISTERED = "(order_source = 'Renew with Quote' AND auto_register_flag = 'Y')"

# These orders never enter distributor inventory, so no resale is expected.
BYPASSES_CHANNEL = "order_class IN ('DROP SHIP', 'COTERM', 'AUTO REGISTERED')"


@attribute("order_class")
def with_order_class(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``order_class``, ``line_source`` and ``keeps_dates`` (true if a late letter does not shift the dates)."""
    # ONLINERENWAL is the revenue system's own spelling.
    order_class_expr = f"""CASE
        WHEN order_source IS NULL THEN NULL
        WHEN coalesce(stocking_flag, 'N') = 'N' THEN 'DROP SHIP'
        WHEN {IS_COTERM} THEN 'COTERM'
        WHEN {IS_ONLINE_RENEWAL} THEN 'ONLINERENWAL'
        WHEN {IS_AUTO_REGISTERED} THEN 'AUTO REGISTERED'
    END"""
    return lines.selectExpr(
        "*",
        f"{order_class_expr} AS order_class",
        f"CASE WHEN {IS_COTERM} THEN 'COTERM' WHEN {IS_AUTO_REGISTERED} THEN 'AUTO REGISTERED' END AS line_source",
        f"({IS_COTERM} OR {IS_AUTO_REGISTERED} OR {IS_ONLINE_RENEWAL}) IS TRUE AS keeps_dates",
    )


@attribute("is_partner", needs=(with_order_class, with_customer))
def with_channel(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``is_partner`` (true for distributor sales) and ``channel_flag`` (P if a resale is expected, else N)."""
    return lines.withColumn(
        "is_partner", F.expr("sales_channel <=> 'CHANNEL_PARTNER'")
    ).withColumn(
        "channel_flag",
        F.expr(f"IF(is_partner AND ({BYPASSES_CHANNEL}) IS NOT TRUE, 'P', 'N')"),
    )


@attribute("non_serial", needs=(with_product, with_channel))
def with_unit_tracking(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``non_serial``: true for direct sales of product lines tracked in aggregate instead of per unit."""
    flagged = masters.flag_in_lookup(
        lines, t, "NON_SERIAL", "product_line", "non_serial"
    )
    return flagged.withColumn(
        "non_serial",
        F.expr("non_serial AND customer_name IS NOT NULL AND NOT is_partner"),
    )
