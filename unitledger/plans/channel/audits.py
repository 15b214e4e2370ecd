"""Channel revenue recognition and audits of special-price claims against reported resales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.money import sum_money
from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.channel import pool
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables


def compute_channel_revenue(tables: Tables) -> DataFrame:
    """Aggregate revenue and cost of shipped channel units by state: RETURNED, RESOLD (per month) or DEFERRED.

    A unit row is resold when a sale links to its batch, or a co-term line links to its purchase order.
    The earliest sale determines the month.
    """
    sales = tables.resale_lines.where(f"{pool.IS_ACCEPTED} AND quantity > 0")
    units = tables.order_units.where("status = 'CLOSED' AND channel_flag = 'P'")
    units = units.selectExpr("*", f"{pool.SHIPPED_REF} AS unit_ref")
    for key, is_coterm in (("unit_ref", False), ("po_number", True)):
        linked_sales = sales.where(
            f"(item_number <=> 'COTERM') = {is_coterm}"
        ).selectExpr(f"link_ref AS {key}", "sale_date")
        units = join_skewed(
            units,
            aggregate_by_key(
                linked_sales, [key], f"struct(min(sale_date) AS day) AS sale_by_{key}"
            ),
            [key],
        )
    state_sql = """CASE
        WHEN return_invoice_id IS NOT NULL THEN 'RETURNED'
        WHEN coalesce(sale_by_unit_ref, sale_by_po_number) IS NOT NULL THEN 'RESOLD'
        ELSE 'DEFERRED'
    END"""
    month_sql = "IF(state = 'RESOLD', trunc(least(sale_by_unit_ref.day, sale_by_po_number.day), 'MM'), NULL)"
    return (
        units.join(tables.order_lines.select("line_id", "currency"), "line_id", "left")
        .join(
            masters.products(tables, "item_id", "product_category"), "item_id", "left"
        )
        .withColumn("state", F.expr(state_sql))
        .groupBy(
            "account_id",
            "product_category",
            "currency",
            "state",
            F.expr(month_sql).alias("month_start"),
        )
        .agg(
            F.expr("count(*) AS unit_rows"),
            sum_money("ext_price").alias("revenue"),
            F.expr("CAST(coalesce(sum(cost_amount), 0) AS decimal(28,4)) AS cost"),
        )
    )


def audit_claims(tables: Tables) -> DataFrame:
    """Validate each special-price claim against its resale and return the first failed check, or OK.

    In order: the claim references no unit (UNNAMED), or the unit was never held by the claimant (NO_UNIT), was
    already claimed (REPEATED), was returned (RETURNED), or was never reported as sold (NOT_RESOLD).
    """
    claims = pool.with_holders(
        tables.claims.where("trx_class = 'CM' AND line_type = 'LINE'"), tables
    ).selectExpr(
        "invoice_line_id",
        "account_id",
        "concat(claim_unit_ref, decode(startswith(claim_doc, 'INV'), true, '-H', false, '')) AS unit_ref",
        "amount",
        "array(opening_holder, shipped_holder) AS holders",
    )
    units = pool.with_credited_flag(
        pool.with_resale_state(
            occurring_in(pool.build_unit_pool(tables), claims, "unit_ref"), tables
        ),
        tables,
    )
    state_aggs = ("bool_or(came_back) AS came_back", "bool_or(sold) AS sold")
    unit_states = aggregate_by_key(
        units.selectExpr("*", "credited OR returned AND NOT sold AS came_back"),
        ["unit_ref", "holder"],
        *state_aggs,
    )
    matched = join_skewed(
        claims.selectExpr("*", "explode(holders) AS holder"),
        unit_states,
        ["unit_ref", "holder"],
        "inner",
    )
    matched = materialize(
        aggregate_by_key(matched, ["invoice_line_id", "unit_ref"], *state_aggs)
    )
    claim_states = join_skewed(
        matched,
        aggregate_by_key(matched, ["unit_ref"], "min(invoice_line_id) AS first_claim"),
        ["unit_ref"],
    )
    finding_sql = """CASE
        WHEN unit_ref IS NULL THEN 'UNNAMED'
        WHEN first_claim IS NULL THEN 'NO_UNIT'
        WHEN first_claim < invoice_line_id THEN 'REPEATED'
        WHEN came_back THEN 'RETURNED'
        WHEN NOT sold THEN 'NOT_RESOLD'
        ELSE 'OK'
    END"""
    return claims.join(
        claim_states.drop("unit_ref"), "invoice_line_id", "left"
    ).selectExpr(
        "invoice_line_id",
        "account_id",
        "unit_ref",
        "amount",
        f"{finding_sql} AS finding",
    )
