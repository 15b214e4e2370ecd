"""Reports on bookings, deferred revenue and the reconciliation of orders, units and invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.money import MONEY_TOTAL_TYPE, sum_money
from unitledger.operators.joins import flag_matches, join_skewed
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.channel import pool
from unitledger.plans.events import registrations, settlements
from unitledger.plans.lines.attributes import enrich
from unitledger.plans.lines.classification import with_channel
from unitledger.plans.lines.enriched import accountable
from unitledger.plans.lines.parties import with_region
from unitledger.plans.lines.pricing import with_exchange_rates
from unitledger.sources.tables import Tables


def aggregate_quarterly_bookings(t: Tables) -> DataFrame:
    """Aggregate USD bookings by quarter, region and product category, with subtotals identified by ``level``."""
    booked_lines = accountable(
        t.order_lines.where(
            "status IS DISTINCT FROM 'CANCELLED' AND booked_at IS NOT NULL"
        ),
        t,
    )
    lines = enrich(
        booked_lines, t, with_exchange_rates, with_channel, with_region
    ).withColumns(
        {
            "quarter_start": F.expr("trunc(book_date, 'QUARTER')"),
            "region": F.expr("coalesce(region, 'UNKNOWN')"),
            "product_category": F.expr("coalesce(product_category, 'UNKNOWN')"),
        }
    )
    dimensions = ["quarter_start", "region", "product_category"]
    totals = lines.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT order_number) AS order_count"),
        sum_money("usd_amount").alias("usd_amount"),
        sum_money("IF(channel_flag = 'P', usd_amount, NULL)").alias(
            "channel_usd_amount"
        ),
        F.expr("count_if(rate_missing) AS rate_gaps"),
    )
    level_expr = "CASE WHEN region IS NULL THEN 'QUARTER' WHEN product_category IS NULL THEN 'REGION' ELSE 'DETAIL' END"
    return totals.selectExpr(f"{level_expr} AS level", "*")


def build_deferred_revenue_schedule(t: Tables) -> DataFrame:
    """Amortize service revenue on a daily straight-line basis, grouped by month, product category and currency.

    Monthly revenue is the difference between two rounded cumulative totals, so a unit's monthly amounts
    sum exactly to its price. Identical units are grouped first and amortized once, in integer cents.
    """
    service_units = t.order_units.where(
        "status = 'CLOSED' AND ext_price <> 0 AND rule_start <= rule_end"
    )
    unit_groups = aggregate_by_key(
        service_units,
        ["line_id", "item_id", "ext_price", "rule_start", "rule_end"],
        "count(*) AS units",
    )

    def build_earned_cents_expr(as_of_date: str) -> str:
        elapsed_days = (
            f"bigint(least(greatest(datediff({as_of_date}, rule_start) + 1, 0), days))"
        )
        return f"(cents DIV days * {elapsed_days} + (2 * (cents % days) * {elapsed_days} + days) DIV (2 * days))"

    def build_total_expr(cents_expr: str) -> str:
        return f"CAST(sum(CAST(signed_units * ({cents_expr}) AS decimal(19,0))) / 100 AS {MONEY_TOTAL_TYPE})"

    monthly_schedule = (
        unit_groups.join(t.order_lines.select("line_id", "currency"), "line_id", "left")
        .join(masters.products(t, "item_id", "product_category"), "item_id", "left")
        .selectExpr(
            "*",
            "bigint(abs(ext_price) * 100) AS cents",
            "IF(ext_price < 0, -units, units) AS signed_units",
            "datediff(rule_end, rule_start) + 1 AS days",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(trunc(rule_end, 'MM'), trunc(rule_start, 'MM'))))) AS n",
        )
        .selectExpr("*", "add_months(trunc(rule_start, 'MM'), n) AS month_start")
        .selectExpr(
            "*",
            f"{build_earned_cents_expr('month_start - 1')} AS before",
            f"{build_earned_cents_expr('last_day(month_start)')} AS after",
        )
    )
    return aggregate_by_key(
        monthly_schedule,
        ["month_start", "product_category", "currency"],
        f"{build_total_expr('after - before')} AS revenue",
        "sum(units) AS unit_rows",
        f"{build_total_expr('cents - after')} AS deferred_after",
    )


def summarize_held_revenue(t: Tables, cutoff: date | None) -> DataFrame:
    """Summarize released and still-held revenue by hold type and currency, given the events known by the cutoff.

    Instead of building event records, this matches each hold's single release key against the distinct keys of the
    events that have occurred.
    """
    sold_coverages = registrations.get_sold_coverages(t).selectExpr(
        "'ERP' AS source",
        "contract_number",
        "explode(array(service_class, NULL)) AS detail",
    )
    historical_coverages = (
        registrations.get_support_package_coverages(t)
        .selectExpr("'HISTORY'", "contract_number", "support_type")
        .dropna()
    )
    registered_coverages = join_skewed(
        sold_coverages.union(historical_coverages).distinct(),
        registrations.get_registered_contracts(t.inbound_feed, cutoff),
        ["contract_number"],
        "inner",
    )
    event_keys = registered_coverages.selectExpr(
        "array('REG', source, contract_number, detail) AS awaited"
    ).union(
        select_distinct_keys(
            settlements.cash_events(t, t.release_holds),
            "array('CASH', string(hold_id)) AS awaited",
        )
    )
    release_key_expr = """IF(event_type = 'REG',
        array('REG', data_source, contract_number, IF(data_source = 'ERP', service_type, support_type)),
        array(event_type, string(hold_id)))"""
    lines = flag_matches(
        t.order_lines,
        select_distinct_keys(registrations.get_registered_licenses(t), "line_id"),
        "licensed",
    )
    lines = lines.selectExpr(
        "line_id",
        "currency",
        "status",
        "IF(licensed, order_number, NULL) AS licensed_order",
    )
    is_released = """(has_happened OR event_type = 'DEL' AND status = 'CLOSED'
        OR event_type = 'REG' AND module_code = 'IB' AND order_number = licensed_order) IS TRUE"""
    hold_type_columns = ["event_type", "module_code", "data_source"]
    holds = t.release_holds.selectExpr(
        "hold_id",
        "line_id",
        "order_number",
        "deferred_amount",
        *hold_type_columns,
        f"{release_key_expr} AS awaited",
    ).distinct()
    return (
        flag_matches(holds, event_keys, "has_happened")
        .join(lines, "line_id", "left")
        .withColumn("released", F.expr(is_released))
        .groupBy(*hold_type_columns, "currency")
        .agg(
            F.expr("count(*) AS holds"),
            F.expr("count_if(released) AS released_holds"),
            sum_money("IF(released, deferred_amount, NULL)").alias("released_amount"),
            sum_money("IF(released, NULL, deferred_amount)").alias("held_amount"),
        )
    )


def reconcile_lines(t: Tables) -> DataFrame:
    """Compare each closed line's ordered, extracted and invoiced amounts, and report the first discrepancy.

    Unit prices are rounded individually, so the tolerance is one cent per unit.
    """
    unit_totals = (
        t.order_units.where("status = 'CLOSED'")
        .groupBy("line_id")
        .agg(sum_money("ext_price").alias("unit_amount"))
    )
    invoice_totals = (
        _get_invoice_lines(t)
        .groupBy("line_id")
        .agg(sum_money("amount").alias("invoiced_amount"))
    )
    finding_expr = """CASE
        WHEN unit_amount IS NULL THEN 'NOT_EXTRACTED'
        WHEN invoiced_amount IS NULL THEN 'NOT_INVOICED'
        WHEN abs(unit_amount - order_amount) > allowance THEN 'UNITS_DIFFER'
        WHEN abs(invoiced_amount - order_amount) > allowance THEN 'INVOICE_DIFFERS'
        ELSE 'OK'
    END"""
    return (
        t.queue.where(
            "line_category = 'ORDER' AND status = 'CLOSED' AND queue_flag = 'P'"
        )
        .selectExpr(
            "line_id",
            "order_number",
            f"CAST(coalesce(quantity * unit_price, 0) AS {MONEY_TOTAL_TYPE}) AS order_amount",
            "abs(0.01 * coalesce(quantity, 0)) AS allowance",
        )
        .join(unit_totals, "line_id", "left")
        .join(invoice_totals, "line_id", "left")
        .selectExpr(
            "line_id",
            "order_number",
            "order_amount",
            "coalesce(unit_amount, 0) AS unit_amount",
            "coalesce(invoiced_amount, 0) AS invoiced_amount",
            f"{finding_expr} AS finding",
        )
    )


def get_unit_lifecycle_stages(t: Tables) -> DataFrame:
    """Return each shipped unit's first invoice, resale and registration dates, and its furthest lifecycle ``stage``."""
    invoice_dates = aggregate_by_key(
        _get_invoice_lines(t), ["line_id"], "min(invoice_date) AS invoice_date"
    )
    successful_registrations = t.inbound_feed.where(
        f"{registrations.IS_REGISTRATION} AND status = 'SUCCESS'"
    )
    registration_dates = aggregate_by_key(
        successful_registrations,
        ["contract_number"],
        "date(min(event_at)) AS registration_date",
    )
    units = t.order_units.where("status = 'CLOSED' AND parent_flag = 'Y'").selectExpr(
        "*", f"{pool.SHIPPED_REF} AS unit_ref"
    )
    for dates_df, join_key in (
        (invoice_dates, "line_id"),
        (pool.get_first_resale_dates(t), "unit_ref"),
        (registration_dates, "contract_number"),
    ):
        units = join_skewed(units, dates_df, [join_key])
    stage_expr = """CASE
        WHEN return_invoice_id IS NOT NULL THEN 'RETURNED'
        WHEN registration_date IS NOT NULL THEN 'REGISTERED'
        WHEN resale_date IS NOT NULL THEN 'RESOLD'
        WHEN invoice_date IS NOT NULL THEN 'INVOICED'
        ELSE 'SHIPPED'
    END"""
    return units.selectExpr(
        "unit_row_id",
        "batch_id",
        "serial_number",
        "ship_date",
        "invoice_date",
        "resale_date",
        "registration_date",
        f"{stage_expr} AS stage",
    )


def compare_line_quantities(t: Tables) -> DataFrame:
    """Compare each extracted line's quantity with its batch count, excluding backorders."""
    batch_count_expr = (
        "count(DISTINCT IF(status = 'BACKORDER', NULL, batch_id)) AS live_batches"
    )
    return t.order_lines.join(
        aggregate_by_key(t.order_units, ["line_id"], batch_count_expr), "line_id"
    ).selectExpr(
        "line_id",
        "quantity",
        "live_batches",
        "IF(quantity <> live_batches, 'Y', 'N') AS changed_flag",
    )


def _get_invoice_lines(t: Tables) -> DataFrame:
    return t.invoice_lines.where(
        "trx_class = 'INV' AND line_type = 'LINE'"
    ).withColumnRenamed("order_line_id", "line_id")
