"""Distributor inventory: ending balances, aging and the monthly rollforward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.money import money, sum_money, parse_amount
from unitledger.operators.joins import flag_matches, join_skewed
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.channel import pool
from unitledger.plans.lines.parties import with_end_customer
from unitledger.sources.tables import Tables

# Inclusive upper bound, in days, of each age band except the last.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180}
OLDEST_BAND = "181+"

_ORDER_LINE_KEYS = ["order_number", "line_id"]


def ending_inventory(tables: Tables) -> DataFrame:
    """Return the units distributors still hold: shipped units once per invoice line, opening stock once per account."""
    return _get_unsold_stock(
        tables,
        _get_invoice_lines(tables).select(
            *_ORDER_LINE_KEYS, "invoice_line_id", "invoice_number", "invoice_date"
        ),
    )


def build_inventory_report(tables: Tables) -> DataFrame:
    """Enrich the ending inventory with names, document numbers and order details for channel accounting."""
    orders = with_end_customer(tables.order_lines, tables).selectExpr(
        "line_id",
        "order_type",
        "IF(stocking_flag = 'Y', 'N', 'Y') AS drop_ship",
        "special_price_number",
        "end_customer_name",
    )
    customers = masters.account(
        tables,
        "account_id",
        "party_name AS customer",
        "account_number AS customer_number",
    )
    opening_details = tables.opening_details.selectExpr(
        "'H' AS source", "move_id AS source_id", "struct(*) AS opening"
    )
    return (
        ending_inventory(tables)
        .join(orders, "line_id", "left")
        .join(opening_details, ["source", "source_id"], "left")
        .join(customers, "account_id", "left")
        .join(masters.products(tables, "item_id", "item_number"), "item_id", "left")
        .withColumn("ext_list_price", money("list_price * quantity"))
        .selectExpr(
            "customer",
            "customer_number",
            "order_type",
            "drop_ship",
            "order_number",
            "opening.order_ref AS former_order",
            "ship_date",
            "po_number",
            "invoice_number",
            "invoice_date",
            "item_number",
            "quantity",
            "serial_number",
            "coalesce(contract_number, opening.contract_number) AS contract_number",
            "net_price",
            "ext_net_price",
            "list_price",
            "ext_list_price",
            "cost_amount AS unit_cost",
            "ext_cost",
            "special_price_number",
            "coalesce(end_customer_name, opening.end_customer) AS end_customer_name",
            "unit_ref",
        )
    )


def compute_inventory_aging(tables: Tables) -> DataFrame:
    """Sum units and value by distributor, product family and age band, aging each unit from its first invoice."""
    stock = _get_unsold_stock(
        tables,
        aggregate_by_key(
            _get_invoice_lines(tables),
            _ORDER_LINE_KEYS,
            "min(invoice_date) AS invoice_date",
        ),
    )
    band_clauses = " ".join(
        f"WHEN age <= {max_days} THEN '{band}'" for band, max_days in AGE_BANDS.items()
    )
    return (
        stock.join(
            masters.products(tables, "item_id", "product_family"), "item_id", "left"
        )
        .selectExpr("*", f"datediff(DATE '{tables.run_date}', invoice_date) AS age")
        .selectExpr("*", f"CASE {band_clauses} ELSE '{OLDEST_BAND}' END AS age_band")
        .groupBy("account_id", "product_family", "age_band")
        .agg(
            F.expr("coalesce(sum(quantity), 0) AS units"),
            sum_money("ext_net_price").alias("net_value"),
            F.expr("max(age) AS oldest_days"),
        )
    )


def compute_rollforward(tables: Tables, start_month: date, end_date: date) -> DataFrame:
    """Compute opening stock, units received, resold and returned, and closing stock per party and month."""
    start_month_sql = f"DATE '{start_month.replace(day=1)}'"
    shipments = tables.order_units.where(pool.IS_CHANNEL_UNIT).selectExpr(
        "account_id", "ship_date AS day", "quantity AS received"
    )
    resales = tables.resale_lines.where(
        f"{pool.IS_ACCEPTED} AND item_number IS DISTINCT FROM 'COTERM'"
    ).selectExpr("account_id", "sale_date AS day", "quantity AS sold")
    opening_stock = tables.stock_moves.where("source_code = 'MA'").selectExpr(
        "party_id", "date(moved_at) AS day", "quantity AS received"
    )
    movements = (
        shipments.unionByName(resales, allowMissingColumns=True)
        .join(masters.account(tables, "account_id", "party_id"), "account_id")
        .unionByName(opening_stock, allowMissingColumns=True)
        .where(
            f"party_id IS NOT NULL AND coalesce(received, sold) <> 0 AND day <= DATE '{end_date}'"
        )
    )
    # Bucket all movements before the start month into the prior month to form the opening balance.
    prior_month_sql = f"add_months({start_month_sql}, -1)"
    monthly_flows = aggregate_by_key(
        movements.selectExpr(
            "*", f"greatest(trunc(day, 'MM'), {prior_month_sql}) AS month"
        ),
        ["party_id", "month"],
        """struct(
            sum(received) AS received, sum(greatest(sold, 0)) AS resold, -sum(least(sold, 0)) AS taken_back
        ) AS flows""",
    )
    return (
        aggregate_by_key(
            monthly_flows,
            ["party_id"],
            "map_from_entries(collect_list(struct(month, flows))) AS months",
        )
        .selectExpr(
            "*",
            f"explode(sequence({prior_month_sql}, DATE '{end_date}', INTERVAL 1 MONTH)) AS month_start",
        )
        .selectExpr(
            "party_id",
            "month_start",
            *[
                f"coalesce(months[month_start].{flow}, 0) AS {flow}"
                for flow in ("received", "resold", "taken_back")
            ],
        )
        .selectExpr("*", "received + taken_back - resold AS change")
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY party_id ORDER BY month_start) AS closing",
        )
        .where(f"month_start >= {start_month_sql}")
        .selectExpr(
            "party_id",
            "month_start",
            "closing - change AS opening",
            "received",
            "resold",
            "taken_back",
            "closing",
        )
    )


def _get_invoice_lines(tables: Tables) -> DataFrame:
    return tables.invoice_lines.where("line_type = 'LINE'").withColumnRenamed(
        "order_line_id", "line_id"
    )


def _get_unsold_stock(tables: Tables, invoices: DataFrame) -> DataFrame:
    """Return invoiced channel units and opening stock, excluding units resold, consumed by a co-term or credited.

    Resale lines count regardless of status, including open and disputed ones.
    """
    units = tables.order_units.where(pool.IS_CHANNEL_UNIT).selectExpr(
        "'R' AS source",
        "unit_row_id AS source_id",
        f"{pool.SHIPPED_REF} AS unit_ref",
        *_ORDER_LINE_KEYS,
        "account_id",
        "item_id",
        "po_number",
        "serial_number",
        "contract_number",
        "ship_date",
        "quantity",
        "unit_price AS net_price",
        "list_price",
        "cost_amount",
    )
    shipped_units = join_skewed(
        pool.with_credited_flag(units, tables).where("NOT credited").drop("credited"),
        invoices,
        _ORDER_LINE_KEYS,
        "inner",
    )
    distributors = (
        masters.accounts(tables)
        .where("sales_channel = 'CHANNEL_PARTNER'")
        .select("party_id", "account_id")
    )
    opening_stock = (
        tables.stock_moves.where("source_code = 'MA'")
        .join(masters.products(tables, "item_id"), "item_id", "left_semi")
        .join(tables.small(distributors), "party_id")
        .withColumn("net_price", parse_amount("price_text"))
        .selectExpr(
            "'H' AS source",
            "move_id AS source_id",
            f"{pool.OPENING_REF} AS unit_ref",
            "account_id",
            "item_id",
            "po_number",
            "from_serial AS serial_number",
            "invoice_number",
            "date(moved_at) AS invoice_date",
            "quantity",
            "net_price",
        )
    )
    resold_refs = select_distinct_keys(
        tables.resale_lines.where("quantity > 0"), "link_ref AS unit_ref"
    )
    consumed_po_numbers = select_distinct_keys(
        tables.resale_lines.where("item_number = 'COTERM' AND link_doc IS NULL"),
        "link_ref AS po_number",
    )
    # Flag and filter, because Spark would push anti joins into both branches of the union and compute their keys twice.
    stock = flag_matches(
        shipped_units.unionByName(opening_stock, allowMissingColumns=True),
        resold_refs,
        "resold",
    )
    return (
        flag_matches(stock.where("NOT resold"), consumed_po_numbers, "consumed")
        .where("NOT consumed")
        .drop("resold", "consumed")
        .withColumns(
            {
                "ext_net_price": money("net_price * quantity"),
                "ext_cost": money("cost_amount * quantity"),
            }
        )
    )
