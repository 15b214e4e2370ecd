"""Enrich order lines with list prices and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.money import money
from unitledger.operators.picks import first_row_per_key, aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.lines.attributes import attribute
from unitledger.plans.lines.classification import IS_COTERM
from unitledger.sources.tables import Tables

REPORTING_CURRENCY = "USD"


@attribute("price_source")
def with_list_price(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``list_price`` and its ``price_source``.

    Seat-priced and co-term lines use their own list price. Other lines use the effective price
    on their price list, falling back to its secondary lists when that price is missing or 0.
    Return lines always use the price lists and accept a price of 0.
    """
    secondary_lists = aggregate_by_key(
        masters.get_lookup_rows(t, "SECONDARY_LIST").withColumnRenamed(
            "attribute1", "price_list"
        ),
        ["price_list"],
        "collect_set(attribute2) AS secondary_lists",
    )
    price_source_sql = f"""CASE
        WHEN line_category <> 'RETURN' AND unit_list_price > 0 AND seat_priced_flag = 'Y' THEN 'SEAT'
        WHEN line_category <> 'RETURN' AND unit_list_price > 0 AND {IS_COTERM} THEN 'COTERM'
        WHEN own_price <> 0 OR line_category = 'RETURN' AND own_price = 0 THEN 'LIST'
        WHEN secondary_price IS NOT NULL THEN 'SECONDARY'
        WHEN own_price = 0 THEN 'LIST'
    END"""
    list_price_sql = """CASE
        WHEN price_source = 'LIST' THEN own_price
        WHEN price_source = 'SECONDARY' THEN secondary_price
        WHEN price_source IS NOT NULL THEN unit_list_price
    END"""
    return (
        lines.join(masters.products(t, "item_id", "prices"), "item_id", "left")
        .join(t.small(secondary_lists), "price_list", "left")
        .withColumns(
            {
                "own_price": F.expr(
                    _effective_price_sql("entry.price_list = price_list")
                ),
                "secondary_price": F.expr(
                    _effective_price_sql(
                        "array_contains(secondary_lists, entry.price_list)"
                    )
                ),
            }
        )
        .withColumn("price_source", F.expr(price_source_sql))
        .withColumn("list_price", F.expr(list_price_sql))
        .drop("prices", "secondary_lists", "own_price", "secondary_price")
    )


@attribute("ledger_rate")
def with_exchange_rates(lines: DataFrame, t: Tables) -> DataFrame:
    """Add the booking date's corporate rates to the ledger and reporting currencies, and the converted amounts.

    A rate missing for that exact date defaults to 1; ``rate_missing`` flags the lines that needed it for conversion.
    """
    corporate_rates = masters.get_lookup_rows(t, "DAILY_RATE").where(
        "tag = 'Corporate'"
    )
    rates = first_row_per_key(
        corporate_rates,
        ["attribute1", "attribute2", "start_date"],
        "lookup_code",
        ["rate"],
    )
    ledger_rates = rates.selectExpr(
        "attribute1 AS currency",
        "attribute2 AS ledger_currency",
        "start_date AS book_date",
        "rate AS ledger_rate",
    )
    reporting_rates = rates.where(f"attribute2 = '{REPORTING_CURRENCY}'").selectExpr(
        "attribute1 AS ledger_currency",
        "start_date AS book_date",
        "rate AS reporting_rate",
    )
    rate_missing_sql = f"""(ledger_rate IS NULL AND currency <> ledger_currency
        OR reporting_rate IS NULL AND ledger_currency <> '{REPORTING_CURRENCY}') IS TRUE"""
    # Reduce precision before applying the rate, or the product would exceed 38 digits and Spark would round twice.
    entered_amount_sql = "CAST(quantity * unit_price AS decimal(19,4))"
    return (
        lines.withColumn("book_date", F.expr("date(booked_at)"))
        .join(
            t.small(ledger_rates), ["currency", "ledger_currency", "book_date"], "left"
        )
        .join(t.small(reporting_rates), ["ledger_currency", "book_date"], "left")
        .withColumns(
            {
                "rate_missing": F.expr(rate_missing_sql),
                "ledger_rate": F.expr("coalesce(ledger_rate, 1)"),
                "reporting_rate": F.expr("coalesce(reporting_rate, 1)"),
            }
        )
        .withColumn("ledger_amount", money(f"{entered_amount_sql} * ledger_rate"))
        .withColumn("usd_amount", money("ledger_amount * reporting_rate"))
    )


def _effective_price_sql(list_predicate: str) -> str:
    """Return SQL for the first price whose entry matches ``list_predicate`` and is effective on the pricing date."""
    date_predicate = "pricing_date BETWEEN coalesce(entry.start_date, pricing_date) AND coalesce(entry.end_date, pricing_date)"
    return (
        f"get(filter(prices, entry -> {list_predicate} AND {date_predicate}), 0).price"
    )
