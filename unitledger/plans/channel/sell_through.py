"""Channel sell-through metrics from resale lines: duplicate sales reports, partner reach and resale lag."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans.channel import pool
from unitledger.sources.tables import Tables

# 2**14 registers per sketch give a standard error below 1 percent.
SKETCH_BITS = 14
LAG_PERCENTILES = (50, 90, 99)


def find_repeated_serials(t: Tables) -> DataFrame:
    """Return the serial numbers whose reported sales exceed their returns by at least two."""
    resales = (
        t.resale_lines.where(f"{pool.IS_ACCEPTED} AND quantity <> 0")
        .selectExpr(
            "upper(trim(serial_number)) AS serial_key",
            "quantity > 0 AS is_sale",
            "account_id",
            "sale_date",
        )
        .where("serial_key <> ''")
    )
    return aggregate_by_key(
        resales,
        ["serial_key"],
        "count_if(is_sale) AS sale_count",
        "count_if(NOT is_sale) AS return_count",
        "count(DISTINCT IF(is_sale, account_id, NULL)) AS account_count",
        "min(IF(is_sale, sale_date, NULL)) AS first_sale_date",
        "max(IF(is_sale, sale_date, NULL)) AS last_sale_date",
    ).where("sale_count - return_count >= 2")


def estimate_partner_reach(t: Tables) -> DataFrame:
    """Estimate distinct end customers and resellers per distributor and quarter.

    Rows with a null ``account_id`` are channel-wide totals.
    Only fixed-size HyperLogLog sketches are shuffled, never the names.
    """
    metric_columns = {"end_customers": "end_customer", "resellers": "reseller_name"}
    sales = t.resale_lines.where(
        f"{pool.IS_ACCEPTED} AND quantity > 0 AND account_id IS NOT NULL AND sale_date IS NOT NULL"
    )
    sales = sales.selectExpr(
        "explode(array(account_id, NULL)) AS account_id",
        "trunc(sale_date, 'QUARTER') AS quarter_start",
        *[
            f"nullif(translate(trim({name}), '{ascii_lowercase}', '{ascii_uppercase}'), '') AS {name}"
            for name in metric_columns.values()
        ],
    )
    return aggregate_by_key(
        sales,
        ["account_id", "quarter_start"],
        "count(*) AS line_count",
        *[
            f"hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS})) AS {metric}"
            for metric, name in metric_columns.items()
        ],
    )


def compute_unit_lags(t: Tables) -> DataFrame:
    """Return the units shipped to distributors, with ``lag_days`` from shipment to first resale (null if unsold)."""
    units = t.order_units.where(
        f"{pool.IS_CHANNEL_UNIT} AND account_id IS NOT NULL AND ship_date IS NOT NULL"
    )
    return join_skewed(
        units.selectExpr("*", f"{pool.SHIPPED_REF} AS unit_ref"),
        pool.get_first_resale_dates(t),
        ["unit_ref"],
    ).selectExpr(
        "unit_row_id",
        "account_id",
        "item_id",
        "ship_date",
        "unit_price",
        "datediff(resale_date, ship_date) AS lag_days",
    )


def compute_lag_percentiles(t: Tables) -> DataFrame:
    """Compute the approximate ``LAG_PERCENTILES`` of resale lag per distributor.

    Uses a mergeable sketch with a relative rank error of 1 in 10,000.
    """
    fractions = ", ".join(f"{percent / 100}" for percent in LAG_PERCENTILES)
    return aggregate_by_key(
        compute_unit_lags(t).where("lag_days IS NOT NULL"),
        ["account_id"],
        "count(*) AS unit_count",
        f"percentile_approx(lag_days, array({fractions}), 10000) AS lags",
    ).selectExpr(
        "account_id",
        "unit_count",
        *[f"lags[{i}] AS p{percent}_days" for i, percent in enumerate(LAG_PERCENTILES)],
    )
