"""Master data prepared for joins: lookups, products, accounts and sites.

Columns are passed as SQL expressions so that callers can alias them for their joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.picks import first_row_per_key
from unitledger.sources.tables import Tables

_ACCOUNT_COLUMNS = (
    "account_number",
    "party_id",
    "party_name",
    "sales_channel",
    "customer_class",
    "state",
    "postal_code",
)


def is_active_sql(t: Tables) -> str:
    """Return a SQL predicate for lookup rows that are enabled and effective on the run date."""
    run_date_sql = f"DATE '{t.run_date}'"
    return f"(enabled_flag = 'Y' AND {run_date_sql} BETWEEN coalesce(start_date, {run_date_sql}) AND coalesce(end_date, {run_date_sql}))"


def get_lookup_rows(t: Tables, lookup_type: str, live: bool = False) -> DataFrame:
    """Return the rows of a lookup type, only the active ones if ``live``. Codes are unique within a type."""
    lookup = t.lookup_values.where(f"lookup_type = '{lookup_type}'")
    return lookup.where(is_active_sql(t)) if live else lookup


def select_lookup(
    t: Tables, lookup_type: str, *columns: str, live: bool = False
) -> DataFrame:
    """Select columns from the rows of a lookup type for use in a join."""
    return t.small(get_lookup_rows(t, lookup_type, live).selectExpr(*columns))


def flag_in_lookup(
    df: DataFrame, t: Tables, lookup_type: str, value_sql: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether ``value_sql`` matches an active code of the lookup type."""
    codes = select_lookup(t, lookup_type, "lookup_code AS _code", live=True)
    joined = df.join(codes, F.expr(f"{value_sql} = _code"), "left")
    return joined.withColumn(flag_column, F.expr("_code IS NOT NULL")).drop("_code")


def products(t: Tables, *columns: str, where: str | None = None) -> DataFrame:
    """Select product columns for use in a join, optionally filtering rows by ``where``."""
    return t.small(
        (t.products.where(where) if where else t.products).selectExpr(*columns)
    )


def accounts(t: Tables) -> DataFrame:
    """Return one row per account, taken from the site with the lowest ``site_use_id``."""
    return first_row_per_key(
        t.customer_sites, ["account_id"], "site_use_id", _ACCOUNT_COLUMNS
    )


def account(t: Tables, *columns: str) -> DataFrame:
    """Select account columns for use in a join."""
    return t.small(accounts(t).selectExpr(*columns))


def get_party_names(t: Tables) -> DataFrame:
    """Return each party's name for use in a join, taken from the site with the lowest ``site_use_id``."""
    return t.small(
        first_row_per_key(t.customer_sites, ["party_id"], "site_use_id", ["party_name"])
    )
