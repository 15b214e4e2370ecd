"""Column expressions for monetary amounts, which always use decimal types and round half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
COST_TYPE = "decimal(18,4)"

# The smallest amounts that overflow MONEY_TYPE and COST_TYPE.
MONEY_LIMIT, COST_LIMIT = 10**16, 10**14


def money(amount_expr: str) -> Column:
    """Cast a decimal SQL expression to the money type, rounding to the cent."""
    return F.expr(f"CAST({amount_expr} AS {MONEY_TYPE})")


def sum_money(amount_expr: str) -> Column:
    """Sum a decimal SQL expression and round to the cent. Return 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount_expr}), 0) AS {MONEY_TOTAL_TYPE})")


def parse_amount(text: Column | str) -> Column:
    """Parse an amount with an optional minus sign and fractional part. Return null for invalid input."""
    return F.regexp_substr(text, F.lit(r"\A-?\d+(\.\d+)?\z")).try_cast(MONEY_TYPE)


def typed_amount(text: Column | str) -> Column:
    """Parse a manually entered amount such as ``$1,234.50``. Return null for invalid input."""
    cleaned = F.translate(text, ",$", "")
    return F.regexp_substr(cleaned, F.lit(r"\A[+-]?\d{1,12}(\.\d+)?\z")).try_cast(
        MONEY_TYPE
    )
