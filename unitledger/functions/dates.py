"""Column expressions for parsing, formatting and filtering dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_TEXT_DATE_PATTERN = r"\A\d\d-[A-Za-z]{3}-\d\d\z"
_SLASH_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)(\d{4}|\d\d)\z"


def parse_text_date(text: str) -> Column:
    """Parse a case-insensitive DD-MON-YY date with the year as 20YY. Return null for invalid input."""
    # Reorder to year-month-day and cast, which is several times faster than parsing with a format.
    month = f"find_in_set(upper(substr({text}, 4, 3)), '{_MONTHS}')"
    iso_date = f"concat('20', right({text}, 2), '-', {month}, '-', left({text}, 2))"
    return F.expr(
        f"IF({text} RLIKE r'{_TEXT_DATE_PATTERN}', try_cast({iso_date} AS date), NULL)"
    )


def parse_slash_date(text: str) -> Column:
    """Parse a month/day/year date, mapping two-digit years to 1950-2049. Return null for invalid input."""
    matched = F.regexp_substr(text, F.lit(_SLASH_DATE_PATTERN))
    expanded_20yy = F.regexp_replace(matched, r"/([0-4]\d)\z", "/20$1")
    return F.try_to_date(
        F.regexp_replace(expanded_20yy, r"/([5-9]\d)\z", "/19$1"), "M/d/yyyy"
    )


def format_text_date(date_col: Column | str) -> Column:
    """Format a date as DD-MON-YY."""
    return F.upper(F.date_format(date_col, "dd-MMM-yy"))


def is_in_date_range(
    timestamp_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp's date is within an inclusive range. A bound of None means unbounded."""
    conditions = [f"{timestamp_col} IS NOT NULL"]
    if start_date:
        conditions.append(f"{timestamp_col} >= TIMESTAMP_NTZ '{start_date}'")
    if end_date:
        conditions.append(
            f"{timestamp_col} < TIMESTAMP_NTZ '{end_date}' + INTERVAL 1 DAY"
        )
    return F.expr(" AND ".join(conditions))
