"""String column expressions for distributor files, item numbers and messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field (inner quotes escaped by doubling) or an unquoted field. Possessive quantifiers
# let lines of any length match without backtracking or recursion.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'

# Matches one serial number in a multi-value field.
_SERIAL_TOKEN_PATTERN = r"[^,][^ /][^\[\s]+"


def is_csv_line(line: Column | str) -> Column:
    """Check whether a line is well-formed CSV, with every field unquoted or properly quoted."""
    return F.regexp_like(
        line, F.lit(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z")
    )


def csv_fields(line: Column | str) -> Column:
    """Split a line that passes ``is_csv_line`` into unquoted, untrimmed fields. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return F.transform(raw_fields, unquote)


def extract_serial_numbers(text: Column | str) -> Column:
    """Extract the serial numbers from a field in order. Semicolons are removed, not treated as delimiters."""
    tokens = F.regexp_extract_all(
        F.translate(text, ",", " "), F.lit(_SERIAL_TOKEN_PATTERN), 0
    )

    def clean_token(token: Column) -> Column:
        serial = F.translate(F.trim(token), ";", "")
        return F.when(serial != "", serial)

    return F.transform(tokens, clean_token)


def typed_quantity(text: Column | str) -> Column:
    """Parse an optionally signed integer of up to six digits. Return null for invalid input."""
    return F.regexp_substr(text, F.lit(r"\A[+-]?\d{1,6}\z")).cast("int")


def to_wildcard_pattern(text: Column | str) -> Column:
    """Convert a manually entered number to a LIKE pattern, replacing dashes and inner spaces with ``%``."""
    return F.regexp_replace(F.trim(text), "[- %]+", "%")


def parse_canonical_id(text: Column | str) -> Column:
    """Parse an integer ID in canonical decimal form. Return null for any other input, such as ``007``."""
    return F.regexp_substr(text, F.lit(r"\A(0|-?[1-9]\d*)\z")).try_cast("bigint")


def extract_support_package(item_number: Column | str) -> Column:
    """Extract the three characters after a service item's third dash, or its first three if it has fewer dashes."""
    return F.substring(F.regexp_replace(item_number, r"\A([^-]*-){3}", ""), 1, 3)


def format_failed_checks(checks: Mapping[str, str]) -> Column:
    """Concatenate the labels whose SQL condition is true, in order, each prefixed with ``:=:`` (empty if none)."""
    parts = [
        f"IF({condition}, ':=:{label}', '')" for label, condition in checks.items()
    ]
    return F.expr(f"concat({', '.join(parts)})")


def to_yn_flag(condition: Column | str) -> Column:
    """Return Y if the condition is true and N if it is false or null."""
    if isinstance(condition, str):
        return F.expr(f"IF({condition}, 'Y', 'N')")
    return F.when(condition, "Y").otherwise("N")
