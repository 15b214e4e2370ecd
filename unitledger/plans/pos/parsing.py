"""Parse raw lines into typed rows of one unit each. Invalid lines are rejected without failing their file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.functions.dates import parse_slash_date, parse_text_date
from unitledger.functions.money import typed_amount
from unitledger.functions.text import (
    csv_fields,
    is_csv_line,
    extract_serial_numbers,
    typed_quantity,
)
from unitledger.operators.joins import join_substrings, join_skewed
from unitledger.operators.picks import aggregate_by_key
from unitledger.operators.ranges import explode_range
from unitledger.plans import masters
from unitledger.sources.tables import Tables

FILE_NAME = "substring_index(file_path, '/', -1) AS file_name"

# The fields that a layout can map to column positions, named by their lower-cased lookup codes.
FIELDS = (
    "date_invoiced",
    "date_shipped",
    "invoice_number",
    "disti_cust_number",
    "po_number",
    "item_number",
    "serial_number",
    "quantity",
    "selling_price",
    "ext_pos_amt",
    "reseller_name",
    "end_cust_name",
)


def _parse_reported_date(text: str) -> Column:
    return F.coalesce(parse_slash_date(text), parse_text_date(text))


# Maps each typed field to (parser, regex). A parse failure is an error only if the text matches the regex.
# An unparseable date without any separator becomes null instead of rejecting the line.
TYPED_FIELDS = {
    "date_invoiced": (_parse_reported_date, "[/-]"),
    "date_shipped": (_parse_reported_date, "[/-]"),
    "ext_pos_amt": (typed_amount, "[^ ]"),
    "quantity": (typed_quantity, "[^ ]"),
    "selling_price": (typed_amount, "[^ ]"),
}

_REJECT_MESSAGE = """CASE reject_reason
    WHEN 'MALFORMED' THEN 'The line has a stray quote'
    WHEN 'UNMAPPED' THEN 'The file name matches no layout, or several'
    WHEN 'BAD_FIELD' THEN concat('Cannot read ', bad_field)
END"""


def load_data_lines(raw: DataFrame) -> DataFrame:
    """Drop header and blank lines, and split each ``well_formed`` CSV line into ``fields``."""
    return (
        raw.where("line_no <> 1 AND trim(line_text) <> ''")
        .selectExpr(
            "record_id", "batch_number", FILE_NAME, "line_no", "loaded_by", "line_text"
        )
        .withColumn("well_formed", is_csv_line("line_text"))
        .withColumn("fields", F.when(F.col("well_formed"), csv_fields("line_text")))
    )


def malformed_lines(loaded: DataFrame) -> DataFrame:
    """Return the loaded lines that are not valid CSV as rejects."""
    rejects = loaded.where("NOT well_formed").selectExpr(
        "*", "'MALFORMED' AS reject_reason", "string(NULL) AS bad_field"
    )
    return rejects.withColumn("message", F.expr(_REJECT_MESSAGE))


def map_fields(t: Tables, loaded: DataFrame) -> DataFrame:
    """Add each file's ``layout`` and extract the ``FIELDS`` as strings from the layout's column positions."""
    file_names = (
        loaded.select("file_name")
        .distinct()
        .selectExpr("*", "upper(file_name) AS upper_name")
    )
    partners = masters.select_lookup(t, "POS_PARTNER", "lookup_code", "meaning")
    layouts = aggregate_by_key(
        join_substrings(file_names, "upper_name", partners, "lookup_code"),
        ["file_name"],
        "IF(min(meaning) = max(meaning), min(meaning), NULL) AS layout",
    )
    field_mappings = t.lookup_values.where(
        F.col("lookup_code").isin([field.upper() for field in FIELDS])
    ).where("number1 > 0")
    positions = aggregate_by_key(
        field_mappings.withColumnRenamed("lookup_type", "layout"),
        ["layout"],
        *[
            f"max(number1) FILTER (WHERE lookup_code = '{field.upper()}') AS {field}"
            for field in FIELDS
        ],
    )
    return (
        join_skewed(loaded, layouts, ["file_name"])
        .join(t.small(positions), "layout", "left")
        .withColumns(
            {field: F.expr(f"try_element_at(fields, {field})") for field in FIELDS}
        )
        .drop("fields")
    )


def parse_fields(mapped: DataFrame) -> DataFrame:
    """Parse the ``TYPED_FIELDS`` and add a reject reason to invalid lines.

    ``reject_reason`` is MALFORMED, UNMAPPED or BAD_FIELD; ``bad_field`` names the first field
    that failed to parse. Only rejected lines keep their ``line_text``, and their typed fields are null.
    """
    parsed_cols = {
        f"_{field}": parser(field) for field, (parser, _) in TYPED_FIELDS.items()
    }
    failure_clauses = [
        f"WHEN _{field} IS NULL AND {field} RLIKE '{pattern}' THEN '{field}'"
        for field, (_, pattern) in TYPED_FIELDS.items()
    ]
    reason_expr = """CASE
        WHEN NOT well_formed THEN 'MALFORMED'
        WHEN layout IS NULL THEN 'UNMAPPED'
        WHEN bad_field IS NOT NULL THEN 'BAD_FIELD'
    END"""
    return (
        mapped.withColumns({field: F.trim(field) for field in TYPED_FIELDS})
        .withColumns(parsed_cols)
        .withColumn("bad_field", F.expr(f"CASE {' '.join(failure_clauses)} END"))
        .withColumn("reject_reason", F.expr(reason_expr))
        .withColumns(
            {
                "message": F.expr(_REJECT_MESSAGE),
                "line_text": F.expr("IF(reject_reason IS NULL, NULL, line_text)"),
                **{
                    field: F.expr(f"IF(bad_field IS NULL, _{field}, NULL)")
                    for field in TYPED_FIELDS
                },
            }
        )
        .drop(*parsed_cols)
    )


def parse_lines(t: Tables, loaded: DataFrame) -> DataFrame:
    """Map loaded lines to named columns and parse the typed fields."""
    return parse_fields(map_fields(t, loaded))


def explode_unit_rows(parsed: DataFrame) -> DataFrame:
    """Explode accepted lines into unit rows with status N, numbered by ``split_no``.

    A multi-unit line produces one row per listed serial, or one per unit if it has no serials.
    Its parent line is retained as ``split_no`` 0 with status S.
    """
    lines = (
        parsed.where("reject_reason IS NULL")
        .selectExpr(
            "record_id",
            "batch_number",
            "file_name",
            "loaded_by",
            *FIELDS,
            "(abs(quantity) > 1) IS TRUE AS several",
        )
        .withColumn(
            "serials", F.when(F.col("several"), extract_serial_numbers("serial_number"))
        )
    )
    last_split_expr = "IF(several, coalesce(array_size(serials), abs(quantity)), 1)"
    return (
        explode_range(lines, "IF(several, 0, 1)", last_split_expr, "split_no")
        .withColumns(
            {
                "split_no": F.expr("int(split_no)"),
                "status": F.expr("IF(split_no = 0, 'S', 'N')"),
                "quantity": F.expr(
                    "IF(several AND split_no > 0, IF(quantity < 0, -1, 1), quantity)"
                ),
                "serial_number": F.expr(
                    "IF(several AND split_no > 0, serials[int(split_no) - 1], serial_number)"
                ),
            }
        )
        .drop("several", "serials")
    )


def count_lines_by_file(parsed: DataFrame) -> DataFrame:
    """Count data lines by parse outcome and sum the net quantity for each batch and file."""
    return aggregate_by_key(
        parsed,
        ["batch_number", "file_name"],
        "count(*) AS data_lines",
        "count_if(reject_reason = 'MALFORMED') AS malformed_lines",
        "count_if(reject_reason = 'UNMAPPED') AS unmapped_lines",
        "count_if(reject_reason = 'BAD_FIELD') AS bad_lines",
        "count_if(reject_reason IS NULL) AS accepted_lines",
        "coalesce(sum(quantity), 0) AS net_quantity",
    )
