"""Queries that run the distributor upload stages on a directory of tables. Stages that write use a trial workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.operators.joins import flag_matches
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans.pos import (
    interface,
    jobs,
    matching,
    parsing,
    suggestions,
    validation,
)
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import Workspace

ITEM_SIMILARITY_THRESHOLD = 0.5


def pos_upload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full upload, from raw lines to linked resale lines. Returns a summary of each load."""
    return jobs.upload(Workspace.trial(spark, data_dir))


def pos_reload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each load independently, so that a corrected file is not blocked. Returns each file's load history."""
    ws = Workspace.trial(spark, data_dir)
    jobs.upload(ws, one_by_one=True)
    return jobs.build_load_history(ws)


def pos_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of distributor files into staging as string fields, tagged with file name and batch number."""
    return jobs.load_files(Workspace.trial(spark, data_dir)).drop(
        "loaded_by", "line_text"
    )


def pos_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the fields of each well-formed line to named columns using the layout configured for its partner."""
    return _get_mapped_lines(Tables.load(spark, data_dir)).select(
        "record_id", "file_name", "layout", *parsing.FIELDS
    )


def pos_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates, amounts and quantities of mapped lines. Returns status S, or E with the field that failed."""
    ws = Workspace.trial(spark, data_dir)
    parsed = jobs.parse_lines(ws, parsing.load_data_lines(ws.source.pos_rows)).where(
        "well_formed AND layout IS NOT NULL"
    )
    return parsed.selectExpr(
        "record_id",
        "IF(bad_field IS NULL, 'S', 'E') AS status",
        "bad_field",
        *parsing.TYPED_FIELDS,
    )


def pos_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split multi-unit lines into one row per serial number, or per unit where there are no serials."""
    units = (
        _create_staged_workspace(spark, data_dir)
        .read(jobs.UNIT_ROWS)
        .where("split_no > 0")
    )
    return units.select("record_id", "split_no", "quantity", "serial_number")


def pos_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match distributor item texts to products: exactly, by wildcard or by country suffix."""
    t = Tables.load(spark, data_dir)
    reported_items = _get_mapped_lines(t).selectExpr("item_number AS item_text")
    texts = aggregate_by_key(
        reported_items, ["item_text"], "count(item_text) AS row_count"
    ).where("row_count > 0")
    return matching.match_items(t, texts).select(
        "item_text", "item_id", "tier", "row_count"
    )


def pos_serial_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported serial to a product using the install base and opening stock."""
    t = Tables.load(spark, data_dir)
    return matching.match_serials(
        t, matching.get_distinct_serial_texts(_get_unit_rows(t))
    )


def pos_serial_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reported serial is in the install base, to distinguish unknown serials from ambiguous ones."""
    t = Tables.load(spark, data_dir)
    return matching.flag_known_serials(
        t, matching.get_distinct_serial_texts(_get_unit_rows(t))
    )


def pos_partner_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the distributor's account, party and primary sites for each accepted line."""
    t = Tables.load(spark, data_dir)
    parsed = materialize(
        _get_parsed_lines(t).select(
            "record_id", "file_name", "disti_cust_number", "reject_reason"
        )
    )
    resolved = validation.with_partner(parsed.where("reject_reason IS NULL"), t)
    return resolved.select("record_id", "mass_file", *validation.PARTNER_COLUMNS)


def pos_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate unit rows: each needs a known partner, a known item and a date in an open period."""
    rows = jobs.validate_rows(_create_staged_workspace(spark, data_dir))
    return rows.select(
        "record_id", "split_no", "account_id", "item_id", "status", "reason"
    )


def pos_revalidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate failed rows with broader item matching, and flag the files that are no longer blocked."""
    rows = jobs.revalidate_file(_create_validated_workspace(spark, data_dir))
    return flag_matches(rows, interface.get_blocked_files(rows), "blocked").selectExpr(
        "record_id",
        "split_no",
        "file_name",
        "item_id",
        "status",
        "NOT blocked AS file_clear",
    )


def pos_interface_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fully valid files into resale batches and lines. One failed row blocks its entire file."""
    return jobs.interface_files(_create_validated_workspace(spark, data_dir))


def pos_exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that failed validation, with the submitted values and the user who loaded them."""
    return jobs.report_exceptions(_create_validated_workspace(spark, data_dir))


def pos_shipment_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid row was previously reported and whether it was ever shipped to this distributor."""
    t = Tables.load(spark, data_dir)
    valid_rows = validation.validate(t, materialize(_get_unit_rows(t))).where(
        "status = 'V'"
    )
    return validation.check_against_shipments(t, materialize(valid_rows))


def pos_item_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate products for each unmatched item text, so that clerks can add aliases."""
    t = Tables.load(spark, data_dir)
    return suggestions.suggest_items(t, _get_unit_rows(t))


def pos_item_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-join each unmatched item text to all products with a similar item number."""
    unmatched = materialize(pos_item_match(spark, data_dir).where("item_id IS NULL"))
    return suggestions.rank_similar_items(
        Tables.load(spark, data_dir), unmatched, ITEM_SIMILARITY_THRESHOLD
    )


def _get_mapped_lines(t: Tables) -> DataFrame:
    return parsing.map_fields(t, parsing.load_data_lines(t.pos_rows)).where(
        "well_formed"
    )


def _get_parsed_lines(t: Tables) -> DataFrame:
    return parsing.parse_lines(t, parsing.load_data_lines(t.pos_rows))


def _get_unit_rows(t: Tables) -> DataFrame:
    return parsing.explode_unit_rows(_get_parsed_lines(t)).where("split_no > 0")


def _create_staged_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    ws = Workspace.trial(spark, data_dir)
    jobs.split_lines(ws, _get_parsed_lines(ws.source))
    return ws


def _create_validated_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    ws = _create_staged_workspace(spark, data_dir)
    jobs.validate_rows(ws)
    return ws
