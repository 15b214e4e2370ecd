"""Read distributor text files in various encodings and write human-readable report files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.functions.dates import format_text_date
from unitledger.operators.numbering import rank_within_key, with_running_totals
from unitledger.operators.picks import aggregate_by_key
from unitledger.sources import filesystem
from unitledger.sources.scratch import materialize_for_join, materialize

DEFAULT_CHARSET = "UTF-8"

# Creating a file costs far more than writing a line. These set the target number of small reports per task and the
# line count above which a report is treated as large. Neither affects file contents.
REPORTS_PER_TASK = 50
LARGE_REPORT_MIN_LINES = 10_000

_FILE_COLUMNS = ["file_path", "modified_at", "charset"]
_IS_UTF16 = "charset IN ('UTF-16LE', 'UTF-16BE')"


def read_numbered_lines(
    spark: SparkSession, path: str, charset: str | DataFrame | None = None
) -> DataFrame:
    """Read numbered lines from a file, or recursively from a directory.

    Returns (file_path, modified_at, line_no, charset, decodable, line_text, bad_bytes).

    A file's charset comes from its byte-order mark (BOM), falling back to the declared charset, then UTF-8. ``charset``
    is either one name for all files or a DataFrame of (file_name, charset). UTF-16LE, UTF-16BE and ASCII-compatible
    charsets are supported. ``line_text`` is null for empty and undecodable lines. An undecodable line is preserved in
    ``bad_bytes`` and does not affect other lines. Large files are split across multiple tasks.
    """
    chunks = materialize(
        _read_byte_chunks(spark, path).withColumn(
            "piece", F.expr("decode(binary(piece), 'ISO-8859-1')")
        )
    )
    file_charsets = materialize_for_join(_detect_charsets(chunks, charset))
    chunks = chunks.join(file_charsets, "file_path")
    lines = chunks.where(f"NOT {_IS_UTF16}").selectExpr(
        *_FILE_COLUMNS,
        "place",
        r"posexplode(split(regexp_replace(piece, '\r\\z', ''), '\r')) AS (part, piece)",
    )
    if not file_charsets.where(_IS_UTF16).isEmpty():
        lines = lines.unionByName(_assemble_utf16_lines(chunks.where(_IS_UTF16)))
    raw_bytes = F.encode("piece", "ISO-8859-1")
    return (
        rank_within_key(lines, ["file_path"], ["place", "part"], "line_no")
        .withColumns(
            {"raw": raw_bytes, "text": _try_decode(raw_bytes, F.col("charset"))}
        )
        .selectExpr(
            "file_path",
            "modified_at",
            "int(line_no) AS line_no",
            "charset",
            "text IS NOT NULL AS decodable",
            "nullif(text, '') AS line_text",
            "IF(text IS NULL, raw, NULL) AS bad_bytes",
        )
    )


def format_current_timestamp() -> str:
    """Format the current timestamp for use in a report file name."""
    return f"{datetime.now():%Y%m%d_%H%M%S_%f}"


def format_delimited_line(
    df: DataFrame, separator: str, quoted: bool = False
) -> Column:
    """Format all columns as one delimited line.

    Nulls become empty fields, dates use DD-MON-YY, and strings are stripped of line feeds and optionally quoted.
    """

    def format_field(name: str, dtype: str) -> Column:
        text = F.replace(F.col(name).cast("string"), F.lit("\n"))
        if dtype == "string" and quoted:
            return F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
        return format_text_date(name) if dtype == "date" else text

    return F.array_join(
        F.array(*[format_field(name, dtype) for name, dtype in df.dtypes]),
        separator,
        "",
    )


def write_reports(
    lines: DataFrame,
    sort_columns: Sequence[str],
    report_files: DataFrame,
    header: str,
    report_dir: str,
) -> None:
    """Write a new UTF-8 file per ``report_file`` in ``report_files``: the header, then its sorted ``line_text``.

    Small reports are distributed across tasks. A large report is sorted and written by multiple tasks, and its
    part files are then concatenated in order. A file appears under its final name only once it is complete.
    """
    spark = lines.sparkSession
    headers = report_files.select(
        "report_file", F.lit(header).alias("line_text"), F.lit(False).alias("is_row")
    )
    df = lines.select(
        "report_file", *{"line_text", *sort_columns}, F.lit(True).alias("is_row")
    )
    df = df.unionByName(headers, allowMissingColumns=True)
    with filesystem.temporary_folder(spark, f"{report_dir}/_parts") as parts_dir:
        for sorted_df in _partition_and_sort_for_write(
            df, ["report_file", "is_row", *sort_columns], report_files.count()
        ):
            sorted_df.select("report_file", "line_text").write.mode(
                "append"
            ).partitionBy("report_file").text(parts_dir)
        for (file_name,) in report_files.select("report_file").toLocalIterator():
            filesystem.join_parts(
                spark,
                f"{parts_dir}/report_file={file_name}",
                f"{report_dir}/{file_name}",
            )


def read_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the reports under ``report_dir`` as (report_file, line_no, line_text), splitting on line feeds only."""
    lines = _read_byte_chunks(spark, report_dir).selectExpr(
        "file_name AS report_file", "place", "piece AS line_text"
    )
    return rank_within_key(lines, ["report_file"], ["place"], "line_no").select(
        "report_file", "line_no", "line_text"
    )


def _partition_and_sort_for_write(
    df: DataFrame, sort_columns: Sequence[str], report_count: int
) -> list[DataFrame]:
    """Partition and sort report rows so that no task writes too many lines or files.

    Spark sizes sort partitions by bytes, which would put thousands of small reports in one task. Only reports that are
    large, or hold a large share of all lines, are range-partitioned. The rest are hash-partitioned by ``report_file``.
    """
    if report_count <= REPORTS_PER_TASK:
        return [df.orderBy(*sort_columns)]
    line_threshold = min(LARGE_REPORT_MIN_LINES, df.count() // REPORTS_PER_TASK)
    line_counts = aggregate_by_key(df, ["report_file"], "count(*) AS lines")
    large_reports = materialize_for_join(
        line_counts.where(f"lines > {line_threshold}").select("report_file")
    )
    small_report_rows = df.join(large_reports, "report_file", "left_anti").repartition(
        ceil(report_count / REPORTS_PER_TASK), "report_file"
    )
    return [
        small_report_rows.sortWithinPartitions(*sort_columns),
        df.join(large_reports, "report_file", "left_semi").orderBy(*sort_columns),
    ]


def _read_byte_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Split files on line-feed bytes into unvalidated chunks (``piece``), each with its file position (``place``)."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "convert_timezone('UTC', _metadata.file_modification_time) AS modified_at",
        "_metadata.file_size",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS position) AS place",
        "value AS piece",
    )


def _detect_charsets(
    chunks: DataFrame, declared_charset: str | DataFrame | None
) -> DataFrame:
    """Detect each file's charset and return (file_path, charset, marked), where ``marked`` indicates a BOM.

    Spark's reader strips the UTF-8 BOM, so it is inferred from three missing bytes.
    """
    bom_charset_expr = """CASE
        WHEN max(file_size) - sum(length(piece) + 1) IN (2, 3) THEN 'UTF-8'
        WHEN min_by(left(piece, 2), place) = 'ÿþ' THEN 'UTF-16LE'
        WHEN min_by(left(piece, 2), place) = 'þÿ' THEN 'UTF-16BE'
    END"""
    files = aggregate_by_key(
        chunks, ["file_path", "file_name"], f"{bom_charset_expr} AS mark"
    )
    if isinstance(declared_charset, DataFrame):
        files = files.join(
            aggregate_by_key(
                declared_charset, ["file_name"], "min(charset) AS declared"
            ),
            "file_name",
            "left",
        )
    else:
        files = files.withColumn("declared", F.lit(declared_charset).cast("string"))
    charset_expr = f"coalesce(mark, upper(declared), '{DEFAULT_CHARSET}') AS charset"
    return files.selectExpr("file_path", charset_expr, "mark IS NOT NULL AS marked")


def _assemble_utf16_lines(chunks: DataFrame) -> DataFrame:
    """Reassemble UTF-16 lines from chunks. A line-feed byte ends a line only if its code unit's other byte is zero."""
    is_little_endian = "charset = 'UTF-16LE'"
    null_byte = "char(0)"
    chunks_with_offsets = with_running_totals(
        chunks, ["file_path", "place"], {"bytes_so_far": "length(piece) + 1"}
    )
    chunks_with_offsets = chunks_with_offsets.withColumn(
        "start", F.expr("bytes_so_far - length(piece) - 1")
    )
    file_offsets = materialize_for_join(
        aggregate_by_key(chunks_with_offsets, ["file_path"], "min(start) AS origin")
    )
    flagged_chunks = chunks_with_offsets.join(file_offsets, "file_path").selectExpr(
        *_FILE_COLUMNS,
        "place",
        "IF(marked AND start = origin, substr(piece, 3), piece) AS piece",
        f"int({is_little_endian} AND (start - origin) % 2 = 1 AND startswith(piece, {null_byte})) AS opens",
        f"int(NOT {is_little_endian} AND (bytes_so_far - origin) % 2 = 0 AND endswith(piece, {null_byte})) AS closes",
        "start - origin + 1 = file_size AS is_last_byte",
        "bytes_so_far - origin = file_size AS before_last_byte",
    )
    flagged_chunks = flagged_chunks.where("opens = 0 OR NOT is_last_byte")
    trimmed_chunks = with_running_totals(
        flagged_chunks, ["file_path", "place"], {"breaks": "opens + closes"}
    ).selectExpr(
        "*",
        "breaks - closes AS line",
        r"substr(piece, opens + 1, length(piece) - closes) || IF(before_last_byte AND closes = 0, '\n', '') AS bare",
    )
    concat_chunks_expr = (
        r"array_join(sort_array(collect_list(struct(place, bare))).bare, '\n') AS piece"
    )
    has_trailing_cr = rf"endswith(piece, IF({is_little_endian}, '\r' || {null_byte}, {null_byte} || '\r'))"
    return aggregate_by_key(
        trimmed_chunks,
        [*_FILE_COLUMNS, "line"],
        "min(place) AS place",
        concat_chunks_expr,
    ).selectExpr(
        *_FILE_COLUMNS,
        "place",
        "0 AS part",
        f"left(piece, length(piece) - 2 * int({has_trailing_cr})) AS piece",
    )


def _try_decode(raw_bytes: Column, charset: Column) -> Column:
    """Decode bytes to text, returning null for malformed input that would fail the job in Spark's ``decode``."""

    def decode(data: bytes, encoding: str) -> str | None:
        try:
            return data.decode(encoding)
        except UnicodeDecodeError:
            return None

    def decode_batch(lines: pa.Array, charsets: pa.Array) -> pa.Array:
        return pa.array(
            map(decode, lines.to_pylist(), charsets.to_pylist()), pa.string()
        )

    return F.arrow_udf(decode_batch, "string")(raw_bytes, charset)
