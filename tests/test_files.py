"""Test file decoding across character sets and report delivery. All test data is synthetic."""

from codecs import BOM_UTF8, BOM_UTF16_BE, BOM_UTF16_LE
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from tests.support.business import make_sample_tables
from tests.support.tables import bag, write_tables
from unitledger.plans.pos import jobs as pos
from unitledger.plans.reports import delivery
from unitledger.plans.reports import jobs as reports
from unitledger.sources import files, filesystem


@pytest.fixture
def many_tasks(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2001",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_bom_overrides_declared_charset_and_decode_errors_are_isolated(
    spark, many_tasks, tmp_path
):
    western_lines = ["Müller €", "", "œuvre"]
    utf16_edge_cases = [f"ੁĀਊĊ{n}😀ĀੁĊ"[n % 4 :] for n in range(300)]
    cases = {
        "plain": ("UTF-8", "\n".join(western_lines).encode(), western_lines),
        "marked": (
            "UTF-8",
            BOM_UTF8 + "\r".join(western_lines).encode(),
            western_lines,
        ),
        "western": (
            "WINDOWS-1252",
            "\r\n".join(western_lines).encode("cp1252") + b"\r\n\x81\r\n",
            [*western_lines, None],
        ),
        "undeclared": ("UTF-8", b"a\nM\xfcller\nb\xc3\nc", ["a", None, None, "c"]),
        "little": (
            "UTF-16LE",
            BOM_UTF16_LE + "\r\n".join([*utf16_edge_cases, "", ""]).encode("utf-16-le"),
            [*utf16_edge_cases, ""],
        ),
        "big": (
            "UTF-16BE",
            BOM_UTF16_BE + "\n".join(["", *utf16_edge_cases]).encode("utf-16-be"),
            ["", *utf16_edge_cases],
        ),
        "broken": (
            "UTF-16LE",
            "a\n\ud800\nb\nc".encode("utf-16-le", "surrogatepass")[:-1],
            ["a", None, "b", None],
        ),
    }
    for name, (_, data, _) in cases.items():
        (tmp_path / name).write_bytes(data)
    declared_charsets = [
        ("marked", "windows-1252"),
        ("western", "windows-1252"),
        ("big", "UTF-8"),
        ("broken", "utf-16le"),
    ]

    lines_df = files.read_numbered_lines(
        spark,
        str(tmp_path),
        spark.createDataFrame(declared_charsets, ["file_name", "charset"]),
    )

    assert bag(
        lines_df.select("file_path", "line_no", "charset", "decodable", "line_text")
    ) == bag(
        (f"file:{tmp_path}/{name}", line_no, charset, text is not None, text or None)
        for name, (charset, _, expected_lines) in cases.items()
        for line_no, text in enumerate(expected_lines, 1)
    )


def test_upload_quarantines_and_counts_undecodable_line(workspace, tmp_path):
    ws = workspace(write_tables(tmp_path / "data", **make_sample_tables()))
    source_path = tmp_path / "NORTH.csv"
    source_path.write_bytes(
        "header\n6/2/25,Gerät,,1\n6/2/25,RT-1,,1\n".encode("cp1252")
    )

    assert bag(pos.load_files(ws, str(source_path)).select("line_no")) == bag([(3,)])
    assert pos.upload(ws, mode="AS").select(
        "data_lines", "rejected_lines", "unit_rows"
    ).first() == (2, 1, 1)
    (reject,) = ws.read(pos.REJECTED_LINES).collect()
    assert (reject.file_name, reject.line_no, reject.reject_reason) == (
        "NORTH.csv",
        2,
        "UNDECODABLE",
    )
    assert reject.message.endswith("6/2/25,Gerät,,1".encode("cp1252").hex().upper())


def test_large_report_is_sorted_across_tasks_and_merged_into_one_file(
    spark, many_tasks, workspace, tmp_path, monkeypatch
):
    ws = workspace(write_tables(tmp_path / "data"))
    part_counts = []
    original_join_parts = filesystem.join_parts
    sources = ["hot.csv"] * 6 + ["HOT.csv", "../a b/ü%.csv", ""]
    rows = [
        (sources[n % 9], n, f"line\r{n}") for n in Random(0).sample(range(900), 900)
    ]

    def spy_join_parts(spark, folder: str, target: str) -> None:
        part_counts.append(len(list(Path(folder).glob("part-*"))))
        original_join_parts(spark, folder, target)

    monkeypatch.setattr(filesystem, "join_parts", spy_join_parts)
    lines_df = spark.createDataFrame(rows, ["source_file", "n", "line_text"])
    delivery.deliver_per_source(ws, "TEST", "head", lines_df, ["n"])

    report_files = dict(
        ws.read(delivery.DELIVERED_REPORTS)
        .select("source_file", "report_file")
        .collect()
    )
    assert {
        source: Path(ws.report_dir, name).read_bytes().decode()
        for source, name in report_files.items()
    } == {
        source: "head\n"
        + "".join(
            f"{text}\n" for row_source, _, text in sorted(rows) if row_source == source
        )
        for source in sources
    }
    assert max(part_counts) > 2 and len(list(Path(ws.report_dir).rglob("[!._]*"))) == 4
    assert bag(
        delivery.read_delivered_lines(ws).select("source_file", "line_text")
    ) == bag(row[::2] for row in rows)


@pytest.mark.parametrize("long_lines", [0, 12_000])
def test_small_reports_are_distributed_across_tasks(
    spark, workspace, tmp_path, monkeypatch, long_lines
):
    ws = workspace(write_tables(tmp_path / "data"))
    writer_task_ids = []
    original_join_parts = filesystem.join_parts
    sources = [f"{n}.csv" for n in range(300)] * 3 + ["long.csv"] * long_lines
    rows = [(source, n, f"line {n}") for n, source in enumerate(sources)]

    def spy_join_parts(spark, folder: str, target: str) -> None:
        writer_task_ids.extend(
            [part.name.partition(".")[0] for part in Path(folder).glob("part-*")]
        )
        original_join_parts(spark, folder, target)

    monkeypatch.setattr(filesystem, "join_parts", spy_join_parts)
    lines_df = spark.createDataFrame(
        Random(0).sample(rows, len(rows)), ["source_file", "n", "line_text"]
    )
    delivery.deliver_per_source(ws, "TEST", "head", lines_df, ["n"])

    report_files = dict(
        ws.read(delivery.DELIVERED_REPORTS)
        .select("source_file", "report_file")
        .collect()
    )
    assert {
        source: Path(ws.report_dir, name).read_text()
        for source, name in report_files.items()
    } == {
        source: "head\n"
        + "".join(f"{text}\n" for row_source, _, text in rows if row_source == source)
        for source in set(sources)
    }
    assert len(list(Path(ws.report_dir).rglob("[!._]*"))) == len(report_files)
    assert max(Counter(writer_task_ids).values()) < 100


def test_empty_input_delivers_only_registration_report(workspace, tmp_path):
    ws = workspace(write_tables(tmp_path / "data"))

    (report,) = reports.deliver_reports(ws).collect()

    assert report.report_file.startswith(f"registration_{date.today():%Y}")
    assert Path(ws.report_dir, report.report_file).read_text().count("\n") == 1


def test_delimited_line_formats_values_with_and_without_quoting(spark):
    rows = [('a~"b",\n', None, "", Decimal("-0.5"), date(2025, 3, 9))]
    df = spark.createDataFrame(
        rows, "a string, b string, c string, d decimal(18,2), e date"
    )

    assert df.select(
        files.format_delimited_line(df, "~"),
        files.format_delimited_line(df, ",", quoted=True),
    ).first() == (
        'a~"b",~~~-0.50~09-MAR-25',
        '"a~""b"",",,"",-0.50,09-MAR-25',
    )
