"""Tests for consecutive distributor uploads and each upload mode. All files contain synthetic data."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support.business import make_sample_tables
from tests.support.tables import bag, write_tables
from unitledger.plans.channel import jobs as channel
from unitledger.plans.pos import jobs as pos
from unitledger.streaming.jobs import take_in_files
from unitledger.streaming.runner import StreamSourceConfig

GOOD = "6/2/25,RT-1,SN1,1"
UNKNOWN_SERIAL = "6/2/25,RT-1,SN9,1"
BAD_ITEM = "6/2/25,XX,,1"


def write_upload_tables(data_dir: Path, *loads: list[str]) -> str:
    """Write the sample tables with one shipped router and one load of the same file per list of lines."""
    load_metadata = {"file_path": "/in/NORTH.csv", "loaded_at": datetime(2025, 6, 9)}
    rows = [
        {
            **load_metadata,
            "record_id": batch * 100 + n,
            "batch_number": batch,
            "line_no": n,
            "line_text": line,
        }
        for batch, lines in enumerate(loads, 1)
        for n, line in enumerate(["header", *lines], 1)
    ]
    router = {
        "unit_row_id": 1,
        "batch_id": 1,
        "account_id": 1,
        "item_id": 1,
        "serial_number": "SN1",
    }
    shipped_unit = router | {
        "status": "CLOSED",
        "parent_flag": "Y",
        "channel_flag": "P",
    }
    return write_tables(
        data_dir, **make_sample_tables(), pos_rows=rows, order_units=[shipped_unit]
    )


def test_each_mode_runs_only_its_stages_and_records_counts(workspace, tmp_path):
    ws = workspace(
        write_upload_tables(
            tmp_path / "data", [GOOD, UNKNOWN_SERIAL, "6/2/25,RT-1,,many"]
        )
    )

    def run_upload(mode: str) -> tuple:
        return (
            pos.upload(ws, mode=mode)
            .select("data_lines", "unchecked_rows", "interfaced_rows", "linked_rows")
            .first()
        )

    assert run_upload("L") == (0, 0, 0, 0) and ws.read(pos.LOADED_LINES).count() == 3
    assert run_upload("AS") == (3, 2, 0, 0) and not Path(ws.report_dir).exists()
    assert run_upload("R") == (3, 2, 0, 0) and Path(ws.report_dir).exists()
    assert run_upload("V") == (3, 0, 2, 1)

    counts_df = ws.read(pos.FILE_COUNTS).select(
        "stage", "accepted", "rejected", "total"
    )
    assert bag(counts_df) == bag([("PARSE", 2, 1, 3), ("VALIDATE", 2, 0, 2)])
    assert bag(ws.read(channel.LINK_COUNTS).select("linked", "rejected")) == bag(
        [(1, 1)]
    )
    assert bag(ws.tables.resale_lines.select("serial_number", "link_message")) == bag(
        [("SN1", None), ("SN9", "No single available unit has this serial number")]
    )


def test_streaming_and_batch_upload_rows_are_isolated(workspace, tmp_path):
    data_dir = write_upload_tables(tmp_path / "data", [GOOD])
    upload_path = tmp_path / "NORTH_other.csv"
    upload_path.write_text(f"header\n{BAD_ITEM}\n")
    ws = workspace(data_dir)

    pos.split_lines(ws, pos.parse_lines(ws, pos.load_files(ws, str(upload_path))))
    take_in_files(ws, StreamSourceConfig(data_dir)).awaitTermination()
    assert bag(ws.read(pos.UNIT_ROWS).select("file_name")) == bag([(upload_path.name,)])

    pos.load_files(ws, str(upload_path))
    loads_df = pos.upload_streamed(ws).select("file_name", "outcome", "linked_rows")
    assert bag(loads_df) == bag([("NORTH.csv", "INTERFACED", 1)])
