"""Input tables padded with a large history of settled sales, for testing scan pruning."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.reads import ScanMetrics
from tests.support.tables import arrow_schema
from unitledger.sources.schemas import SCHEMAS

HISTORY = 100_000


def make_historical_sale(sale_id: int) -> dict[str, dict]:
    """Build rows, keyed by table, for a synthetic historical sale unrelated to any incoming message or line."""
    line = {"line_id": sale_id, "order_number": sale_id, "item_id": 1}
    contract = {"contract_number": f"!{-sale_id}"}
    return {
        "order_lines": {
            **line,
            "top_model_line_id": sale_id,
            "line_category": "ORDER",
            "line_kind": "MODEL",
            "ordered_item": "OLD",
            "status": "CLOSED",
            "queue_flag": "P",
            "invoice_flag": "P",
        },
        "invoice_lines": {
            "invoice_line_id": sale_id,
            "invoice_id": sale_id,
            "order_line_id": sale_id,
            "item_id": 1,
            "trx_class": "INV",
            "origin": "ORDER ENTRY",
            "line_type": "LINE",
        },
        "order_units": {
            **line,
            **contract,
            "unit_row_id": sale_id,
            "batch_id": sale_id,
            "parent_flag": "Y",
        },
        "release_holds": {
            **contract,
            "hold_id": sale_id,
            "invoice_id": sale_id,
            "line_id": sale_id,
            "order_number": sale_id,
            "data_source": "ERP",
            "event_type": ("REG", "CASH", "DEL", "CASH")[sale_id % 4],
        },
        "install_base": {
            **contract,
            "record_id": sale_id,
            "service_line_id": sale_id,
            "service_item_id": 1,
            "sold_line_id": sale_id,
            "license_number": f"L{-sale_id}",
            "item_id": sale_id,
            "serial_number": f"!{-sale_id}",
            "contract_status": "ACTIVE",
            "cover_status": "ACTIVE",
            "registered_text": "01-JAN-20",
        },
        "inbound_feed": {
            "message_id": sale_id,
            "kind": "CASH",
            "status": "APP",
            "receipt_id": sale_id,
            "invoice_id": sale_id - sale_id % 2,
        },
        "stock_moves": {
            **line,
            "move_id": sale_id,
            "source_code": ("ORDER ENTRY", "RMA")[sale_id % 2],
            "moved_at": datetime(2020, 1, 1),
            "warehouse": "OLD",
            "from_serial": f"!{-sale_id}",
            "to_serial": f"!{-sale_id}",
        },
    }


def write_tables_with_history(output_dir: Path, recent_dir: str) -> str:
    """Copy the tables in ``recent_dir`` to ``output_dir``, prepending a historical row group to the sales tables."""
    sales = [make_historical_sale(sale_id) for sale_id in range(-2 * HISTORY, -HISTORY)]
    for name in SCHEMAS:
        with pq.ParquetWriter(
            output_dir / f"{name}.parquet", arrow_schema(name)
        ) as writer:
            if name in sales[0]:
                writer.write_table(
                    pa.Table.from_pylist(
                        [sale[name] for sale in sales], arrow_schema(name)
                    )
                )
            writer.write_table(pq.read_table(Path(recent_dir, f"{name}.parquet")))
    return str(output_dir)


def find_unpruned_scans(metrics: ScanMetrics, tables: list[str]) -> dict[str, int]:
    """Return scanned row counts for tables with at least 20% of ``HISTORY`` rows read, or no recorded reads."""
    return {
        table: metrics.rows(table)
        for table in tables
        if not 0 < metrics.rows(table) < HISTORY / 5
    }
