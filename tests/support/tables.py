"""Helpers for writing small input tables and comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from unitledger.sources.schemas import SCHEMAS
from unitledger.statements import build_statement


@cache
def arrow_schema(name: str) -> pa.Schema:
    ddl = (
        SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
    )
    ddl = ddl.replace("array<struct<", "struct(").replace(">>", ")[]").replace(":", "")
    return (
        duckdb.connect().sql(f"CREATE TABLE t ({ddl}); FROM t").to_arrow_table().schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to Parquet from lists of dicts. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(name))
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=1000)
    return str(folder)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a mutable copy of the input tables."""
    db = duckdb.connect()
    for name in SCHEMAS:
        db.execute(
            f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return db


def fetch_records(db: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = db.execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def bag(rows) -> Counter:
    """Convert a DataFrame or an iterable of tuples to a multiset of rows for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan: the initial plan before an action, the final adaptive (AQE) plan after it."""
    return rows._jdf.queryExecution().executedPlan().toString()


def query_expected_rows(data_dir: str, name: str) -> Counter:
    """Run a named SQL statement in DuckDB and return its rows as a multiset."""
    return bag(connect(data_dir).execute(build_statement(name)).fetchall())
