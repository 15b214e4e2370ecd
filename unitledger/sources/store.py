"""Atomic writes across multiple Parquet tables.

A job often changes two tables at once, such as unit rows and their queue flags, and plain
Parquet cannot do that atomically. Each write therefore goes to a new directory, and a small
manifest, committed last, maps tables to their directories. Orphan files from an interrupted job
are in no manifest and are never read. Tables are merge-on-read: a write stores only the changed
rows and columns, and reads apply these deltas until enough accumulate to justify compaction.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from unitledger.operators.joins import reset_partitioning
from unitledger.operators.merge import union_all, update_by_key, upsert_by_key
from unitledger.operators.pruning import KeyRanges
from unitledger.sources import filesystem
from unitledger.sources.layouts import PartitionLayout, read_table, write_table
from unitledger.sources.tables import create_empty_df


@dataclass(frozen=True)
class Table:
    """Definition of a table maintained by the jobs. ``key`` is the merge key for updates and upserts.

    For tables that grow over time, ``ranged_by`` names the integer lookup column used for range pruning.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    ranged_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


class Store:
    """Single-writer store for the tables under one root directory. A second concurrent writer fails to commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest: dict = {"version": 0, "tables": {}, "notes": {}}
        self._in_transaction = False
        latest_manifest_name = filesystem.find_last_file_name(
            spark, f"{self.root}/_manifests/*.json"
        )
        if latest_manifest_name:
            self._load(int(latest_manifest_name.removesuffix(".json")))

    @contextmanager
    def transaction(self) -> Iterator[dict]:
        """Commit all writes in the block atomically. Nested blocks join the outer transaction.

        Yields a JSON-serializable metadata dictionary that is committed along with the tables.
        """
        if self._in_transaction:
            yield self._manifest["notes"]
            return
        while filesystem.exists(
            self.spark, self._manifest_path(self._manifest["version"] + 1)
        ):
            self._load(self._manifest["version"] + 1)
        committed_manifest, self._manifest = self._manifest, deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield self._manifest["notes"]
            if self._manifest != committed_manifest:
                self._manifest["version"] += 1
                path = self._manifest_path(self._manifest["version"])
                filesystem.publish_text(self.spark, path, json.dumps(self._manifest))
        except BaseException:
            self._manifest = committed_manifest
            raise
        finally:
            self._in_transaction = False

    def snapshot(self) -> Store:
        """Return a point-in-time view for reading, isolated from later writes."""
        store_snapshot = copy(self)
        store_snapshot._manifest = deepcopy(self._manifest)
        return store_snapshot

    def read(
        self,
        table: Table,
        base_df: DataFrame | None = None,
        near: KeyRanges | None = None,
    ) -> DataFrame:
        """Return the current rows by applying each write in order to ``base_df``, or to an empty table.

        If ``near`` is given, return only rows whose ``ranged_by`` value falls within those ranges.
        """
        df, bucketed_dfs = (
            None if base_df is None else _align_to_schema(base_df, table.schema)
        ), []
        for write in self._manifest["tables"].get(table.name, []):
            paths = [f"{self.root}/{folder}" for folder in write["folders"]]
            if write["mode"] == "arrange":
                df, bucketed_dfs = None, [
                    read_table(
                        self.spark,
                        *paths,
                        table.ddl,
                        PartitionLayout(*write["layout"]),
                        near,
                    )
                ]
                continue
            delta_df = self.spark.read.schema(table.ddl).parquet(*paths)
            if write["mode"] == "update":
                # Knowing the keys are unique lets Spark eliminate the join when no updated column is read.
                updates_df = delta_df.dropDuplicates(list(table.key))
                df = (
                    None
                    if df is None
                    else update_by_key(df, updates_df, table.key, write["columns"])
                )
                updates_df = (
                    reset_partitioning(updates_df) if bucketed_dfs else updates_df
                )
                bucketed_dfs = [
                    update_by_key(bucketed_df, updates_df, table.key, write["columns"])
                    for bucketed_df in bucketed_dfs
                ]
            elif write["mode"] == "upsert":
                df = delta_df if df is None else upsert_by_key(df, delta_df, table.key)
                bucketed_dfs = [
                    bucketed_df.join(delta_df, list(table.key), "left_anti")
                    for bucketed_df in bucketed_dfs
                ]
            else:
                df = (
                    delta_df
                    if df is None or write["mode"] == "replace"
                    else df.unionByName(delta_df)
                )
        df = union_all(
            [
                create_empty_df(self.spark, table.schema) if df is None else df,
                *bucketed_dfs,
            ]
        )
        return df if near is None else near.prune(df, table.ranged_by)

    def arrange(self, table: Table, df: DataFrame, layout: PartitionLayout) -> None:
        """Replace the table's contents with ``df``, partitioned and bucketed according to ``layout``."""
        folder = f"{table.name}/{uuid4().hex}"
        write_table(df, f"{self.root}/{folder}", layout)
        with self.transaction():
            self._manifest["tables"][table.name] = [
                {"mode": "arrange", "folders": [folder], "layout": list(layout)}
            ]

    def write(
        self, table: Table, df: DataFrame, mode: str, columns: Sequence[str] = ()
    ) -> dict:
        """Append, upsert, update or replace rows, and return the write metadata for ``reopen``.

        Columns missing from ``df`` are read as null. Extra columns stay in the files as an audit
        trail of the step, but are not part of the table.
        """
        write_metadata = self.save(_cast_to_schema(df, table.schema), table.name)
        with self.transaction():
            writes = self._manifest["tables"].setdefault(table.name, [])
            if mode == "replace":
                writes.clear()
            if (
                mode == "append"
                and writes
                and writes[-1]["mode"] in ("append", "replace")
            ):
                writes[-1]["folders"].append(write_metadata["folder"])
            else:
                writes.append(
                    {
                        "mode": mode,
                        "folders": [write_metadata["folder"]],
                        "columns": list(columns),
                    }
                )
        return write_metadata

    def clear(self, table: Table) -> None:
        """Remove all of a table's writes from the manifest without deleting their data files."""
        with self.transaction():
            self._manifest["tables"].pop(table.name, None)

    def save(self, df: DataFrame, name: str) -> dict:
        """Write ``df`` to a new directory without adding it to a table, and return the write metadata."""
        folder = f"{name}/{uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return {"folder": folder, "schema": df.schema.jsonValue()}

    def reopen(self, write_metadata: dict) -> DataFrame:
        """Read back the rows of a single write, including any extra columns."""
        schema = StructType.fromJson(write_metadata["schema"])
        return self.spark.read.schema(schema).parquet(
            f"{self.root}/{write_metadata['folder']}"
        )

    def backlog(self, table: Table) -> tuple[int, int]:
        """Return the number of writes and the number of directories that a read of the table must merge."""
        writes = self._manifest["tables"].get(table.name, [])
        return len(writes), sum(len(write["folders"]) for write in writes)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _load(self, version: int) -> None:
        self._manifest = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    source_columns = set(df.columns)
    return df.selectExpr(
        *[
            (
                f.name
                if f.name in source_columns
                else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            )
            for f in schema
        ]
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    source_types = {field.name: field.dataType.simpleString() for field in df.schema}
    casts = {
        field.name: df[field.name].cast(field.dataType)
        for field in schema
        if field.name in source_types
        and source_types[field.name] != field.dataType.simpleString()
    }
    return df.withColumns(casts) if casts else df
