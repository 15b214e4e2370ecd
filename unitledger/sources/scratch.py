"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.sources import filesystem

# Broadcast an intermediate result only if it is within both limits, since Parquet can compress many rows into few bytes.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024
BROADCAST_MAX_ROWS = 250_000

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the current ``scope`` (or else the application) exits."""
    return f"{_SCOPE_FOLDER.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not fill up scratch storage."""
    with filesystem.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    return materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint to avoid a shuffle if the result is small enough."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    materialized_df = materialize_to_parquet(rows, path)
    can_broadcast = (
        filesystem.get_size_in_bytes(spark, path) <= BROADCAST_MAX_BYTES
        and materialized_df.count() <= BROADCAST_MAX_ROWS
    )
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[cache_key] = filesystem.create_session_temp_dir(
            spark, root
        )
    return _APPLICATION_FOLDERS[cache_key]
