"""Read input tables as streams and apply each micro-batch to a workspace exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from unitledger.sources import scratch
from unitledger.sources.schemas import SCHEMAS
from unitledger.sources.tables import get_table_path
from unitledger.sources.workspace import Workspace


@dataclass(frozen=True)
class StreamSourceConfig:
    """Source directory, rate limit and trigger interval for streaming Parquet input.

    Without an ``interval`` such as ``"1 minute"``, the stream processes all available data and stops.
    """

    data_dir: str
    files_per_batch: int | None = None
    interval: str | None = None


def read_input_stream(
    ws: Workspace, config: StreamSourceConfig, table_name: str
) -> DataFrame:
    """Read an input table as a streaming DataFrame with its predefined schema."""
    reader = ws.spark.readStream.schema(SCHEMAS[table_name])
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    # By default Spark skips files over a week older than the newest, but late files must still be processed.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(get_table_path(config.data_dir, f"{{{table_name}}}"))


def start_stream(
    ws: Workspace,
    config: StreamSourceConfig,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows to ``process_batch`` in one transaction.

    Spark may replay the last micro-batch after a restart. The batch ID is committed atomically
    with its writes, so a batch that was already committed is detected and skipped.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with ws.store.transaction() as metadata:
            last_batch_ids = metadata.setdefault("streams", {})
            if last_batch_ids.get(name) == batch_id:
                # Stateful operators commit their state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            ws.source = ws.source.reopened()
            with scratch.scope(ws.spark):
                process_batch(batch)
            last_batch_ids[name] = batch_id

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{ws.store.root}/_streams/{name}"
    )
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(process_batch_once).trigger(**trigger).start()
