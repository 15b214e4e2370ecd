"""Spark session configuration required by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Let adaptive query execution (AQE) split skewed join partitions, even at the cost of an extra shuffle.
# Cap Arrow batches by bytes so Python tasks receive bounded batches regardless of row size.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Spark estimates a projection's size from its share of the compressed files. For a business table's key columns that
# is about one byte per row, so it would broadcast millions of rows. Scaling the estimate to roughly the uncompressed
# size limits planned broadcasts to small files and lets AQE choose the other join strategies from runtime statistics.
BUSINESS_TABLE_SETTINGS = {"spark.sql.sources.fileCompressionFactor": "32"}

# Settings for sessions started by the library. The steps of a run share more generated code than the default
# codegen cache holds. Streams never evict keys, so their state is stored off-heap. A single session does not
# need an isolated class loader, which would trigger remote class lookups on every compilation. With the
# Spark UI disabled, there is no need to re-render the detailed plan after each adaptive stage.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(
    spark: SparkSession, extra_settings: dict[str, str] | None = None
) -> SparkSession:
    """Apply the runtime settings and any ``extra_settings`` without overriding values already set on the session."""
    for name, value in (RUNTIME_SETTINGS | (extra_settings or {})).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a Spark session for the jobs. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("unitledger").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
