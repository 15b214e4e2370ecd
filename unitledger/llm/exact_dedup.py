"""Exact deduplication using an extendible hash index on shared storage. Uses only DataFrame functions.

The index consists of three Parquet tables:

``directory``
    One slot per hash prefix, pointing to the bucket that owns that key range. It starts as a single bucket and
    doubles while any bucket exceeds its capacity; only overflowing buckets are split.
``entries``
    One row per document, written by the task that owns its bucket. That task sorts its texts by hash and bytes.
    Splitting cannot separate duplicates of the same text, so a bucket that stays over capacity is distributed
    across overflow pages, each assigned to a task independently.
``chains``
    One row per distinct text and page. Different texts with colliding hashes are separate links in that hash's
    chain. A bucket's pages are reconciled here by comparing one representative text from each.

Texts are read twice and shuffled once. Later jobs can open the index to look up new documents.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger.llm.corpus import (
    keep_representatives,
    select_keyed_texts,
    sanitize_text,
)
from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.session import configure
from unitledger.sources.scratch import (
    materialize_for_join,
    new_scratch_path,
    materialize_to_parquet,
)

# The directory is broadcast, so it is capped at 2**20 slots. Overflow pages handle any excess.
MAX_DEPTH = 20

# Several buckets per task balance the load. The extra depth helps isolate the bucket of a hot key.
_BUCKETS_PER_TASK = 8
_DEPTH_HEADROOM = 3
_ENTRY_BYTES = 64

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_LINK_KEY_COLS = ["bucket", "key_hash", "page", "link"]


@dataclass(frozen=True)
class HashIndex:
    """The three tables of an extendible hash index."""

    directory: DataFrame
    entries: DataFrame
    chains: DataFrame

    @staticmethod
    def open(spark: SparkSession, index_dir: str) -> HashIndex:
        """Load an index that ``build_index`` wrote to ``index_dir``."""
        return HashIndex(
            *[
                spark.read.parquet(f"{index_dir}/{table.name}")
                for table in fields(HashIndex)
            ]
        )

    def copies(self) -> DataFrame:
        """Return one row per document: doc_id, keep_id, group_size, kept and text_sha256."""
        return self.entries.join(self.chains, _LINK_KEY_COLS).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "heads_link AND holds_keeper AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def look_up(
        self,
        new_docs: DataFrame,
        indexed_docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return (doc_id, keep_id) for ``new_docs`` that duplicate ``indexed_docs``, the source of this index.

        Only the representatives of chains with a matching hash are fetched and compared byte for byte.
        """
        depth, hash_bits = self.directory.agg(
            F.max("local_depth"), F.max("hash_bits")
        ).first()
        probes = _assign_buckets(
            _hash_texts(new_docs, id_col, text_col, hash_bits),
            self.directory,
            hash_bits - depth,
        )
        chains = occurring_in(self.chains, probes, "bucket", "key_hash")
        representatives = (
            _hash_texts(indexed_docs, id_col, text_col, hash_bits)
            .selectExpr("struct(key_hash, doc_id AS keep_id) AS keeper", "text")
            .join(
                materialize_for_join(
                    chains.selectExpr("struct(key_hash, keep_id) AS keeper")
                ),
                "keeper",
                "left_semi",
            )
        )
        matches = join_skewed(
            probes,
            representatives.select("keeper.*", "text").distinct(),
            ["key_hash", "text"],
            "inner",
        )
        return matches.select("doc_id", "keep_id")


def build_index(
    docs: DataFrame,
    index_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int | None = None,
    hash_bits: int = 63,
) -> HashIndex:
    """Build an index of all documents in ``index_dir``, a new directory accessible to all executors.

    ``bucket_bytes`` is the bucket capacity in bytes of text. By default it is derived from the corpus size and the
    session's shuffle partition count. Neither ``bucket_bytes`` nor ``hash_bits`` affects results.
    """
    spark = configure(docs.sparkSession)
    texts = _hash_texts(docs, id_col, text_col, hash_bits)
    target_buckets = _BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    depth_limit = min(
        target_buckets.bit_length() + _DEPTH_HEADROOM, MAX_DEPTH, hash_bits
    )
    capacity = (
        F.lit(bucket_bytes)
        if bucket_bytes
        else F.ceil(_load(F.col("cells")) / target_buckets)
    )
    directory = materialize_to_parquet(
        _build_directory(texts, capacity, depth_limit, hash_bits),
        f"{index_dir}/directory",
    )
    depth = directory.agg(F.max("local_depth")).first()[0]
    entries = materialize_to_parquet(
        _build_entries(_assign_buckets(texts, directory, hash_bits - depth)),
        f"{index_dir}/entries",
    )
    return HashIndex(
        directory,
        entries,
        materialize_to_parquet(_resolve_chains(entries), f"{index_dir}/chains"),
    )


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept, and text_sha256 of the normalized text.

    Texts of any length are compared byte for byte after collapsing each run of ASCII whitespace to one space. Null
    counts as empty. Exactly one row per group is kept: the one with the smallest id, with nulls last.
    Identical rows count as duplicates of each other. Empty input returns no rows.
    """
    return build_index(
        docs, new_scratch_path(docs.sparkSession), id_col, text_col
    ).copies()


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows selected by ``find_exact_duplicates`` with all columns unchanged."""
    return keep_representatives(
        docs,
        find_exact_duplicates(select_keyed_texts(docs, id_col, text_col)),
        id_col,
        text_col,
    )


def _hash_texts(
    docs: DataFrame, id_col: str, text_col: str, hash_bits: int
) -> DataFrame:
    text = F.regexp_replace(sanitize_text(text_col), _IRREGULAR_WHITESPACE_PATTERN, " ")
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    return texts.withColumn(
        "key_hash", F.shiftrightunsigned(F.xxhash64("text"), 64 - hash_bits)
    )


def _assign_buckets(
    texts: DataFrame, directory: DataFrame, unused_bits: int
) -> DataFrame:
    """Look up each text's bucket in the directory and assign it a page within that bucket.

    The page hash is salted with the input partition id, so duplicates with null or repeated ids are spread out too.
    Unlike a random number or row position, the partition id is stable across task retries.
    """
    return (
        texts.withColumn("slot", F.shiftright("key_hash", unused_bits))
        .join(F.broadcast(directory), "slot", "left")
        .withColumn(
            "page", F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("pages"))
        )
    )


def _load(cells: Column) -> Column:
    return F.aggregate(
        cells, F.lit(0).cast("long"), lambda total, cell: total + cell.load
    )


def _build_directory(
    texts: DataFrame, capacity: Column, depth_limit: int, hash_bits: int
) -> DataFrame:
    """Build the slot-to-bucket mapping from a size histogram with one cell per slot at the maximum depth."""
    histogram = texts.groupBy(
        F.shiftright("key_hash", hash_bits - depth_limit).alias("bits")
    ).agg(F.sum(F.octet_length("text").cast("long") + _ENTRY_BYTES).alias("load"))
    buckets = histogram.agg(
        F.collect_list(F.struct("bits", "load")).alias("cells")
    ).select(
        F.greatest(capacity, F.lit(1)).alias("capacity"),
        F.lit(0).alias("local_depth"),
        F.lit(0).alias("prefix"),
        "cells",
    )
    for bit in reversed(range(depth_limit)):
        buckets = _split_overflowing_buckets(buckets, bit)
    # Each time the directory doubles without splitting a bucket, twice as many slots point to that bucket.
    return (
        buckets.select(
            "local_depth",
            "prefix",
            F.ceil(_load(F.col("cells")) / F.col("capacity")).alias("pages"),
        )
        .selectExpr(
            "max(local_depth) AS depth",
            "collect_list(struct(local_depth, prefix, pages)) AS buckets",
        )
        .selectExpr("depth", "inline(buckets)")
        .selectExpr("*", "shiftleft(1L, depth - local_depth) AS slots")
        .selectExpr(
            "explode(sequence(prefix * slots, (prefix + 1) * slots - 1)) AS slot",
            "prefix * slots AS bucket",
            "local_depth",
            "greatest(pages, 1) AS pages",
            f"{hash_bits} AS hash_bits",
        )
    )


def _split_overflowing_buckets(buckets: DataFrame, bit: int) -> DataFrame:
    """Split each overflowing bucket in two on the next hash bit (one doubling of the directory)."""
    child_buckets = [
        F.struct(
            (F.col("local_depth") + 1).alias("local_depth"),
            (F.col("prefix") * 2 + bit_value).alias("prefix"),
            F.expr(
                f"filter(cells, cell -> bit_get(cell.bits, {bit}) = {bit_value})"
            ).alias("cells"),
        )
        for bit_value in (0, 1)
    ]
    unsplit = F.array(F.struct("local_depth", "prefix", "cells"))
    is_overflowing = _load(F.col("cells")) > F.col("capacity")
    return buckets.select(
        "capacity",
        F.inline(F.when(is_overflowing, F.array(*child_buckets)).otherwise(unsplit)),
    )


def _build_entries(bucketed_texts: DataFrame) -> DataFrame:
    """Assign each document a chain link within its page. In multi-page buckets, a link's first row stores the text."""
    chain_window = Window.partitionBy("bucket", "page", "key_hash").orderBy("text")
    previous_text = F.lag("text").over(
        chain_window.orderBy("text", F.asc_nulls_last("doc_id"))
    )
    return (
        bucketed_texts.repartition("bucket", "page")
        .withColumn("heads_link", ~previous_text.eqNullSafe(F.col("text")))
        .withColumn("link", F.dense_rank().over(chain_window))
        .selectExpr(
            *_LINK_KEY_COLS,
            "doc_id",
            "heads_link",
            "unhex(sha2(text, 256)) AS digest",
            "IF(heads_link AND pages > 1, text, NULL) AS overflow_text",
        )
    )


def _resolve_chains(entries: DataFrame) -> DataFrame:
    """Resolve each link's group representative and size across pages, and flag the link holding the representative."""
    links = entries.groupBy(*_LINK_KEY_COLS).agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("size"),
        F.max("overflow_text").alias("text"),
    )
    group_window = Window.partitionBy(
        "key_hash", "text", F.when(F.col("text").isNull(), F.col("link"))
    )
    return links.select(
        *_LINK_KEY_COLS,
        F.min("first_id").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("group_size"),
        (
            F.row_number().over(group_window.orderBy(F.asc_nulls_last("first_id"))) == 1
        ).alias("holds_keeper"),
    )
