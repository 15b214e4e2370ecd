"""DataFrame helpers shared by the operators: reading tables, building document keys and dropping documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger.session import configure
from unitledger.sources import filesystem
from unitledger.sources.scratch import materialize_for_join
from unitledger.sources.tables import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5

_BYTES_WORTH_A_TASK = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory.

    A single small file usually has one row group, which would leave all but one core idle, so it is repartitioned.
    """
    path = get_table_path(data_dir, name)
    df = configure(spark).read.parquet(path)
    size = filesystem.get_size_in_bytes(spark, path)
    n_partitions = min(
        size // _BYTES_WORTH_A_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size < _ROW_GROUP_BYTES and len(df.inputFiles()) == 1
        else df
    )


def sanitize_text(text_col: str) -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(id_col: str, fold: int) -> Column:
    """Check membership in one of five deterministic folds, assigned by CRC-32 of the id. Null ids are in no fold."""
    return (
        F.crc32(F.col(id_col).cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash to disambiguate null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("content"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select (doc_id, text) with the document key as doc_id, so results can be joined back to ``docs``."""
    return docs.select(
        document_key(id_col, text_col).alias("doc_id"), F.col(text_col).alias("text")
    )


def pack_row(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    return docs.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace original columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *extra_cols
    )


def drop_documents(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop the rows of ``docs`` whose document key appears in ``keys.doc_id``."""
    return unpack_row(
        pack_row(docs, doc_id=document_key(id_col, text_col)).join(
            keys, "doc_id", "left_anti"
        )
    )


def keep_representatives(
    docs: DataFrame, members: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Keep one row per group. For each row of ``docs``, ``members`` has its key (doc_id) and its group's (keep_id).

    Only keys with rows to drop are joined to the documents, so no text is shuffled as long as there are few of them.
    """
    drop_keys = materialize_for_join(
        members.groupBy("doc_id", "keep_id")
        .count()
        .where("doc_id <> keep_id OR count > 1")
        .selectExpr("doc_id", "doc_id = keep_id AS repeated")
    )
    unique_docs = drop_documents(docs, drop_keys, id_col, text_col)
    duplicate_keys = drop_keys.where("repeated")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = pack_row(docs, doc_id=document_key(id_col, text_col)).join(
        duplicate_keys, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return unique_docs.union(
        unpack_row(duplicates.withColumn("turn", row_number).where("turn = 1"))
    )
