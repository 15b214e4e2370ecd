"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_session_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/unitledger-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` and delete it recursively when the block exits."""
    path = f"{parent.rstrip('/')}/unitledger-{uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def join_parts(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate the part files Spark just wrote to ``folder`` into one new file, consuming the parts.

    Uses native concat where the file system supports it, which avoids reading the data. Otherwise streams the parts.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    paths = {
        path.getName(): path
        for path in (status.getPath() for status in fs.listStatus(hadoop_path))
    }
    merged_path, *remaining_parts = [
        paths[name]
        for name in sorted(paths, key=lambda name: (int(name.split("-")[1]), name))
    ]
    if remaining_parts and fs.hasPathCapability(
        merged_path, "fs.capability.paths.concat"
    ):
        concat_sources = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(remaining_parts)
        )
        for i, part in enumerate(remaining_parts):
            concat_sources[i] = part
        fs.concat(merged_path, concat_sources)
    elif remaining_parts:
        parts = [merged_path, *remaining_parts]
        merged_path = merged_path.suffix(".joined")
        with closing(fs.create(merged_path)) as output_stream:
            for part in parts:
                with closing(fs.open(part)) as input_stream:
                    input_stream.transferTo(output_stream)
    _, hadoop_path = _resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path) or not fs.rename(merged_path, hadoop_path):
        raise FileExistsError(target)
