"""Hadoop file system helpers for small files such as metadata, summaries and markers."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the first data file's columns and partition columns, or None if there is no file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    root = qualify_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        file_path = listing.next().getPath()
        segments = file_path.toString().removeprefix(root).split("/")
        if not any(segment.startswith(("_", ".")) for segment in segments):
            reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
            schema = (
                reader.readFooter(fs.getConf(), file_path).getFileMetaData().getSchema()
            )
            columns = [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]
            return columns + [
                segment.partition("=")[0] for segment in segments if "=" in segment
            ]
    return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode("utf-8")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a step's JSON completion marker. Return None if it is missing or truncated."""
    if not exists(spark, path):
        return None
    try:
        return read_json(spark, path)
    except json.JSONDecodeError:
        return None


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_COMPLETE`` marker. Unlike Spark's ``_SUCCESS`` marker, it can't be disabled."""
    write_text(spark, f"{folder}/_COMPLETE", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_COMPLETE")
