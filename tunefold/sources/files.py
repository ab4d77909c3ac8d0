"""Utilities for paths and small JSON records on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession

from tunefold.errors import OutputExistsError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    """Generate a unique file or folder name so that attempts do not collide."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that stored metadata is independent of the working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any of a job's output paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise OutputExistsError(
                f"{path} already exists; choose another output folder"
            )


def _entries(spark: SparkSession, folder: str) -> list:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if the folder does not exist."""
    return sorted(
        entry.getPath().getName()
        for entry in _entries(spark, folder)
        if entry.isDirectory()
    )


def staging_path_for(path: str) -> str:
    """Return a unique staging path for an atomic write to ``path``."""
    return f"{path.rpartition('/')[0] or '.'}/{unique_name('_draft')}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the completed staging output ``draft`` to ``path``, which must not already exist."""
    require_absent(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a record to a new JSON file."""
    staging_path = staging_path_for(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON record, or return ``None`` if the file does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_numbered(spark: SparkSession, folder: str, number: int, record: dict) -> None:
    """Write a record to a log folder under the given sequence number."""
    write_json(spark, f"{folder}/{number:012d}.json", {**record, "number": number})


def _list_record_paths(spark: SparkSession, folder: str) -> list[str]:
    names = (entry.getPath().getName() for entry in _entries(spark, folder))
    return sorted(f"{folder}/{name}" for name in names if name.endswith(".json"))


def read_all_records(spark: SparkSession, folder: str) -> list[dict]:
    """Read all records in a folder in sequence order."""
    return [read_json(spark, path) for path in _list_record_paths(spark, folder)]


def read_latest_record(spark: SparkSession, folder: str) -> dict | None:
    """Return the record with the highest sequence number, or ``None`` if there are no records."""
    paths = _list_record_paths(spark, folder)
    return read_json(spark, paths[-1]) if paths else None
