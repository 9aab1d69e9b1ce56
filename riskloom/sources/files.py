"""Helpers for small metadata files on any Hadoop-compatible file system (local, HDFS or an object store)."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

join = posixpath.join


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if the folder does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def find_any_child(spark: SparkSession, folder: str) -> str | None:
    """Return any non-hidden name, or ``None``, without fetching the thousands of names a data folder can hold."""
    return next(_iter_visible_names(spark, folder), None)


def move_files(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Move files nested ``depth`` folders below ``source`` to the same relative paths under ``target``."""
    fs, target_folder = _resolve(spark, target)
    fs.mkdirs(target_folder)
    for name in list_children(spark, source):
        source_path = join(source, name)
        target_path = join(target, name)
        if depth:
            move_files(spark, source_path, target_path, depth - 1)
        elif not fs.rename(
            _resolve(spark, source_path)[1], _resolve(spark, target_path)[1]
        ):
            raise OSError(f"could not move {source_path} to {target_path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and then rename it, so readers never see a partial write."""
    fs, target_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def read_journal(spark: SparkSession, folder: str) -> list[Any]:
    """Return all journal entries in ``folder``, oldest first."""
    return [
        read_json(spark, join(folder, name)) for name in list_children(spark, folder)
    ]


def read_last_journal_entry(spark: SparkSession, folder: str) -> Any:
    """Return the latest journal entry, or ``None`` if the journal is empty."""
    names = list_children(spark, folder)
    return read_json(spark, join(folder, names[-1])) if names else None


def append_journal(spark: SparkSession, folder: str, entry: Any) -> None:
    """Append an entry as a new numbered file. Earlier entries are never rewritten."""
    name = f"{len(list_children(spark, folder)):08d}-{uuid.uuid4().hex[:8]}.json"
    write_json(spark, join(folder, name), entry)


def make_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
    path = make_session_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
