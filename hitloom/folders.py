"""Helpers for listing files and for small text file I/O on any file system the Spark session can access."""

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally; Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths matching a glob pattern in descending name order, or nothing if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or ()):
        yield status.getPath().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_status(spark: SparkSession, path: str) -> FileStatus | None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return FileStatus(path, status.getLen(), status.getModificationTime())


def read_last_byte(spark: SparkSession, file_status: FileStatus) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, file_status.path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(file_status.size - 1)
        return stream.readUnsignedByte()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raises `FileExistsError` if the target exists."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, for use by non-Spark readers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # PySpark has no file system API, so use Hadoop's FileSystem through the JVM gateway.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
