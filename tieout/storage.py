"""Hadoop FileSystem helpers for directories and small text files."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(uri: str) -> str:
    """Decode a URI from `inputFiles` and escape glob characters so it is read literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted partition values from subdirectories named `column=value`."""
    name_parts = (name.partition("=") for name in list_names(spark, folder))
    return [value for prefix, _, value in name_parts if prefix == column]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    fs, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
