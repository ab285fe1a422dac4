"""File utilities that work on any file system supported by Spark."""

from __future__ import annotations

import zlib
from pathlib import Path
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, file_uri: str) -> int:
    """Return a file's size in bytes, given its URI as listed by ``DataFrame.inputFiles``."""
    file_system, path = resolve_hadoop_path(spark, unquote(file_uri))
    return file_system.getFileStatus(path).getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or directory."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories matching a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob pattern, keyed by absolute path."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path) or ()
    return {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def read_bytes(
    spark: SparkSession, location: str, max_bytes: int | None = None
) -> bytes:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location).decode()


def read_gzip_head(spark: SparkSession, location: str, max_bytes: int) -> bytes:
    """Return the first decompressed bytes of a gzip file, or empty bytes if the file is empty."""
    head = b""
    compressed = read_bytes(spark, location, max_bytes)
    while compressed and len(head) < max_bytes:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        head += decompressor.decompress(compressed, max_bytes - len(head))
        compressed = decompressor.unused_data
    return head


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a target path, which must not already exist."""
    file_system, path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"cannot move {source} to {target}")


def replace_text(spark: SparkSession, location: str, text: str) -> None:
    """Write to a temporary file and rename it, so that readers never see a partial write."""
    target = qualify_path(spark, location)
    temp_path = f"{target}.{uuid4().hex}"
    if target.startswith("file:"):
        local_path = Path(temp_path.removeprefix("file:"))
        local_path.parent.mkdir(parents=True, exist_ok=True)
        local_path.write_bytes(text.encode())
        local_path.replace(target.removeprefix("file:"))
        return
    write_bytes(spark, temp_path, text.encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = resolve_hadoop_path(spark, target)[1]
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(resolve_hadoop_path(spark, temp_path)[1], path, options)
