"""Binary file I/O from within Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from scholarlake.sources import storage

_BUFFER_BYTES = 1024 * 1024


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise if it is not empty."""
    if storage.glob_exists(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


@contextmanager
def publish(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` on success.

    Readers never see partial output from a failed task, and a task that runs twice leaves one file.
    """
    file_system, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
