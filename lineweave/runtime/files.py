"""File system utilities for ranged reads and atomic writes, so readers never see a partial file."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """Driver-side access to a folder on any file system configured for Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the named entry exists. Defaults to the folder itself."""
        return self._system.exists(self._path_type(self._path, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the named file or folder."""
        return self._system.getContentSummary(
            self._path_type(self._path, name)
        ).getLength()

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path_type(self._path, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")


def _resolve_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", folder_uri), safe=":/@")
    )


def open_task_input(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access from inside a task."""
    fs, root = _resolve_filesystem(folder_uri)
    return fs.open_input_file(f"{root}/{name}")


class StorageError(Exception):
    """A file system failure. Readers do not treat it as a corrupt file, so the task fails and is retried."""


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except FileNotFoundError:
        raise
    except OSError as error:
        raise StorageError(location) from error


class _RangeReader(io.RawIOBase):
    def __init__(self, location: str):
        with _wrap_storage_errors(location):
            self._file = open_task_input(*posixpath.split(location))
            self._location, self._size, self._at = location, self._file.size(), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := (0, self._at, self._size)[whence] + offset) < 0:
            raise OSError("an offset lies before the start of the file")
        self._at = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors(self._location):
            data = self._file.read_at(len(buffer), min(self._at, self._size))
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)


def open_ranged_input(location: str, buffer_bytes: int = 1 << 18) -> BinaryIO:
    """Open a file from inside a task as a seekable stream that fetches byte ranges on demand."""
    return io.BufferedReader(_RangeReader(location), buffer_bytes)


@contextmanager
def open_task_output(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for writing from inside a task, and move it to its final path once complete.

    Each attempt writes its own hidden temporary file, so retried and speculative tasks cannot interleave output.
    """
    fs, root = _resolve_filesystem(folder_uri)
    path = f"{root}/{name}"
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    fs.move(temp_path, path)
