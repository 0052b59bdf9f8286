"""Seekable file access inside a task, for formats that must be read in chunks but that Spark can only load whole."""

import io
import re
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystem, FileType
from pyspark.sql import SparkSession

from staplestat.sources import files

_READ_BUFFER_BYTES = 4 << 20


def _resolve(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified location (see `files.qualify_path`)."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))


def info(location: str) -> FileInfo:
    file_system, path = _resolve(location)
    return file_system.get_file_info(path)


def is_reachable(spark: SparkSession, location: str) -> bool:
    """Return whether Arrow can access `location` as Spark resolves it. Some stores are accessible only via Hadoop."""
    try:
        return info(files.qualify_path(spark, location)).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


class StorageError(Exception):
    """A read failed in the storage layer. This does not indicate a corrupt file, so the task should fail and retry."""


class _ArrowFileReader(io.RawIOBase):
    def __init__(self, location: str):
        file_system, path = _resolve(location)
        self.location = location
        self.file = file_system.open_input_file(path)
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self.position, self.file.size())[whence]
        if position < 0:
            raise OSError(f"negative seek value {position}")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self.file.read_at(len(buffer), min(self.position, self.file.size()))
        except OSError as error:
            raise StorageError(f"Cannot read {self.location}") from error
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)

    def close(self) -> None:
        self.file.close()
        io.RawIOBase.close(self)


def open_file(location: str) -> BinaryIO:
    """Open a seekable, buffered reader that fetches `_READ_BUFFER_BYTES` at a time."""
    return io.BufferedReader(_ArrowFileReader(location), _READ_BUFFER_BYTES)
