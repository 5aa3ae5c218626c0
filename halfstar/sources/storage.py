"""Seekable reads, inside a task, of files that Spark has listed.

Spark's built-in readers only load binary files whole. This module uses PyArrow file systems
instead, which access local or mounted folders, HDFS, S3, Google Cloud Storage and Azure with
credentials from the executor's environment.
"""

import io
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Read buffer size. It is large because each read from an object store is a separate request.
READ_BYTES = 4 << 20

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_URI_PATTERN = re.compile(r"(?s)([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)")


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt file, so the task must be retried."""


def open_seekable(uri: str) -> io.BufferedReader:
    """Open a file by its URI as listed by Spark, such as ``hdfs://name/folder/a b.zip``."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    try:
        filesystem, file_path = FileSystem.from_uri(
            f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}{quote(path)}"
        )
        return io.BufferedReader(
            _RangeReader(filesystem.open_input_file(file_path)), READ_BYTES
        )
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"cannot open {uri}: {error}") from error


class _RangeReader(io.RawIOBase):
    """A reader that distinguishes storage failures from invalid seeks, normally both ``OSError``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
            whence
        ]
        if origin + offset < 0:
            raise OSError("seek before the start of the file")
        self._position = origin + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if (n_bytes := min(len(buffer), self._size - self._position)) <= 0:
            return 0
        try:
            data = self._file.read_at(n_bytes, self._position)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(
                f"cannot read at byte {self._position}: {error}"
            ) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()
