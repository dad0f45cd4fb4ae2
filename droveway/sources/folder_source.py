"""A batch and streaming Spark data source that reads the lines of all files in a folder.

Spark's text source skips names that start with ``_`` or ``.``, and on a corrupt file it either fails the job or
silently keeps the data before the corruption. Deliveries contain both kinds of file. This source reads from an explicit
file listing, one byte range per task, and returns read errors as rows so that the file can be audited and excluded
entirely. The driver handles file metadata only.

Files are opened with PyArrow, which supports local and mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import json
import re
import struct
import sys
import time
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

# Pickle this module by value so that executors do not need Droveway installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 2**22
_LOOK_AHEAD_BYTES = 2**16
# Backoff in seconds before each read attempt, so that a transient storage error does not mark a file as unreadable.
_PAUSES = (0, 0.2, 1)

# Maps each file's relative path to its size, its modification time, and whether it has a checksum file.
FileListing = Mapping[str, list]


def list_files(uri: str) -> FileListing:
    """List all files in the folder recursively, sorted by name, excluding Hadoop's sidecar checksum files."""
    filesystem, root = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    files = {entry.path[len(root) + 1 :]: entry for entry in entries if entry.is_file}
    return {
        name: [entry.size, entry.mtime_ns, _checksum_path(name) in files]
        for name, entry in sorted(files.items())
        if not re.search(r"(^|/)\.[^/]*\.crc\Z", name)
    }


class FolderSource(DataSource):
    """Data source that returns one row per line of each file in a folder.

    Options are ``uri`` (the folder), ``block_bytes`` (the maximum block size) and, for batch reads, ``listing`` (the
    file listing as JSON). Each task reads one block sequentially. A file listed with size 0 is not opened and yields
    one empty line.
    """

    @classmethod
    def name(cls) -> str:
        return "droveway_folder"

    def schema(self) -> str:
        return "file_name string, block bigint, line_bytes binary, error string"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


@dataclass
class _EmptyFiles(InputPartition):
    names: list[str]

    def rows(self) -> Iterator[pa.RecordBatch]:
        yield _rows(
            pa.array(self.names, pa.string()), 0, pa.repeat(b"", len(self.names))
        )


@dataclass
class _BlockPartition(InputPartition):
    """A file split containing the lines that begin in the byte range ``[start, end)``."""

    uri: str
    name: str
    size: int
    modified: int | None
    has_checksums: bool
    start: int
    end: int

    def rows(self) -> Iterator[pa.RecordBatch]:
        # Unreachable storage fails the task instead of being reported as an error in this file.
        filesystem, root = _resolve_filesystem(self.uri)
        try:
            for lines in self._lines(filesystem, f"{root}/{self.name}"):
                yield _rows(pa.repeat(self.name, len(lines)), self.start, lines)
        except (OSError, pa.ArrowException) as error:
            if filesystem.get_file_info(root).type != fs.FileType.Directory:
                raise
            yield _rows(pa.array([self.name]), self.start, pa.array([b""]), str(error))

    def _lines(self, filesystem: fs.FileSystem, path: str) -> Iterator[pa.Array]:
        # Start one byte early and skip through the first newline: those bytes belong to the previous block.
        position = max(self.start - 1, 0)
        skip_first = int(self.start > 0)
        buffer = []
        while position < (self.end if skip_first else self.size):
            length = min(
                max(self.end - position, _LOOK_AHEAD_BYTES),
                _CHUNK_BYTES,
                self.size - position,
            )
            chunk = self._patient_read(filesystem, path, position, length)
            end_newline = chunk.find(b"\n", max(self.end - 1 - position, 0))
            chunk, position = (
                (chunk, position + length)
                if end_newline < 0
                else (chunk[: end_newline + 1], self.size)
            )
            head, newline, tail = chunk.rpartition(b"\n")
            if newline:
                yield pc.split_pattern(
                    pa.array([b"".join([*buffer, head])]), b"\n"
                ).flatten()[skip_first:]
                skip_first, buffer = 0, []
            buffer.append(tail)
        if any(buffer) and not skip_first:
            yield pa.array([b"".join(buffer)])

    def _patient_read(
        self, filesystem: fs.FileSystem, path: str, position: int, length: int
    ) -> bytes:
        for delay in _PAUSES:
            time.sleep(delay)
            try:
                return self._read(filesystem, path, position, length)
            except OSError as error:
                last_error = error
        raise last_error

    def _read(
        self, filesystem: fs.FileSystem, path: str, position: int, length: int
    ) -> bytes:
        with filesystem.open_input_file(path) as file:
            if self.has_checksums:
                with filesystem.open_input_file(_checksum_path(path)) as checksum_file:
                    chunk = _read_with_checksum(file, checksum_file, position, length)
            else:
                chunk = file.read_at(length, position)
        current_info = filesystem.get_file_info(path)
        if (len(chunk), current_info.size, current_info.mtime_ns) != (
            length,
            self.size,
            self.modified,
        ):
            raise OSError("The file has changed since it was listed.")
        return chunk


class _BaseReader:
    def __init__(self, options: Mapping[str, str]):
        self._uri = options["uri"]
        self._block_bytes = int(options["block_bytes"])

    def read(
        self, partition: _BlockPartition | _EmptyFiles
    ) -> Iterator[pa.RecordBatch]:
        return (batch for batch in partition.rows() if len(batch))

    def _tasks(self, listing: FileListing) -> list[InputPartition]:
        blocks = (
            _BlockPartition(
                self._uri,
                name,
                size,
                *metadata,
                start,
                min(start + self._block_bytes, size),
            )
            for name, (size, *metadata) in listing.items()
            for start in range(0, size, self._block_bytes)
        )
        return [
            *blocks,
            _EmptyFiles([name for name, (size, *_) in listing.items() if not size]),
        ]


class _BatchReader(_BaseReader, DataSourceReader):
    """Reads a fixed file listing, so that every scan sees the same files and blocks."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._listing = options["listing"]

    def partitions(self) -> list[InputPartition]:
        return self._tasks(json.loads(self._listing))


class _StreamReader(_BaseReader, DataSourceStreamReader):
    """Uses folder listings as offsets. Each micro-batch reads the files whose names are not in its start offset."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._latest = {}

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        if (listing := list_files(self._uri)).keys() != self._latest.keys():
            self._latest = listing
        return {"files": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._tasks(
            {
                name: file
                for name, file in end["files"].items()
                if name not in start["files"]
            }
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), unquote(urlsplit(uri).path).rstrip("/")
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem, root.rstrip("/")


def _rows(
    file_names: pa.Array, block: int, lines: pa.Array, error: str | None = None
) -> pa.RecordBatch:
    errors = pa.repeat(pa.scalar(error, pa.string()), len(lines))
    return pa.record_batch(
        {
            "file_name": file_names,
            "block": pa.repeat(block, len(lines)),
            "line_bytes": lines,
            "error": errors,
        }
    )


def _checksum_path(path: str) -> str:
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}.{name}.crc"


def _read_with_checksum(
    file: pa.NativeFile, checksum_file: pa.NativeFile, position: int, length: int
) -> bytes:
    """Read a byte range and verify it against a Hadoop checksum file.

    The checksum file holds a magic number, the chunk size in bytes, and the CRC-32 of each chunk.
    """
    magic, chunk_size = struct.unpack(">4si", checksum_file.read(8).ljust(8, b"\0"))
    if magic != b"crc\0" or not 0 < chunk_size <= _CHUNK_BYTES:
        raise OSError("The checksum file is damaged.")
    first_chunk, offset = divmod(position, chunk_size)
    data = file.read_at(
        -(-(offset + length) // chunk_size) * chunk_size, first_chunk * chunk_size
    )
    actual_crcs = b"".join(
        zlib.crc32(data[i : i + chunk_size]).to_bytes(4)
        for i in range(0, len(data), chunk_size)
    )
    if actual_crcs != checksum_file.read_at(len(actual_crcs), 8 + 4 * first_chunk):
        raise OSError(
            f"Checksum error between bytes {first_chunk * chunk_size} and {position + length}."
        )
    return data[offset : offset + length]
