"""Splittable scan of mbox archive files: one row per message.

A message starts at each line beginning ``From `` at the start of a file or
after a line feed.  That envelope line, and any bytes before a file's first
envelope line, belong to no message; message bytes run from just after the
envelope line's line feed to the next envelope line or the end of the file.
``>From `` lines stay escaped, and bytes need not be UTF-8.

The scan is a data source of its own, ``mbox``, because Spark's file sources
pass over files whose name starts with ``_`` or ``.``.  It plans byte ranges:
a task reads the messages whose envelope lines start in its ranges, so a large
archive is shared by tasks and small ones are read together.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Python workers run this module's classes; ship them by value so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENVELOPE = b"\nFrom "
CHUNK = 1 << 20
# Messages of so many bytes go to Spark together.
BATCH_BYTES = 1 << 22
UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def _file_system(location: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of an absolute path or of a URI (not percent-encoded)."""
    if location.startswith("file:"):
        location = re.sub("^file:(//)?", "", location)
    if "://" in location:
        return pafs.FileSystem.from_uri(quote(location, safe=":/@"))[0], location.split("://", 1)[1]
    return pafs.LocalFileSystem(), location


def read_messages(file, start: int, end: int) -> Iterator[bytes]:
    """The messages of an open mbox file whose envelope lines start from ``start`` up to ``end``."""
    # The byte before the range tells whether a line starts there; a file starts with one.
    held, at = bytearray() if start else bytearray(b"\n"), start - 1
    file.seek(max(at, 0))
    open_at, searched = None, 0
    while True:
        found = held.find(ENVELOPE, searched)
        if found < 0:
            searched = max(len(held) - len(ENVELOPE) + 1, 0)
            drop = searched if open_at is None else open_at
            if open_at is None and at + drop >= end:
                return
            chunk = file.read(CHUNK)
            if not chunk:
                break
            del held[:drop]
            held += chunk
            at, searched, open_at = at + drop, searched - drop, None if open_at is None else 0
            continue
        if open_at is not None:
            yield _message(held[open_at:found + 1])
        open_at, searched = found + 1, found + 1
        if at + open_at >= end:
            return
    if open_at is not None:
        yield _message(held[open_at:])


def _message(stored: bytearray) -> bytes:
    """A stored message without its envelope line."""
    line = stored.find(b"\n")
    return b"" if line < 0 else bytes(stored[line + 1:])


class ByteRanges(InputPartition):
    """What one task reads: (archive, location, start, end) for each range."""

    def __init__(self, ranges: list[tuple[str, str, int, int]]):
        self.ranges = ranges


class MboxReader(DataSourceReader):
    def __init__(self, files: list[tuple[str, str]], split_bytes: int):
        self.files, self.split_bytes = files, split_bytes

    def partitions(self) -> list[ByteRanges]:
        planned: list[ByteRanges] = []
        room = 0
        for archive, location in self.files:
            system, path = _file_system(location)
            info = system.get_file_info(path)
            if info.type != pafs.FileType.File:
                raise FileNotFoundError(f"no archive file at {location}")
            for start in range(0, info.size, self.split_bytes):
                end = min(start + self.split_bytes, info.size)
                if end - start > room:
                    planned.append(ByteRanges([]))
                    room = self.split_bytes
                planned[-1].ranges.append((archive, location, start, end))
                room -= end - start
        return planned or [ByteRanges([])]

    def read(self, partition: ByteRanges) -> Iterator[pa.RecordBatch]:
        archives, messages, size = [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(archives, pa.string()), pa.array(messages, pa.binary())], names=["archive_path", "message"])

        for archive, location, start, end in partition.ranges:
            system, path = _file_system(location)
            with system.open_input_file(path) as file:
                for message in read_messages(file, start, end):
                    archives.append(archive)
                    messages.append(message)
                    size += len(message)
                    if size >= BATCH_BYTES:
                        yield batch()
                        archives, messages, size = [], [], 0
        yield batch()


class MboxSource(DataSource):
    """``spark.read.format("mbox")``: ``(archive_path, message)`` for each message.

    Options: ``files``, a JSON list of (name, location) pairs, and ``splitBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "mbox"

    def schema(self) -> str:
        return "archive_path string, message binary"

    def reader(self, schema) -> MboxReader:
        return MboxReader(json.loads(self.options["files"]), int(self.options["splitBytes"]))


def archive_location(root: str, path: str) -> str:
    """Where the manifest's ``path`` lives below ``root``."""
    if "://" in root:
        return root.rstrip("/") + "/" + path.lstrip("/")
    return os.path.abspath(os.path.join(root, path))


def scan_archives(spark: SparkSession, manifest: DataFrame, root: str,
                  path_col: str = "path") -> DataFrame:
    """``(archive_path, message)`` for every message of the manifest's
    distinct archives, ``archive_path`` being the manifest's path.

    The list of archive files is brought to the driver, as for any file scan.
    No character in a name has a special meaning. A missing file raises. Ranges
    are as long as Spark's own (``spark.sql.files.maxPartitionBytes``).
    """
    names = sorted(r[0] for r in manifest.select(path_col).distinct().collect())
    number, unit = re.match(r"(\d+)\s*([kmgt]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()).groups()
    spark.dataSource.register(MboxSource)
    return (spark.read.format("mbox").option("files", json.dumps([(n, archive_location(root, n)) for n in names]))
            .option("splitBytes", int(number) * UNITS[unit]).load())
