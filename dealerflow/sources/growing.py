"""Files that keep growing, read as a stream that remembers how far it got in each.

Spark's own file streams take a file once and never look at it again.  This source
keeps the end of the last complete line of every file in the stream's checkpoint, so a
micro-batch reads the bytes that were added since and nothing before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: New bytes that one task reads, of one file or several, give or take a line.
STRETCH = 64 << 20
#: Bytes read at a time.
BLOCK = 4 << 20
_MARK = b"\xef\xbb\xbf"
_SCHEMA = pa.schema([("file_name", pa.string()), ("stretch", pa.int64()), ("nth", pa.int64()), ("value", pa.binary())])


class Stretches(InputPartition):
    """What one task reads: for each stretch its file, first byte, end, and the end of the file's last line."""

    def __init__(self, stretches: list[tuple[str, int, int, int]]):
        self.stretches = stretches


def last_line_end(file: pa.NativeFile, start: int, size: int) -> int:
    """Where the last line feed from byte ``start`` on ends; ``start`` if there is none."""
    while size > start:
        first = max(start, size - BLOCK)
        file.seek(first)
        found = file.read(size - first).rfind(b"\n")
        if found >= 0:
            return first + found + 1
        size = first
    return start


def lines_between(file: pa.NativeFile, start: int, end: int, last: int) -> Iterator[list[bytes]]:
    """Runs of lines, without their line feeds, that begin from ``start`` up to before ``end``.

    ``last`` is the end of a complete line at or behind ``end``.
    """
    at, held = max(start - 1, 0), b""
    file.seek(at)
    # A stretch begins behind the first line feed from the byte before it on.
    skipping = start > 0
    while at < last:
        held += file.read(min(BLOCK, last - at))
        at = file.tell()
        if skipping:
            found = held.find(b"\n")
            if found < 0:
                held = b""
                continue
            held, skipping = held[found + 1:], False
        begin = at - len(held)
        if begin >= end:
            return
        *lines, rest = held.split(b"\n")
        if at >= end:
            # Of the lines read, keep those that begin before the end.
            kept = []
            for line in lines:
                if begin >= end:
                    break
                kept.append(line)
                begin += len(line) + 1
            yield kept
            if begin >= end:
                return
        else:
            yield lines
        held = rest


class GrowingLinesReader(DataSourceStreamReader):
    def __init__(self, folder: str, glob: str):
        self.folder, self.glob, self.ends = folder, glob, {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = fs.FileSystem.from_uri(self.folder)
        for info in files.get_file_info(fs.FileSelector(root)):
            name, (size, end) = info.base_name, self.ends.get(info.base_name, (0, 0))
            if info.type == fs.FileType.File and name[0] not in "._" and fnmatch(name, self.glob) and info.size != size:
                with files.open_input_file(info.path) as file:
                    self.ends[name] = (info.size, last_line_end(file, end, info.size))
        return {name: end for name, (_, end) in self.ends.items()}

    def partitions(self, start: dict, end: dict) -> list[Stretches]:
        tasks, size = [[]], 0
        for name, last in sorted(end.items()):
            for first in range(start.get(name, 0), last, STRETCH):
                until = min(first + STRETCH, last)
                if size and size + until - first > STRETCH:
                    tasks, size = [*tasks, []], 0
                tasks[-1].append((f"{self.folder.rstrip('/')}/{name}", first, until, last))
                size += until - first
        return [Stretches(stretches) for stretches in tasks if stretches]

    def read(self, partition: Stretches) -> Iterator[pa.RecordBatch]:
        for uri, start, end, last in partition.stretches:
            files, path = fs.FileSystem.from_uri(uri)
            name, nth = path.rsplit("/", 1)[1], 0
            with files.open_input_file(path) as file:
                for lines in lines_between(file, start, end, last):
                    if start == 0 and nth == 0 and lines:
                        lines[0] = lines[0].removeprefix(_MARK)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * len(lines), pa.string()), pa.array([start] * len(lines), pa.int64()),
                        pa.array(range(nth, nth + len(lines)), pa.int64()), pa.array(lines, pa.binary())], schema=_SCHEMA)
                    nth += len(lines)


class GrowingLines(DataSource):
    """Complete lines of the growing files in a folder.

    Options: ``path``, a folder that PyArrow can open on every worker (a shared path, hdfs://,
    s3:// or gs://), and ``glob`` for the files' names.  A row holds file_name, stretch (where
    the run of lines that it was read with begins), nth (its place there, from 0) and value: its
    bytes without the line feed, and without a byte-order mark before the first line.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file_name string, stretch long, nth long, value binary"

    def streamReader(self, schema) -> GrowingLinesReader:
        return GrowingLinesReader(self.options["path"], self.options.get("glob", "*"))
