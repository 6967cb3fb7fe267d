"""Rows of large CSV files whose values hold line breaks, read by many tasks for each file.

Whether a line feed ends a row depends on the number of quotes before it in the whole
file.  So a first pass counts the quotes of each part, and notes where its first row begins
if the part starts inside quotes and if it starts outside.  The sums of the parts before it tell which
of the two holds, and a second pass reads whole rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes read at a time.
BLOCK = 4 << 20
_QUOTE, _LINE_FEED = 34, 10


def _open(path: str) -> pa.NativeFile:
    scheme, colon, rest = path.partition(":")
    uri = f"{scheme}://{quote('/' + rest.lstrip('/') if scheme == 'file' else rest.removeprefix('//'))}" if colon else path
    files, found = fs.FileSystem.from_uri(uri)
    return files.open_input_file(found)


def row_ends(data: bytes, inside: bool) -> tuple[np.ndarray, bool]:
    """Places behind the line feeds that end a row, and whether ``data`` ends inside quotes.

    ``inside`` tells whether it starts there.
    """
    codes = np.frombuffer(data, np.uint8)
    marks = np.flatnonzero((codes == _QUOTE) | (codes == _LINE_FEED))
    quotes = codes[marks] == _QUOTE
    quoted = (np.cumsum(quotes) + inside) % 2 == 1
    return marks[~quotes & ~quoted] + 1, bool(quoted[-1]) if len(marks) else inside


def _blocks(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    file.seek(start)
    while start < end:
        data = file.read(min(BLOCK, end - start))
        yield start, data
        start += len(data)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part: whether its quotes are odd in number, and its first row's start in either case."""
    for batch in batches:
        for part in batch.to_pylist():
            first, inside = [None, None], [False, True]
            with _open(part["path"]) as file:
                for at, data in _blocks(file, part["start"], part["until"]):
                    for case in (0, 1):
                        ends, inside[case] = row_ends(data, inside[case])
                        if first[case] is None and len(ends):
                            first[case] = at + int(ends[0])
            yield pa.RecordBatch.from_pylist([{**part, "odd": int(inside[0]), "outside": first[0], "inside": first[1]}], schema=_SURVEYED)


_SURVEYED = pa.schema([("path", pa.string()), ("size", pa.int64()), ("start", pa.int64()), ("until", pa.int64()),
                       ("odd", pa.int64()), ("outside", pa.int64()), ("inside", pa.int64())])
_ROWS = pa.schema([("path", pa.string()), ("value", pa.binary())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each part but for the file's header and empty lines."""
    for batch in batches:
        for part in batch.to_pylist():
            held, inside, header = [], False, part["first"] == 0
            with _open(part["path"]) as file:
                for _, data in _blocks(file, part["first"], part["last"]):
                    ends, inside = row_ends(data, inside)
                    if not len(ends):
                        held.append(data)
                        continue
                    rows = [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                    rows[0] = b"".join([*held, rows[0]])
                    held = [data[ends[-1]:]]
                    yield _texts(part["path"], rows[header:])
                    header = False
            if not header:
                yield _texts(part["path"], [b"".join(held)])


def _texts(path: str, rows: list[bytes]) -> pa.RecordBatch:
    texts = [text for row in rows if (text := row.removesuffix(b"\n").removesuffix(b"\r"))]
    return pa.RecordBatch.from_arrays([pa.array([path] * len(texts), pa.string()), pa.array(texts, pa.binary())], schema=_ROWS)


def read_rows(spark: SparkSession, files: list[tuple[str, int]], part_size: int) -> DataFrame:
    """Each row's file (``path``) and whole text (``value``), without headers.

    ``files`` are paths and sizes; one task reads about ``part_size`` bytes.  Files are UTF-8
    and not compressed, and PyArrow can open them on every worker.  A quote in a value must be doubled
    and the value quoted, because a single one would shift all that follows.
    """
    parts = sum(-(-size // part_size) for _, size in files)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(part_size).cast("long")))
    split = spark.createDataFrame(files, "path string, size long").where("size > 0").select("path", "size", starts.alias("start")).withColumn(
        "until", F.least("size", F.col("start") + part_size)).repartition(max(parts, 1))
    surveyed = split.mapInArrow(_survey, "path string, size long, start long, until long, odd long, outside long, inside long")
    in_file = Window.partitionBy("path").orderBy("start")
    quotes = F.coalesce(F.sum("odd").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = F.when(F.col("start") == 0, 0).when(quotes % 2 == 0, F.col("outside")).otherwise(F.col("inside"))
    begun = surveyed.withColumn("first", first).where(F.col("first").isNotNull())
    whole = begun.select("path", "first", F.coalesce(F.lead("first").over(in_file), "size").alias("last")).repartition(max(parts, 1))
    return whole.mapInArrow(_rows, "path string, value binary").select("path", F.col("value").cast("string").alias("value"))
