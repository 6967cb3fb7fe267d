"""Bronze listing files: read by header, stage, land and convert.

Bronze is headered CSV with doubled-quote escaping, every value read as text.
"""

from __future__ import annotations

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.schema import BRONZE_COLUMNS, SOURCE_FILE
from dealerflow.sources.split_csv import read_rows
from dealerflow.sources.tables import move_into_place

# CSV dialect of landed listing files: header row, comma separator, values
# quoted with '"' and quotes inside values doubled, UTF-8.  White space around
# values is data (some city and model names end in a space), so neither the
# reader nor the writer trims it; Spark's writer would by default.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading: an empty unquoted field is NULL and a quoted "" is empty text.  The
# writer already writes them that way; Spark's reader would turn both into
# NULL unless the NULL marker is a text that never occurs (here NUL).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of a text file, compressed or not; empty for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    content = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        plain = codec.createInputStream(content) if codec else content
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine() or ""
    finally:
        content.close()


def _by_header(spark: SparkSession, path: str | list[str], glob: str | None) -> dict[str, list[tuple[str, int]]]:
    """The files below ``path`` and their sizes, grouped by their header lines.

    Only the list of files and the first line of each is read, not the rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    found = (reader.option("pathGlobFilter", glob) if glob else reader).load(path).select("path", "length").collect()
    files = sorted((row["path"], row["length"]) for row in found)
    groups: dict[str, list[tuple[str, int]]] = {}
    with ThreadPoolExecutor(max_workers=32) as pool:
        for file, header in zip(files, pool.map(lambda file: _first_line(spark, file[0]), files)):
            groups.setdefault(header.lstrip("\ufeff"), []).append(file)
    return groups


def read_bronze(spark: SparkSession, path: str | list[str], multi_line: bool = True,
                glob: str | None = None, part_size: int | None = None) -> DataFrame:
    """Read headered CSV listing files as text columns.

    Columns bind by header name, file by file, so files may order their columns
    differently, lack some or have more.  No types are inferred.  Files without a
    ``source_file`` column get the name of the file each row came from.  Columns
    that are not bronze ones are left out; missing bronze columns are NULL.

    Values may hold line breaks, which makes each file one task's work.  Switch
    ``multi_line`` off for large files known to have none, to split them.  With
    ``part_size``, tasks read about that many bytes each and files are split even if values
    hold line breaks; ``split_csv.read_rows`` says what such files must be like.
    """
    names = [*BRONZE_COLUMNS, SOURCE_FILE]
    tables = []
    for header, files in sorted(_by_header(spark, path, glob).items()):
        found = next(csv.reader([header]), [])
        # Positions name the columns, because a header may repeat a name.
        schema = ", ".join(f"c{i} string" for i in range(len(found)))
        if not found:
            continue
        if part_size:
            options = {**CSV_READ_OPTIONS, "multiLine": "true"}  # keeps line breaks in values as they are
            df = read_rows(spark, files, part_size).select("path", F.from_csv("value", schema, options).alias("row")).select("path", "row.*")
            file_name = F.substring_index("path", "/", -1)
        else:
            df = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
                  .schema(schema).csv([file for file, _ in files]))
            # Spark gives the name as in a URI, where a plus sign stands for itself.
            file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        own = {name: F.col(f"c{i}") for i, name in reversed(list(enumerate(found)))}
        own.setdefault(SOURCE_FILE, file_name)
        tables.append(df.select(*[own.get(name, F.lit(None).cast("string")).alias(name) for name in names]))
    return reduce(DataFrame.union, tables) if tables else spark.createDataFrame([], ", ".join(f"{n} string" for n in names))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              max_rows: int | None = None) -> None:
    """Write headered CSV in the bronze dialect (NULL stays an empty field)."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false")
    if max_rows:
        writer = writer.option("maxRecordsPerFile", int(max_rows))
    writer.csv(path)


def stage_dataset(listings: DataFrame, path: str, drop: tuple[str, ...] = ("description",)) -> None:
    """Stage listings without free-text columns as headered CSV.

    The files are written to a hidden folder beside ``path``, which gets its
    name in one step when all are complete, so readers see nothing of a write
    that is running or has failed.  An existing ``path`` is an error.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    written = f"{parent}/.{name}-{uuid.uuid4().hex}"
    write_csv(listings.drop(*drop), written)
    move_into_place(listings.sparkSession, written, path)


def land_bronze(spark: SparkSession, rows: DataFrame, folder: str,
                max_rows: int = 5000) -> DataFrame:
    """Land rows into the bronze folder as CSV files of at most ``max_rows``.

    Each landing goes to its own uniquely named subfolder and Spark's part
    file names carry the write job's id, so no name already in the folder is
    reused.  Returns one row per file written with its data row count.
    """
    target = f"{folder.rstrip('/')}/landing-{uuid.uuid4().hex}"
    write_csv(rows, target, max_rows=max_rows)
    written = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(target)
    return (written.groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def convert_format(spark: SparkSession, bronze_path: str, target: str,
                   fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Convert bronze CSV files to a columnar format, keeping the text columns.

    Returns the converted table read back.  An existing ``target`` is an
    error unless the caller passes ``mode="overwrite"``.  Avro needs the
    spark-avro package on the classpath.
    """
    read_bronze(spark, bronze_path).write.mode(mode).format(fmt).save(target)
    return spark.read.format(fmt).load(target)


# Reference SQL (DuckDB) of what reading landed files returns: the listing
# rows exactly, with and without the free-text description.
BRONZE_ROWS_SQL = "SELECT " + ", ".join(BRONZE_COLUMNS + [SOURCE_FILE]) + " FROM listings_raw"
STAGED_ROWS_SQL = ("SELECT " + ", ".join(c for c in BRONZE_COLUMNS + [SOURCE_FILE] if c != "description")
                   + " FROM listings_raw")
