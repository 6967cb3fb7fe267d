"""Silver and gold tables stored as committed snapshots.

Each write goes to a new folder ``<table>/version=<id>``; Spark's output
committer writes ``_SUCCESS`` into it only once every task has committed.
Readers open the newest committed version, so they see either the old table
or the whole new one, never a mix, and a failed write is simply never read.
Once a version has committed, the ones before it are renamed to
``_superseded-<id>``.  Spark skips such names, so a plain read of the table
folder finds the last result alone.  An operator removes superseded versions when no
reader needs them any more.  Only what a process wrote itself does it ever delete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_KEY = "version"
FILE_FORMATS = {"parquet", "json", "csv", "orc", "avro", "text"}


def new_version(batch_id: int | None = None) -> str:
    """A version id that sorts after every earlier one: the time comes first.

    The micro-batch that wrote a version is part of its name but not of its
    rank, so batch jobs, streams and restarted streams can share a table.
    """
    batch = "" if batch_id is None else f"-batch{batch_id}"
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{batch}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _hadoop_path(spark, path)
    return fs.exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists, so that a stream can start to watch it."""
    fs, folder = _hadoop_path(spark, path)
    fs.mkdirs(folder)


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Version ids of ``table`` whose write has committed, oldest first."""
    fs, root = _hadoop_path(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{VERSION_KEY}=*/_SUCCESS"))
    names = [s.getPath().getParent().getName() for s in (found or [])]
    return sorted(n.split("=", 1)[1] for n in names)


def _set_aside(spark: SparkSession, table: str, newest: str) -> None:
    """Hide the versions of ``table`` before ``newest``; another writer may do so too."""
    fs, root = _hadoop_path(spark, table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for version in committed_versions(spark, table):
        if version < newest:
            fs.rename(path(root, f"{VERSION_KEY}={version}"), path(root, f"_superseded-{version}"))


def write_version(df: DataFrame, table: str, fmt: str = "parquet", batch_id: int | None = None,
                  options: dict[str, str] | None = None) -> str:
    """Write ``df`` as the new committed version of ``table``; returns its folder."""
    version = new_version(batch_id)
    target = f"{table.rstrip('/')}/{VERSION_KEY}={version}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(target)
    _set_aside(df.sparkSession, table, version)
    return target


def _newest_buckets(spark: SparkSession, table: str) -> dict[int, tuple[str, str]]:
    """For each bucket the newest committed version that holds it, and its folder."""
    fs, _ = _hadoop_path(spark, table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    newest = {}
    for version in committed_versions(spark, table):
        for found in fs.globStatus(path(f"{table.rstrip('/')}/{VERSION_KEY}={version}/bucket=*")) or []:
            newest[int(found.getPath().getName().split("=")[1])] = (version, found.getPath().toString())
    return newest


def write_buckets(df: DataFrame, table: str, batch_id: int | None = None) -> None:
    """Replace the buckets of ``table`` that ``df`` has rows for, by its column ``bucket``.

    Other buckets stay as they are, in the versions that wrote them.
    """
    spark, root = df.sparkSession, table.rstrip("/")
    df.write.partitionBy("bucket").parquet(f"{root}/{VERSION_KEY}={new_version(batch_id)}")
    used = {version for version, _ in _newest_buckets(spark, table).values()}
    fs, _ = _hadoop_path(spark, table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for version in set(committed_versions(spark, table)[:-1]) - used:
        fs.rename(path(f"{root}/{VERSION_KEY}={version}"), path(f"{root}/_superseded-{version}"))


def read_buckets(spark: SparkSession, table: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
    """The newest rows of some or all buckets, without the column ``bucket``."""
    found = [folder for bucket, (_, folder) in sorted(_newest_buckets(spark, table).items())
             if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def plain_path(spark: SparkSession, uri: str) -> str:
    """A file's path as listings show it, from the encoded form that rows carry."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()


# Folders that this process has written; what others wrote is never deleted.
_own_folders: set[str] = set()


def _full_path(spark: SparkSession, path: str) -> str:
    fs, found = _hadoop_path(spark, path)
    return fs.makeQualified(found).toString()


def note_own(spark: SparkSession, folder: str) -> None:
    """Remember that this process has written ``folder``."""
    _own_folders.add(_full_path(spark, folder))


def delete_own(spark: SparkSession, file: str) -> bool:
    """Delete a file if this process wrote its folder; tells whether it did."""
    if _full_path(spark, file).rpartition("/")[0] not in _own_folders:
        return False
    fs, found = _hadoop_path(spark, file)
    return fs.delete(found, False)


def retire_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process has written; hide one that others wrote."""
    fs, found = _hadoop_path(spark, folder)
    if _full_path(spark, folder) in _own_folders:
        fs.delete(found, True)
    else:
        fs.rename(found, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(found.getParent(), f"_superseded-{found.getName()}"))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in ``path``; none if it does not exist."""
    fs, found = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(found)] if fs.exists(found) else []


def move_into_place(spark: SparkSession, written: str, target: str) -> None:
    """Give a finished folder its real name in one step; an existing ``target`` is an error."""
    fs, path = _hadoop_path(spark, target)
    if fs.exists(path) or not fs.rename(_hadoop_path(spark, written)[1], path):
        raise FileExistsError(target)
    note_own(spark, target)


def read_latest(spark: SparkSession, table: str, fmt: str = "parquet",
                schema: T.StructType | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """The newest committed version of ``table``."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table.rstrip('/')}/{VERSION_KEY}={versions[-1]}")


def write_silver(silver: DataFrame, path: str) -> str:
    """Replace the silver table at ``path`` (Parquet, unpartitioned)."""
    return write_version(silver, path, "parquet")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Open the current silver table."""
    return read_latest(spark, path, "parquet")


def publish(df: DataFrame, target: str, fmt: str = "json", **options: str) -> str | None:
    """Replace a gold table with ``df``, one record per row.

    File formats become a new committed version of ``target`` (JSON lines by
    default, the document shape a document store loads).  Any other format
    names a connector, which receives the rows in overwrite mode with
    ``options`` (for a document store: its URI, database and collection).
    """
    if fmt in FILE_FORMATS:
        return write_version(df, target, fmt, options=options)
    df.write.format(fmt).mode("overwrite").options(**options).save(target)
    return None


def read_published(spark: SparkSession, target: str, schema: T.StructType,
                   fmt: str = "json") -> DataFrame:
    """Read a published gold table back with its declared schema."""
    return read_latest(spark, target, fmt, schema=schema)
