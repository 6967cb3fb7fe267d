"""The store of landed feed lines, and how lines that nobody needs any more leave it.

Lines land in folders of their own, which streams pick up.  Stored files never change.
To take lines out, the files that hold them are written anew without them, and a list of
replaced and replacing files is swapped in one step; readers follow the newest list.
Rewritten files lie in hidden folders, so streams don't take their lines for new ones.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.plans.feed import dedupe_feed, latest_state
from dealerflow.schema import FEED_LINE_SCHEMA
from dealerflow.session import materialize
from dealerflow.sources import tables

_LIST = "file string, current boolean"


def append_lines(lines: DataFrame, store: str) -> None:
    """Add feed lines to the store; they appear in one step."""
    root = store.rstrip("/")
    written = f"{root}/.landing-{uuid4().hex}"
    lines.select(*FEED_LINE_SCHEMA.names).write.parquet(written)
    tables.move_into_place(lines.sparkSession, written, f"{root}/lines-{uuid4().hex}")


def _listed(spark: SparkSession, root: str) -> dict[str, bool]:
    """Files that were replaced (false) or that replace others (true)."""
    if not tables.committed_versions(spark, f"{root}/_list"):
        return {}
    return {row["file"]: row["current"] for row in tables.read_latest(spark, f"{root}/_list").collect()}


def current_files(spark: SparkSession, store: str) -> list[str]:
    """The files that hold the store's lines now."""
    root = store.rstrip("/")
    listed = _listed(spark, root)
    landed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    landed = {row["path"] for row in landed.select("path").collect()}
    return sorted({file for file in landed if listed.get(file, True)} | {file for file, current in listed.items() if current})


def _read(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(*files) if files else spark.createDataFrame([], FEED_LINE_SCHEMA)


def read_lines(spark: SparkSession, store: str) -> DataFrame:
    """All lines of the store."""
    return _read(spark, current_files(spark, store))


def needed_lines(lines: DataFrame, days: int) -> DataFrame:
    """Ids of the lines that a store has to keep.

    These are the first arrivals of each distinct record that either arrived at most
    ``days`` days before the latest line or hold their listing's latest state.
    """
    records = materialize(dedupe_feed(lines, ["line_id", "arrived_at", "id", "created_at"]))
    latest = latest_state(records, ["line_id"]).select("line_id")
    newest = lines.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
    recent = records.where(F.unix_micros("arrived_at") >= newest - days * 86_400_000_000).select("line_id")
    return latest.union(recent).distinct()


def expire_lines(spark: SparkSession, store: str, days: int = 7) -> int:
    """Take lines out of the store that are old and superseded, repeated or no records; returns their number.

    The latest state of every listing stays as it was, and running it again at once
    removes nothing.  Only files with such lines are rewritten.  The change shows in one
    step, so a run that fails leaves the store as it was; one may run at a time.

    Replaced files that this process landed itself are deleted; others stay, unread, until
    an operator removes them (``replaced_files``).  Run it when the streams over the store
    have read what it holds: a stream that starts later sees only lines landed since.
    """
    root = store.rstrip("/")
    files = current_files(spark, root)
    if not files:
        return 0
    lines = _read(spark, files)
    needed = needed_lines(lines, days).select(F.col("line_id").alias("needed"))
    placed = lines.select("line_id", F.col("_metadata.file_path").alias("file"))
    counts = placed.join(needed, F.col("line_id") == F.col("needed"), "left").groupBy("file").agg(
        F.count("*").alias("lines"), F.count("needed").alias("needed")).where("needed < lines").collect()
    if not counts:
        return 0
    replaced = [tables.plain_path(spark, row["file"]) for row in counts]
    listed = {file: current for file, current in _listed(spark, root).items() if file not in replaced and (current or file in files)}
    listed |= dict.fromkeys(replaced, False)
    if any(row["needed"] for row in counts):
        written = f"{root}/_kept-{uuid4().hex}"
        kept = spark.read.parquet(*replaced)
        kept.join(needed, F.col("line_id") == F.col("needed"), "left_semi").write.parquet(written)
        tables.note_own(spark, written)
        found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(written).select("path").collect()
        listed |= {row["path"]: True for row in found}
    tables.write_version(spark.createDataFrame(list(listed.items()), _LIST), f"{root}/_list")
    for file in replaced:
        tables.delete_own(spark, file)
    return sum(row["lines"] - row["needed"] for row in counts)


def replaced_files(spark: SparkSession, store: str) -> list[str]:
    """Files that no reader needs any more, for an operator to remove."""
    return sorted(file for file, current in _listed(spark, store.rstrip("/")).items() if not current and tables.path_exists(spark, file))


# Reference SQL (DuckDB) over a view named feed_lines: the lines left after expiry of 7 days.
def _kept_sql() -> str:
    from dealerflow.sources.feed import _OBJECT_LINES, _record_sql
    return f"""
WITH parsed AS (
  SELECT line_id, arrived_at, value,
{_record_sql(["id", "created_at"])}
  FROM ({_OBJECT_LINES})
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrived_at, line_id) AS copy FROM parsed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at IS NOT NULL DESC, created_at DESC, arrived_at DESC, line_id DESC) AS place
  FROM firsts WHERE copy = 1
)
SELECT line_id, file_name, arrived_at, value FROM feed_lines WHERE line_id IN (
  SELECT line_id FROM ranked WHERE (place = 1 AND id IS NOT NULL)
    OR arrived_at >= (SELECT max(arrived_at) FROM feed_lines) - INTERVAL 7 DAY)
"""


KEPT_LINES_SQL = _kept_sql()
