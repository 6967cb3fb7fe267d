"""All ten gold tables published together, so that readers never mix old and new ones."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.plans.refresh import RESULT_SCHEMA, refresh_gold
from dealerflow.sources import tables

_RELEASE = "release-"


def kept_releases(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the releases that readers can open, oldest first."""
    return sorted(int(name.removeprefix(_RELEASE)) for name in tables.folder_names(spark, root) if name.startswith(_RELEASE))


def release_folder(root: str, number: int) -> str:
    """Where a release keeps its tables, each in ``gold/<table>``; open all of one release from here."""
    return f"{root.rstrip('/')}/{_RELEASE}{number:09d}"


def publish_release(spark: SparkSession, bronze: DataFrame, root: str, keep: int = 2) -> int:
    """Compute silver and all gold tables from ``bronze`` and publish them as the next release.

    The release is built in a hidden folder that gets its name in one step when all
    tables are complete, so a run that fails leaves the last release in use.  Only the latest
    ``keep`` releases stay.  Older ones that this process published are deleted;
    others are hidden, for an operator to remove.  One run may publish at a time.
    Returns the number of the release.
    """
    root = root.rstrip("/")
    written = f"{root}/.building-{uuid4().hex}"
    counts = refresh_gold(spark, bronze, written)
    counts.coalesce(1).write.parquet(f"{written}/counts")
    number = max(kept_releases(spark, root), default=0) + 1
    tables.move_into_place(spark, written, release_folder(root, number))
    for old in kept_releases(spark, root)[:-keep]:
        tables.retire_folder(spark, release_folder(root, old))
    return number


def release_contents(spark: SparkSession, root: str) -> DataFrame:
    """The tables of all kept releases: release, table_name and row_count."""
    found = [spark.read.schema(RESULT_SCHEMA).parquet(f"{release_folder(root, number)}/counts").select(
        F.lit(number).alias("release"), "*") for number in kept_releases(spark, root)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "release int, table_name string, row_count long")
