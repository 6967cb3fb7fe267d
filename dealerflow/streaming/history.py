"""Every state that the feed's listings went through, with the time it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealerflow.plans.feed import line_digest
from dealerflow.session import materialize
from dealerflow.sources import tables
from dealerflow.sources.feed import parse_records
from dealerflow.streaming.common import configure
from dealerflow.streaming.feed import LINE_SCHEMA, state_sql

# What makes up a listing's state.
STATE = ["vin", "make", "model", "year", "price", "miles", "city"]
_LINE = ["arrived_at", "line_id", "id", "created_at", *STATE]
_SCHEMA = T.StructType([LINE_SCHEMA[c] for c in ["digest", *_LINE]] + [T.StructField("starts", T.BooleanType())])


def _hour() -> F.Column:
    return F.floor(F.unix_seconds("created_at") / 3600)


def mark_starts(lines: DataFrame) -> DataFrame:
    """Mark the lines at which a listing's state differs from the one before in the same hour.

    An hour's first line is always marked, so hours don't depend on each other and a
    listing with very many lines is handled in as many parts as it has hours.  Of lines with
    one creation time only the last to arrive counts.
    """
    in_hour = Window.partitionBy("id", _hour()).orderBy("created_at", "arrived_at", "line_id")
    state = F.struct(*STATE)
    counted = lines.withColumn("counts", ~F.lead("created_at").over(in_hour).eqNullSafe(F.col("created_at")))
    before = F.last(F.when(F.col("counts"), state), ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, -1))
    return counted.withColumn("starts", F.col("counts") & ~state.eqNullSafe(before)).drop("counts")


def maintain_history(lines: DataFrame, work_folder: str, once: bool = True) -> StreamingQuery:
    """Keep all states of the feed's listings as lines arrive.

    Lines are kept by the day they were created.  Copies of a line share that day, so a
    micro-batch reads and rewrites only the days that its lines belong to, and a late
    line corrects its own day.  The result is the same in whatever order lines come, and a
    replayed micro-batch changes nothing.  Lines without id or creation time are left out.
    The table and the checkpoint live below ``work_folder``.
    """
    root = work_folder.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch.withColumn("digest", line_digest(F.col("value"))), ["id", "created_at", *STATE],
                               keep=["digest", "arrived_at", "line_id"])
        new = materialize(parsed.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()))
        day = F.floor(F.unix_seconds("created_at") / 86400).cast("int").alias("bucket")
        days = [row[0] for row in new.select(day).distinct().collect()]
        if days:
            known = tables.read_buckets(batch.sparkSession, f"{root}/states", _SCHEMA, days).drop("starts")
            first = F.min(F.struct(*_LINE)).alias("first")
            merged = known.unionByName(new).groupBy("digest").agg(first).select("digest", "first.*")
            tables.write_buckets(mark_starts(merged).select("*", day), f"{root}/states", batch_id)

    return configure(lines.writeStream.foreachBatch(merge), f"{root}/checkpoint", once).start()


def _starts(spark: SparkSession, work_folder: str) -> DataFrame:
    return tables.read_buckets(spark, f"{work_folder.rstrip('/')}/states", _SCHEMA).where("starts")


def read_history(spark: SparkSession, work_folder: str) -> DataFrame:
    """Each listing's states in turn: valid from ``valid_from`` until before ``valid_to``, null for the last."""
    in_time, state = Window.partitionBy("id").orderBy("created_at"), F.struct(*STATE)
    changes = _starts(spark, work_folder).withColumn("before", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("before")))
    return changes.select("id", F.col("created_at").alias("valid_from"), F.lead("created_at").over(in_time).alias("valid_to"), *STATE)


def states_at(spark: SparkSession, work_folder: str, moment: datetime) -> DataFrame:
    """The state that each listing had at ``moment``; listings that came later are left out."""
    known = _starts(spark, work_folder).where(F.col("created_at") <= F.lit(moment))
    return known.groupBy("id").agg(F.max_by(F.struct(*STATE), "created_at").alias("state")).select("id", "state.*")


# Reference SQL (DuckDB) over a view named feed_lines.
LISTING_HISTORY_SQL = state_sql() + f"""
, moments AS (
  SELECT *, row_number() OVER (PARTITION BY id, created_at ORDER BY arrived_at DESC, line_id DESC) AS place
  FROM feed_deduped WHERE created_at IS NOT NULL
), compared AS (
  SELECT *, lag(row({", ".join(STATE)})) OVER (PARTITION BY id ORDER BY created_at) AS before,
    row_number() OVER (PARTITION BY id ORDER BY created_at) AS nth
  FROM moments WHERE place = 1
)
SELECT id, created_at AS valid_from, lead(created_at) OVER (PARTITION BY id ORDER BY created_at) AS valid_to, {", ".join(STATE)}
FROM compared WHERE nth = 1 OR before IS DISTINCT FROM row({", ".join(STATE)})
"""
