"""Streams over the listing feed: cleaned records, latest state per listing,
gold tables over that state, and a relay between topics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealerflow.functions.json import RECORD_FIELDS
from dealerflow.plans.feed import CURRENT_COLUMNS, latest_state, line_digest, records_to_silver
from dealerflow.schema import FEED_LINE_SCHEMA, SILVER_COLUMNS
from dealerflow.session import materialize
from dealerflow.sources import tables
from dealerflow.sources.feed import parse_records
from dealerflow.sources.growing import GrowingLines
from dealerflow.streaming.common import configure

# Record fields the silver mapping needs.
SILVER_SOURCE_FIELDS = ["vin", "created_text", "make", "model", "year", "body_style", "fuel",
                        "exterior_color", "price", "miles", "city", "accidents", "frame_damage",
                        "owners"]
# Fields carried with a listing's latest state: what current_listings shows
# plus what the silver mapping of that state needs.
STATE_FIELDS = ["id", "created_at"] + [f for f in SILVER_SOURCE_FIELDS if f != "id"]


# Lines as land_feed_files lands them.
LANDED_SCHEMA = T.StructType([*FEED_LINE_SCHEMA.fields[:2], T.StructField("line_no", T.LongType()), *FEED_LINE_SCHEMA.fields[2:]])


def feed_line_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines (line_id, file_name, arrived_at, value) landing in ``folder``."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA).format(fmt).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


# Lines that each feed file had before and after the last micro-batch that added some.
_FILE_LINES = "file_name string, before long, lines long, batch long"


def land_feed_files(spark: SparkSession, folder: str, target: str, glob: str = "*.jsonl", once: bool = True) -> StreamingQuery:
    """Land the new lines of growing JSON-lines files, each line once.

    A micro-batch reads only what was added since the one before.  A line counts once its
    line feed is there.  Lines get line_id (unique, rising within a file and kept for good),
    file_name, line_no (from 1), arrived_at (when landed) and value.  Each micro-batch's lines
    appear in one step, and a replayed one finds its place taken.  The checkpoint lies
    below ``target``, so only one stream may land there.  Files may only grow.
    ``once`` lands what has arrived before the function returns.  ``feed_line_stream``
    reads the lines for all other feed jobs.
    """
    root = target.rstrip("/")

    def land(batch: DataFrame, batch_id: int) -> None:
        session, place = batch.sparkSession, f"{root}/lines-{batch_id:020d}"
        if tables.path_exists(session, place):
            return
        new = materialize(batch)
        # One row for each stretch of a file, and one for each file that grew.
        stretches = new.groupBy(F.col("file_name").alias("of"), F.col("stretch").alias("from")).agg(F.count("*").alias("lines"))
        if stretches.isEmpty():
            return
        bucket = F.pmod(F.xxhash64("file_name"), F.lit(16)).cast("int").alias("bucket")
        grown = stretches.groupBy(F.col("of").alias("file_name")).agg(F.sum("lines").alias("added"))
        known = tables.read_buckets(session, f"{root}/_files", T.StructType.fromDDL(_FILE_LINES),
                                    [row[0] for row in grown.select(bucket).distinct().collect()])
        # An earlier try of this micro-batch may have counted its lines already.
        before = F.when(F.col("batch") == batch_id, F.col("before")).otherwise(F.coalesce("lines", F.lit(0)))
        counted = materialize(known.join(grown, "file_name", "full").select(
            "file_name", F.when(F.col("added").isNull(), F.col("before")).otherwise(before).alias("before"),
            F.when(F.col("added").isNull(), F.col("lines")).otherwise(before + F.col("added")).alias("lines"),
            F.when(F.col("added").isNull(), F.col("batch")).otherwise(batch_id).alias("batch")))
        tables.write_buckets(counted.select("*", bucket), f"{root}/_files", batch_id)
        everywhere, in_file = Window.orderBy("of", "from"), Window.partitionBy("of").orderBy("from")
        preceding = (Window.unboundedPreceding, -1)
        starts = stretches.join(counted.select(F.col("file_name").alias("of"), "before"), "of").select(
            "of", "from", F.coalesce(F.sum("lines").over(everywhere.rowsBetween(*preceding)), F.lit(0)).alias("first_id"),
            (F.col("before") + F.coalesce(F.sum("lines").over(in_file.rowsBetween(*preceding)), F.lit(0))).alias("first_no"))
        written = f"{root}/.landing-{uuid4().hex}"
        new.join(starts, (F.col("file_name") == F.col("of")) & (F.col("stretch") == F.col("from"))).select(
            (F.lit(batch_id << 40) + F.col("first_id") + F.col("nth") + 1).alias("line_id"), "file_name",
            (F.col("first_no") + F.col("nth") + 1).alias("line_no"), F.current_timestamp().alias("arrived_at"),
            F.col("value").cast("string").alias("value")).write.parquet(written)
        tables.move_into_place(session, written, place)

    spark.dataSource.register(GrowingLines)
    tables.make_folder(spark, root)
    lines = spark.readStream.format(GrowingLines.name()).option("path", folder).option("glob", glob).load()
    query = configure(lines.writeStream.foreachBatch(land), f"{root}/_checkpoint", once).start()
    if once:
        query.awaitTermination()
    return query


def clean_records(lines: DataFrame) -> DataFrame:
    """Feed lines as silver-shaped listings with their line_id (stateless)."""
    parsed = parse_records(lines, SILVER_SOURCE_FIELDS, keep=["line_id"])
    return records_to_silver(parsed)


def clean_stream(lines: DataFrame, target: str, checkpoint: str,
                 once: bool = True) -> StreamingQuery:
    """Append cleaned feed records to a Parquet table, exactly once per line."""
    writer = clean_records(lines).writeStream.format("parquet").outputMode("append")
    return configure(writer, checkpoint, once).start(target)


_KIND_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
               "double": T.DoubleType(), "boolean": T.BooleanType()}

# A distinct line text with its first arrival, as kept for each listing.
LINE_SCHEMA = T.StructType(
    [T.StructField("digest", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
     T.StructField("line_id", T.LongType())]
    + [T.StructField(name, T.TimestampType() if name == "created_at"
                     else _KIND_TYPES[RECORD_FIELDS[name][1]]) for name in STATE_FIELDS])
_CARRIED = [c for c in STATE_FIELDS if c != "id"] + ["line_id", "arrived_at"]
_STATE_SCHEMA = T.StructType([LINE_SCHEMA["id"], *[LINE_SCHEMA[c] for c in _CARRIED],
                              T.StructField("line_count", T.LongType())])


def upsert_lines(lines: DataFrame, work_folder: str, buckets: int, batch_id: int | None = None) -> bool:
    """Merge feed lines into the listings' stored lines and latest states.

    Both are kept in buckets of listing ids, and only the buckets that ``lines``
    has listings of are read and rewritten.  Of each distinct line text the first
    arrival is kept, so the result is the same in whatever order lines come, and
    merging lines again changes nothing.  Returns whether there was any listing.
    """
    spark = lines.sparkSession
    parsed = parse_records(lines.withColumn("digest", line_digest(F.col("value"))), STATE_FIELDS,
                           keep=["digest", "arrived_at", "line_id"]).where(F.col("id").isNotNull())
    parsed = materialize(parsed)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket")
    touched = [row[0] for row in parsed.select(bucket).distinct().collect()]
    if not touched:
        return False
    known = tables.read_buckets(spark, f"{work_folder}/lines", LINE_SCHEMA, touched)
    first = F.min(F.struct("arrived_at", "line_id", *STATE_FIELDS)).alias("first")
    merged = known.unionByName(parsed).groupBy("digest").agg(first).select("digest", "first.*")
    tables.write_buckets(merged.select("*", bucket), f"{work_folder}/lines", batch_id)
    merged = tables.read_buckets(spark, f"{work_folder}/lines", LINE_SCHEMA, touched)
    tables.write_buckets(latest_state(merged, _CARRIED).select("*", bucket), f"{work_folder}/state", batch_id)
    return True


def read_state(spark: SparkSession, work_folder: str) -> DataFrame:
    """Each listing's latest state, with all fields that silver needs."""
    return tables.read_buckets(spark, f"{work_folder.rstrip('/')}/state", _STATE_SCHEMA)


def read_current(spark: SparkSession, work_folder: str) -> DataFrame:
    """The current-listings table: each listing's latest state as last merged."""
    return read_state(spark, work_folder).select(*CURRENT_COLUMNS, "line_count")


def state_to_silver(state: DataFrame) -> DataFrame:
    """Each listing's latest state mapped to silver (required values enforced)."""
    return records_to_silver(state).select(*SILVER_COLUMNS)


def maintain_current(lines: DataFrame, work_folder: str,
                     gold: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
                     buckets: int = 64, once: bool = True,
                     reports: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> StreamingQuery:
    """Upsert each listing's latest state as lines arrive, and republish gold tables over it.

    ``read_current`` reads the table.  ``gold`` maps a table's folder to an analysis
    over silver rows; it is computed from the latest states after each micro-batch,
    so a listing's old state stops counting as soon as it changes.  ``reports`` does the
    same for tables over the current listings as ``read_current`` gives them.  State and
    checkpoint live below ``work_folder``; choose ``buckets`` for the number of
    listings before the first run and keep it.  A replayed micro-batch changes nothing.
    """
    root = work_folder.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = upsert_lines(batch, root, buckets, batch_id)
        spark = batch.sparkSession
        wanted = {target: lambda analysis=analysis: analysis(state_to_silver(read_state(spark, root))) for target, analysis in (gold or {}).items()}
        wanted |= {target: lambda report=report: report(read_current(spark, root)) for target, report in (reports or {}).items()}
        for target, result in wanted.items():
            if changed or not tables.committed_versions(spark, target):
                tables.write_version(result(), target, batch_id=batch_id)

    return configure(lines.writeStream.foreachBatch(merge), f"{root}/checkpoint", once).start()


HOURLY_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("make", T.StringType()),
                              T.StructField("offer_count", T.LongType()), T.StructField("avg_price", T.DoubleType())])


def hourly_prices(lines: DataFrame) -> DataFrame:
    """Offers and their mean price per make and hour (UTC) in which they were made.

    A redelivered line counts once.  Works on a table of lines or a stream of them;
    as a stream it has no watermark, so a line counts however late it comes.
    """
    offers = parse_records(lines.withColumn("digest", line_digest(F.col("value"))), ["created_at", "make", "price"],
                           keep=["digest"]).where(F.col("created_at").isNotNull()).dropDuplicates(["digest"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    return offers.groupBy(hour.alias("hour_start"), "make").agg(
        F.count("*").alias("offer_count"), F.avg("price").alias("avg_price"))


def maintain_hourly_prices(lines: DataFrame, work_folder: str, once: bool = True) -> StreamingQuery:
    """Keep ``hourly_prices`` current as lines arrive.

    The state store holds each hour's counts and the digests of all lines seen, and hands
    on only the hours that a micro-batch changed.  These replace their old rows in a table
    kept by day, so a late line rewrites the day it belongs to and no other.  A
    replayed micro-batch puts the same rows in the same place.  ``read_hourly_prices``
    reads the table; it and the checkpoint live below ``work_folder``.
    """
    root = work_folder.rstrip("/")

    def put(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch)
        day = F.floor(F.unix_seconds("hour_start") / 86400).cast("int").alias("bucket")
        days = [row[0] for row in changed.select(day).distinct().collect()]
        if days:
            known = tables.read_buckets(batch.sparkSession, f"{root}/hours", HOURLY_SCHEMA, days)
            new = changed.select(F.col("hour_start").alias("hour"), F.col("make").alias("of_make"))
            same = (F.col("hour_start") == F.col("hour")) & F.col("make").eqNullSafe(F.col("of_make"))
            rows = known.join(new, same, "left_anti").unionByName(changed)
            tables.write_buckets(rows.select("*", day), f"{root}/hours", batch_id)

    return configure(hourly_prices(lines).writeStream.outputMode("update").foreachBatch(put), f"{root}/checkpoint", once).start()


def read_hourly_prices(spark: SparkSession, work_folder: str) -> DataFrame:
    """The table that ``maintain_hourly_prices`` keeps."""
    return tables.read_buckets(spark, f"{work_folder.rstrip('/')}/hours", HOURLY_SCHEMA)


def relay_topic(raw: DataFrame, sink_format: str, sink_options: Mapping[str, str],
                checkpoint: str, once: bool = True) -> StreamingQuery:
    """Move raw records from one topic to another, cleaned.

    ``raw`` has a string (or binary) ``value`` per record, as a Kafka source
    gives; each record that parses and passes cleaning is written as a JSON
    ``value`` in the silver shape, keyed by its vin.  With the ``kafka`` sink,
    ``sink_options`` names the servers and topic; a file format writes the
    same records to a folder.
    """
    lines = raw.select(F.col("value").cast("string").alias("value"),
                       (F.col("line_id") if "line_id" in raw.columns else F.lit(None).cast("bigint"))
                       .alias("line_id"))
    cleaned = clean_records(lines)
    out = cleaned.select(F.col("vin").alias("key"),
                         F.to_json(F.struct(*SILVER_COLUMNS, "line_id"),
                                   {"ignoreNullFields": "false"}).alias("value"))
    if sink_format != "kafka":
        out = out.select("value")
    writer = out.writeStream.format(sink_format).options(**dict(sink_options))
    return configure(writer, checkpoint, once).start()



# Reference SQL (DuckDB) over a view named feed_lines for the results these
# streams maintain, stated as batch queries over all lines.
def state_sql() -> str:
    from dealerflow.sources.feed import _OBJECT_LINES, _record_sql
    return f"""
WITH feed_parsed AS (
  SELECT line_id, (arrived_at AT TIME ZONE 'UTC') AS arrived_at, value,
{_record_sql(STATE_FIELDS)}
  FROM ({_OBJECT_LINES})
), feed_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrived_at, line_id) AS r FROM feed_parsed
), feed_deduped AS (SELECT * FROM feed_firsts WHERE r = 1 AND id IS NOT NULL)
, feed_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY created_at IS NOT NULL DESC, created_at DESC,
                                                 arrived_at DESC, line_id DESC) AS w,
    count(*) OVER (PARTITION BY id) AS line_count
  FROM feed_deduped
), state AS (SELECT * FROM feed_ranked WHERE w = 1)
"""


def _silver_sql(source: str) -> str:
    return f"""SELECT vin, body_style AS body_type, city,
    NULL::DOUBLE AS city_fuel_economy, NULL::DOUBLE AS combine_fuel_economy,
    NULL::INTEGER AS days_on_market, exterior_color,
    coalesce(frame_damage, false) AS frame_damaged, fuel AS fuel_type,
    coalesce(accidents, false) AS has_accidents, NULL::DOUBLE AS height,
    NULL::DOUBLE AS highway_fuel_economy, NULL::DOUBLE AS horsepower, NULL::DOUBLE AS latitude,
    NULL::DOUBLE AS length, substr(created_text, 1, 10) AS listed_date,
    NULL::DOUBLE AS longitude, make AS make_name, CAST(miles AS DOUBLE) AS mileage,
    model AS model_name, CAST(owners AS DOUBLE) AS owner_count, price,
    NULL::VARCHAR AS transmission, NULL::DOUBLE AS width, year, line_id
  FROM {source}
  WHERE vin IS NOT NULL AND created_text IS NOT NULL AND make IS NOT NULL
    AND miles IS NOT NULL AND model IS NOT NULL AND price IS NOT NULL AND year IS NOT NULL"""


CURRENT_LISTINGS_SQL = state_sql() + """
SELECT id, line_id, created_at, vin, make, model, year, price, miles, city,
  CAST(line_count AS BIGINT) AS line_count
FROM state
"""


def _hourly_sql() -> str:
    from dealerflow.sources.feed import _OBJECT_LINES, _record_sql
    return f"""
WITH offers AS (
  SELECT DISTINCT value,
{_record_sql(["created_at", "make", "price"])}
  FROM ({_OBJECT_LINES})
)
SELECT date_trunc('hour', created_at) AS hour_start, make, count(*) AS offer_count, avg(price) AS avg_price
FROM offers WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""


HOURLY_FEED_PRICES_SQL = _hourly_sql()


def _clean_sql() -> str:
    from dealerflow.sources.feed import _OBJECT_LINES, _record_sql
    return f"""
WITH parsed AS (
  SELECT line_id,
{_record_sql(SILVER_SOURCE_FIELDS)}
  FROM ({_OBJECT_LINES})
)
{_silver_sql("parsed")}
"""


CLEAN_STREAM_SQL = _clean_sql()

_FEED_SILVER = state_sql() + f", silver AS ({_silver_sql('state')})\n"


def _over_feed_state(silver_sql: str) -> str:
    from dealerflow.plans.analyses import _SILVER
    return _FEED_SILVER + silver_sql[len(_SILVER):]


def _feed_gold_sql():
    from dealerflow.plans import analyses
    return (_over_feed_state(analyses.PRICE_HISTOGRAM_SQL),
            _over_feed_state(analyses.MODEL_YEAR_PROFILE_SQL),
            _over_feed_state(analyses.POPULAR_MODELS_SQL))


FEED_PRICE_HISTOGRAM_SQL, FEED_MODEL_YEAR_PROFILE_SQL, FEED_POPULAR_MODELS_SQL = _feed_gold_sql()
