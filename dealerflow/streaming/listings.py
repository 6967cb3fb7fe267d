"""Streams of landed listing CSV files: to bronze, to silver and to gold.

The file source records every file it has handed to a micro-batch in the
query's checkpoint, so a stopped and restarted query picks up exactly the
files it has not processed yet.  Files are cleaned once, into silver; any
number of gold tables then follow the silver table.  Gold tables are kept as
mergeable aggregates in the state store (checkpointed with the offsets) and
republished after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealerflow.plans.cleaning import clean_listings
from dealerflow.plans.incremental import GoldSpec
from dealerflow.schema import SILVER_SCHEMA
from dealerflow.sources.bronze import read_bronze
from dealerflow.sources.tables import make_folder, move_into_place, path_exists, write_version
from dealerflow.streaming.common import configure

# What Spark's source of whole files offers; only the path is read.
_FILES = "path string, modificationTime timestamp, length long, content binary"


def _land(spark: SparkSession, table: str, batch_id: int, rows: Callable[[], DataFrame]) -> str:
    """Give a micro-batch its place in ``table`` in one step, unless an earlier try has."""
    place = f"{table.rstrip('/')}/batch-{batch_id:020d}"
    if not path_exists(spark, place):
        written = f"{table.rstrip('/')}/.batch-{batch_id}-{uuid4().hex}"
        rows().write.parquet(written)
        move_into_place(spark, written, place)
    return place


def _file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int) -> DataFrame:
    """Paths of CSV files as they appear."""
    return (spark.readStream.format("binaryFile").schema(_FILES).option("pathGlobFilter", "*.csv")
            .option("maxFilesPerTrigger", max_files_per_trigger).load(folder).select("path"))


def land_files(spark: SparkSession, folder: str, target: str, checkpoint: str,
               change: Callable[[DataFrame], DataFrame] = lambda rows: rows,
               max_files_per_trigger: int = 1000, once: bool = True) -> StreamingQuery:
    """Land the rows of CSV files in a Parquet table as the files appear, each file exactly once.

    Columns bind by each file's own header.  ``change`` may turn the bronze rows
    into others, such as silver ones.  A micro-batch's rows get their place,
    ``<target>/batch-<id>``, in one step when they are complete, and a replayed
    micro-batch finds it taken.  ``read_landed`` reads the table.
    ``once`` processes what has arrived and stops.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        files = [row["path"] for row in batch.collect()]
        if files:
            _land(batch.sparkSession, target, batch_id, lambda: change(read_bronze(batch.sparkSession, files)))

    return configure(_file_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(land), checkpoint, once).start()


def land_and_clean_files(spark: SparkSession, folder: str, bronze: str, silver: str, checkpoint: str,
                         max_files_per_trigger: int = 1000, once: bool = True) -> StreamingQuery:
    """Land source files in a bronze table as they appear and clean them into a silver table.

    One stream feeds both tables.  A micro-batch reads its files once, into bronze; its
    silver rows come from what it landed there.  Each half gets its place in one step,
    and a micro-batch that stopped between the two goes on with the second, so both
    tables hold every file exactly once whenever the stream is restarted.  Files may have
    different headers, as for ``land_files``.  ``silver_stream`` feeds gold tables from
    silver, so that no analysis cleans again; ``read_landed`` reads either table.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files = [row["path"] for row in batch.collect()]
        if files:
            landed = _land(session, bronze, batch_id, lambda: read_bronze(session, files))
            _land(session, silver, batch_id, lambda: clean_listings(session.read.parquet(landed)))

    return configure(_file_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(land), checkpoint, once).start()


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """All rows that ``land_files`` has landed."""
    return spark.read.option("recursiveFileLookup", "true").parquet(target)


def silver_stream(spark: SparkSession, silver: str) -> DataFrame:
    """Silver rows as they land in a folder of Parquet files."""
    return spark.readStream.schema(SILVER_SCHEMA).option("recursiveFileLookup", "true").parquet(silver)


def ingest_stream(rows: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, each exactly once.

    The Parquet file sink commits each micro-batch in its own log, and reads
    of ``target`` only see committed batches, so a restart neither loses nor
    repeats rows.  ``once`` processes what has arrived and stops.
    """
    writer = rows.writeStream.format("parquet").outputMode("append")
    return configure(writer, checkpoint, once).start(target)


def maintain_gold(silver_stream: DataFrame, spec: GoldSpec, target: str, checkpoint: str,
                  fmt: str = "parquet", once: bool = True) -> StreamingQuery:
    """Keep one gold table current from a stream of silver rows.

    The mergeable aggregate lives in the state store (complete output mode);
    after each micro-batch the finishing step runs on it and the result is
    written as the newest version of ``target``.  A replayed batch writes the
    same rows again, so publication is idempotent across restarts.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(spec.finish(batch), target, fmt, batch_id=batch_id)

    writer = spec.partial(silver_stream).writeStream.outputMode("complete").foreachBatch(publish)
    return configure(writer, checkpoint, once).start()


def maintain_gold_from_files(spark: SparkSession, folder: str, gold: Mapping[str, GoldSpec],
                             work_folder: str, once: bool = True) -> list[StreamingQuery]:
    """Clean landed listing files as they arrive, once, and keep gold tables current.

    ``gold`` maps each gold table's folder to what it holds.  Silver is landed in
    ``<work_folder>/silver``.  With ``once`` everything that has arrived is
    processed before the function returns.
    """
    root = work_folder.rstrip("/")
    queries = [land_files(spark, folder, f"{root}/silver", f"{root}/checkpoint-silver", clean_listings, once=once)]
    if once:
        queries[0].awaitTermination()
    make_folder(spark, f"{root}/silver")
    for target, spec in gold.items():
        queries.append(maintain_gold(silver_stream(spark, f"{root}/silver"), spec, target,
                                     f"{root}/checkpoint-{target.rstrip('/').rpartition('/')[2]}", once=once))
    if once:
        for query in queries:
            query.awaitTermination()
    return queries
