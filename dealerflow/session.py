"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for timestamps and adaptive
# query execution so shuffle partition counts and join strategies follow the
# real data size at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (line digests, per-listing state) can outgrow memory;
    # RocksDB keeps it on local disk and checkpoints only the changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Remove materialized (checkpointed) data once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "dealerflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and intermediate tables go below it,
    because it is the one location every executor and a restarted driver can
    reach.  The caller must configure it; nothing here picks a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    return f"{shared_dir(spark)}/dealerflow/{purpose}-{uuid.uuid4().hex}"


def result_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder below the shared folder where ``job`` keeps its result for one set of tables."""
    return f"{shared_dir(spark)}/dealerflow/results/{job}-{sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return a
    DataFrame reading it back, so later actions reuse it instead of
    recomputing its lineage.  Survives the loss of executors (unlike a local
    checkpoint).  Without a configured folder this is an error, because callers
    rely on rows that stay as they are.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
