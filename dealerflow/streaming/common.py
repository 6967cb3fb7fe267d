"""Trigger and checkpoint settings shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

# How often a continuously running job starts a micro-batch.
DEFAULT_INTERVAL = "1 minute"


def configure(writer: DataStreamWriter, checkpoint: str, once: bool,
              interval: str = DEFAULT_INTERVAL) -> DataStreamWriter:
    """Set the checkpoint and the trigger: with ``once`` the query processes
    everything that has arrived (in as many micro-batches as its limits
    allow) and stops; otherwise it runs a micro-batch every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
