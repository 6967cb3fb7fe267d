"""Expiry of stored feed lines: what stays, what is freed, and what a failure leaves behind."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from dealerflow.plans import feed as feed_plan
from dealerflow.schema import FEED_LINE_SCHEMA
from dealerflow.sources import line_store, tables
from dealerflow.sources.feed import parse_records
from pyspark.sql import functions as F


def states(lines):
    parsed = parse_records(lines.withColumn("digest", feed_plan.line_digest(F.col("value"))), feed_plan.CURRENT_COLUMNS[:1] + feed_plan.CURRENT_COLUMNS[2:],
                           ["line_id", "arrived_at", "digest"])
    deduped = feed_plan.dedupe_lines(parsed, ["line_id", "arrived_at", *feed_plan.CURRENT_COLUMNS[:1], *feed_plan.CURRENT_COLUMNS[2:]])
    return sorted(map(str, feed_plan.current_listings(deduped).drop("line_count").collect()))


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet") and "/_list" not in at)


@pytest.fixture()
def store(spark, scratch):
    """Made-up lines of four listings over 20 days, with copies and lines that are no records, landed in three parts."""
    for part in range(3):
        rows = []
        for n in range(400):
            at = dt.datetime(2024, 3, 1) + dt.timedelta(hours=part * 160 + n * 0.4)
            record = {"id": f"car-{n % 4}" if part < 2 else "car-0", "createdAt": str(at)[:19], "note": "x" * 50}
            value = {7: "null", 8: rows[-1][3] if rows else ""}.get(n % 10, json.dumps(record))
            rows.append((part * 1000 + n, f"f{part}", at, value))
        line_store.append_lines(spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(2), f"{scratch}/store")
    return f"{scratch}/store"


def test_old_superseded_lines_go_and_states_stay(spark, store):
    before, size = line_store.read_lines(spark, store), stored_bytes(store)
    everything, current = before.collect(), states(before)
    removed = line_store.expire_lines(spark, store)
    after = line_store.read_lines(spark, store)
    kept = after.collect()
    assert removed == len(everything) - len(kept) > 700 and set(kept) < set(everything)
    assert states(after) == current
    assert stored_bytes(store) < size / 2 and line_store.replaced_files(spark, store) == []
    assert line_store.expire_lines(spark, store) == 0
    # New lines join those that stayed, and only files that lose lines are written again.
    late = spark.createDataFrame([(9000, "g", dt.datetime(2024, 4, 20), '{"id":"car-9","createdAt":"2024-04-20 00:00:00"}')], FEED_LINE_SCHEMA)
    line_store.append_lines(late, store)
    line_store.expire_lines(spark, store)
    assert {json.loads(r["value"])["id"] for r in line_store.read_lines(spark, store).collect()} == {"car-0", "car-1", "car-2", "car-3", "car-9"}
    assert line_store.read_lines(spark, store).count() == 5


def test_a_failed_run_changes_nothing_and_files_of_others_stay(spark, store, monkeypatch):
    before = sorted(map(str, line_store.read_lines(spark, store).collect()))
    with monkeypatch.context() as broken:
        broken.setattr(tables, "write_version", None)
        with pytest.raises(TypeError):
            line_store.expire_lines(spark, store)
    assert sorted(map(str, line_store.read_lines(spark, store).collect())) == before
    tables._own_folders.clear()  # as in a new process
    files = set(line_store.current_files(spark, store))
    line_store.expire_lines(spark, store)
    left = line_store.replaced_files(spark, store)
    assert left and set(left) <= files and all(os.path.exists(file.removeprefix("file:")) for file in left)


def test_empty_store(spark, scratch):
    line_store.append_lines(spark.createDataFrame([], FEED_LINE_SCHEMA), f"{scratch}/store")
    assert line_store.expire_lines(spark, f"{scratch}/store") == 0
    assert line_store.read_lines(spark, f"{scratch}/store").count() == 0
