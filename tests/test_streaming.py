"""Streams across stops and restarts equal the batch result."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from dealerflow.plans import analyses
from dealerflow.plans import feed as feed_plan
from dealerflow.plans.cleaning import clean_listings
from dealerflow.plans.incremental import PRICE_BANDS, SPECS
from dealerflow.schema import BRONZE_COLUMNS, FEED_LINE_SCHEMA, SILVER_SCHEMA
from dealerflow.sources import bronze, growing, tables
from dealerflow.streaming import feed as feed_stream
from dealerflow.streaming import listings
from tests.compare import assert_same_rows
from tests.rows import bronze_rows
from tests.test_feed import LINES


def land(spark, df, folder, name):
    """Write one headered CSV file, then make it appear in ``folder`` under
    ``name`` in one step, as a landing service would."""
    tmp = f"{os.path.dirname(folder)}/written_{name}"
    bronze.write_csv(df.select(*BRONZE_COLUMNS).coalesce(1), tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".csv")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(f"{tmp}/{part}", f"{folder}/{name}")


def batch_rows(spark, offset):
    return bronze_rows(spark, [{"listing_id": str(offset + i), "price": str(1000 * (i + offset)),
                                "length": f"{400 + 40 * i} in", "width": "200 in",
                                "has_accidents": "True" if i % 2 else "False",
                                "year": str(2010 + i)} for i in range(4)])


def test_ingest_and_gold_survive_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    all_rows = None
    for b in range(3):
        df = batch_rows(spark, 10 * b)
        land(spark, df, landing, f"listings_{b}.csv")
        all_rows = df if all_rows is None else all_rows.unionByName(df)
        listings.land_files(spark, landing, f"{scratch}/bronze", f"{scratch}/ck-ingest").awaitTermination()
        listings.maintain_gold_from_files(spark, landing, {f"{scratch}/gold": SPECS["damage_by_size"]}, scratch)
    landed = listings.read_landed(spark, f"{scratch}/bronze")
    assert landed.count() == 12
    assert sorted(r.source_file for r in landed.select("source_file").distinct().collect()) == [
        "listings_0.csv", "listings_1.csv", "listings_2.csv"]
    got = sorted(tuple(r) for r in tables.read_latest(spark, f"{scratch}/gold").collect())
    want = sorted(tuple(r) for r in analyses.damage_by_size(clean_listings(all_rows)).collect())
    assert got == want


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0, 1]])
def test_feed_state_is_the_same_in_any_order(spark, scratch, order):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(i, "feed", t0 + dt.timedelta(minutes=i), v) for i, v in LINES]
    parts = [rows[:1], rows[1:7], rows[7:]]
    for part in (parts[i] for i in order):
        spark.createDataFrame(part, FEED_LINE_SCHEMA).write.mode("append").parquet(f"{scratch}/feed")
        lines = feed_stream.feed_line_stream(spark, f"{scratch}/feed")
        gold = {f"{scratch}/hist": analyses.price_histogram}
        feed_stream.maintain_current(lines, f"{scratch}/work", gold, buckets=4).awaitTermination()
    got = feed_stream.read_current(spark, f"{scratch}/work")
    want = feed_plan.current_listings(feed_plan.dedupe_feed(
        spark.createDataFrame(rows, FEED_LINE_SCHEMA), [*feed_stream.STATE_FIELDS, "line_id", "arrived_at"]))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    # Only listing "a" has every required value in its latest state (line 12
    # lacks vin and price), so the histogram is empty.
    assert tables.read_latest(spark, f"{scratch}/hist").count() == 0


def test_only_touched_buckets_are_rewritten(spark, scratch):
    def merge(line_id, value):
        row = (line_id, "feed", dt.datetime(2024, 3, 1), value)
        feed_stream.upsert_lines(spark.createDataFrame([row], FEED_LINE_SCHEMA), scratch, buckets=16)

    merge(1, '{"id":"a"}')
    merge(2, '{"id":"b"}')
    before = tables.committed_versions(spark, f"{scratch}/state")
    merge(3, '{"id":"b","x":1}')
    after = tables.committed_versions(spark, f"{scratch}/state")
    assert before[0] in after and before[1] not in after and len(after) == 2
    assert {r.id: r.line_count for r in feed_stream.read_current(spark, scratch).collect()} == {"a": 1, "b": 2}


def colour_by_row(b):
    """Two colours per batch so colour comparisons have several segments."""
    return F.when(F.col("listing_id").cast("int") % 2 == 0, F.lit("Black")).otherwise(F.lit(f"Red{b}"))


def test_every_gold_table_can_be_kept_current(spark, scratch):
    landing = f"{scratch}/landing"
    rows = []
    for b in range(2):
        df = batch_rows(spark, 10 * b).withColumn("exterior_color", colour_by_row(b))
        land(spark, df, landing, f"listings_{b}.csv")
        rows.append(df)
        listings.maintain_gold_from_files(
            spark, landing, {f"{scratch}/gold/{name}": spec for name, spec in SPECS.items()}, scratch)
    silver = clean_listings(rows[0].unionByName(rows[1]))
    assert len(SPECS) == 10
    for name in SPECS:
        got = tables.read_latest(spark, f"{scratch}/gold/{name}")
        assert_same_rows(got, getattr(analyses, name)(silver).toPandas())


def test_growing_feed_files_land_line_by_line(spark, scratch):
    folder, seen = f"{scratch}/feed", {}
    os.makedirs(folder)
    # Feed files made up for the test; the last line of a file is complete only later.
    steps = [{"feed-000.jsonl": '\ufeff{"id":"a"}\n{"id":"b","note":"Zürich"}\n{"id":', "feed-001.jsonl": "\n"},
             {"feed-000.jsonl": '"c"}\r\n\n', "feed-002.jsonl": '{"id":"a"}\n'}, {}]
    for step in steps:
        for name, text in step.items():
            with open(f"{folder}/{name}", "a", encoding="utf-8", newline="") as fh:
                fh.write(text)
        feed_stream.land_feed_files(spark, folder, f"{scratch}/lines")
        rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/lines").collect()
        ids = {(r.file_name, r.line_no): r.line_id for r in rows}
        assert ids.items() >= seen.items() and len(set(ids.values())) == len(rows)
        seen = ids
    assert {(r.file_name, r.line_no): r.value for r in rows} == {
        ("feed-000.jsonl", 1): '{"id":"a"}', ("feed-000.jsonl", 2): '{"id":"b","note":"Zürich"}',
        ("feed-000.jsonl", 3): '{"id":"c"}\r', ("feed-000.jsonl", 4): "", ("feed-001.jsonl", 1): "", ("feed-002.jsonl", 1): '{"id":"a"}'}
    lines = feed_stream.feed_line_stream(spark, f"{scratch}/lines")
    feed_stream.maintain_current(lines, f"{scratch}/work", buckets=2).awaitTermination()
    assert {r.id for r in feed_stream.read_current(spark, f"{scratch}/work").collect()} == {"a", "b", "c"}


def test_a_stop_between_bronze_and_silver_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    args = (f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/checkpoint")
    rows = [batch_rows(spark, 0), batch_rows(spark, 10)]
    land(spark, rows[0], args[0], "a.csv")
    listings.land_and_clean_files(spark, *args).awaitTermination()
    land(spark, rows[1], args[0], "b.csv")

    def fail(_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(listings, "clean_listings", fail)
        with pytest.raises(Exception, match="stopped for the test"):
            listings.land_and_clean_files(spark, *args).awaitTermination()
    assert listings.read_landed(spark, args[1]).count() == 8 and listings.read_landed(spark, args[2]).count() == 4
    for _ in range(2):
        listings.land_and_clean_files(spark, *args).awaitTermination()
    assert listings.read_landed(spark, args[1]).count() == 8
    expected = clean_listings(rows[0].unionByName(rows[1]))
    assert_same_rows(listings.read_landed(spark, args[2]), expected.toPandas())


def test_hours_are_corrected_by_late_lines_and_replays_change_nothing(spark, scratch):
    def offer(minute: str, price: int | None, make: str | None = "Mini") -> str:
        return json.dumps({"id": "x", "createdAt": f"2024-03-01 {minute}:00", "vehicle": {"make": make}, "retailListing": {"price": price}})

    # Made-up lines: the second run brings a late one, a redelivered one and one without price.
    runs = [[offer("10:05", 100), offer("11:10", 50), offer("11:20", 10, None)],
            [offer("10:59", 300), offer("10:05", 100), offer("11:30", None), "no record"], []]
    number = 0
    for run in runs:
        rows = [(number + i, "f", dt.datetime(2024, 3, 9), value) for i, value in enumerate(run)]
        number += len(rows)
        spark.createDataFrame(rows, FEED_LINE_SCHEMA).write.mode("append").parquet(f"{scratch}/lines")
        feed_stream.maintain_hourly_prices(feed_stream.feed_line_stream(spark, f"{scratch}/lines"), scratch).awaitTermination()
    got = {(r["hour_start"].hour, r["make"]): (r["offer_count"], r["avg_price"]) for r in feed_stream.read_hourly_prices(spark, scratch).collect()}
    assert got == {(10, "Mini"): (2, 200.0), (11, "Mini"): (2, 50.0), (11, None): (1, 10.0)}


def test_lines_of_growing_files_are_read_once_in_stretches(tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "BLOCK", 7)
    monkeypatch.setattr(growing, "STRETCH", 10)
    rng, text = random.Random(6), b""
    reader, offset, found = growing.GrowingLinesReader(str(tmp_path), "*.jsonl"), {}, b""
    for _ in range(40):
        text += b"".join(rng.choices([b"\n", b"a", b"long" * 5, "ü".encode(), b"\r"], k=rng.randrange(12)))
        (tmp_path / "a.jsonl").write_bytes(text)
        (tmp_path / "_b.jsonl").write_bytes(text)
        end = reader.latestOffset()
        for part in reader.partitions(offset, end):
            rows = [value for batch in reader.read(part) for value in batch["value"].to_pylist()]
            found += b"".join(line + b"\n" for line in rows)
        offset = end
        assert found == text[:text.rfind(b"\n") + 1]


def test_a_repeated_try_numbers_lines_alike(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/feed")
    for first in (True, False):
        with open(f"{scratch}/feed/f.jsonl", "a", encoding="utf-8") as file:
            file.write("one\ntwo\n")
        if first:
            feed_stream.land_feed_files(spark, f"{scratch}/feed", f"{scratch}/lines")
    with monkeypatch.context() as broken:
        # The run stops after it has counted the lines and before they appear.
        broken.setattr(tables, "move_into_place", None)
        with pytest.raises(Exception):
            feed_stream.land_feed_files(spark, f"{scratch}/feed", f"{scratch}/lines")
    feed_stream.land_feed_files(spark, f"{scratch}/feed", f"{scratch}/lines")
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/lines").collect()
    assert sorted((r["line_no"], r["value"]) for r in rows) == [(1, "one"), (2, "two"), (3, "one"), (4, "two")]


def test_price_bands_stay_near_the_exact_ranks_after_every_batch(spark, scratch):
    rng, prices = random.Random(9), []
    for batch in range(8):
        # Made-up prices that rise from batch to batch, with many equal ones.
        new = [float(rng.choice((5000, round(rng.lognormvariate(9, 1)) + 1000 * batch))) for _ in range(3000)]
        prices += new
        rows = spark.createDataFrame([(p,) for p in new], "price double").coalesce(1)
        silver = rows.selectExpr(*[f"{'price' if f.name == 'price' else 'NULL'} :: {f.dataType.simpleString()} AS {f.name}" for f in SILVER_SCHEMA])
        silver.write.mode("append").parquet(f"{scratch}/silver")
        listings.maintain_gold(listings.silver_stream(spark, f"{scratch}/silver"), PRICE_BANDS, f"{scratch}/gold", f"{scratch}/c").awaitTermination()
        band, n = tables.read_latest(spark, f"{scratch}/gold").first(), len(prices)
        assert band["listing_count"] == n and band["p25"] <= band["median"] <= band["p75"]
        for q, value in ((0.25, band["p25"]), (0.5, band["median"]), (0.75, band["p75"])):
            below, upto = sum(p < value for p in prices), sum(p <= value for p in prices)
            assert upto > below and below + 1 - 0.01 * n <= math.ceil(q * n) <= upto + 0.01 * n
