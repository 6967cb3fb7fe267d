"""Listing states over time equal a plain replay of all lines."""

from __future__ import annotations

import datetime as dt
import json
import random

from dealerflow.schema import FEED_LINE_SCHEMA
from dealerflow.streaming import feed as feed_stream
from dealerflow.streaming import history

START = dt.datetime(2024, 3, 1, 22, 0)


def made_up_lines(rng: random.Random) -> list[tuple]:
    """Lines of three listings made up for the test: ties, copies, repeated states and lines of no use."""
    lines = []
    for number in range(150):
        created = START + dt.timedelta(minutes=10 * rng.randrange(40))
        record = {"id": rng.choice("aab") if number % 10 else None, "createdAt": created.strftime("%Y-%m-%d %H:%M:%S"), "note": rng.randrange(3),
                  "vehicle": {"make": rng.choice(["Mini", None])}, "retailListing": {"price": rng.choice([100, 200])}}
        value = json.dumps(record) if number % 17 else "no record"
        lines.append((number, "f", START + dt.timedelta(days=9, seconds=rng.randrange(50)), value))
        if number % 7 == 0:
            lines.append((1000 + number, "f", START + dt.timedelta(days=9, seconds=rng.randrange(50)), value))
    return lines


def replay(lines: list[tuple]) -> list[tuple]:
    first, moments, periods = {}, {}, []
    for number, _, arrived, value in lines:
        if value.startswith("{"):
            first[value] = min(first.get(value, (arrived, number)), (arrived, number))
    for value, rank in first.items():
        record = json.loads(value)
        if record["id"]:
            key = record["id"], dt.datetime.fromisoformat(record["createdAt"])
            state = record["vehicle"]["make"], float(record["retailListing"]["price"])
            moments[key] = max(moments.get(key, (rank, state)), (rank, state), key=lambda m: m[0])
    for (listing, created), (_, state) in sorted(moments.items()):
        if periods and periods[-1][0] == listing:
            if periods[-1][3] == state:
                continue
            periods[-1] = (*periods[-1][:2], created, periods[-1][3])
        periods.append((listing, created, None, state))
    return periods


def test_history_is_the_same_in_any_order_and_over_restarts(spark, scratch):
    rng = random.Random(4)
    lines = made_up_lines(rng)
    rng.shuffle(lines)
    for part in (lines[:60], lines[60:130], lines[130:] + lines[:5], []):
        spark.createDataFrame(part, FEED_LINE_SCHEMA).write.mode("append").parquet(f"{scratch}/lines")
        history.maintain_history(feed_stream.feed_line_stream(spark, f"{scratch}/lines"), scratch).awaitTermination()
    want = replay(lines)
    got = sorted((r["id"], r["valid_from"], r["valid_to"], (r["make"], r["price"])) for r in history.read_history(spark, scratch).collect())
    assert got == want and len(want) > 20
    for moment in (START - dt.timedelta(1), START + dt.timedelta(minutes=95), START + dt.timedelta(9)):
        found = {r["id"]: (r["make"], r["price"]) for r in history.states_at(spark, scratch, moment).collect()}
        assert found == {p[0]: p[3] for p in want if p[1] <= moment and (p[2] is None or moment < p[2])}
