"""Feed lines and stored responses: parsing, rejects, dedupe, state, sampling."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from dealerflow import jobs
from dealerflow.functions.json import utc_timestamp
from dealerflow.plans import feed as feed_plan
from dealerflow.schema import API_PAGE_SCHEMA, FEED_LINE_SCHEMA
from dealerflow.sources import feed, pages
from dealerflow.streaming import feed as feed_stream
from dealerflow.streaming.feed import STATE_FIELDS


def record(id_, created, price, **extra):
    rec = {"id": id_, "vin": f"VIN{id_}", "createdAt": created,
           "vehicle": {"make": "Åkra", "model": "M1", "year": 2020, "bodyStyle": "Sedan",
                       "fuel": "Gasoline", "exteriorColor": "Black"},
           "history": {"accidents": False, "frameDamage": None, "owners": 2},
           "retailListing": {"price": price, "miles": 5000, "city": "Zürich"}}
    rec.update(extra)
    return json.dumps(rec, ensure_ascii=False)


T0 = dt.datetime(2024, 3, 1, 0, 0, 0)

# Feed lines made up for the tests: a redelivered copy, a newer and a late
# older state, broken and empty lines, wrong JSON types and an odd date.
LINES = [
    (1, record("a", "2024-03-01 10:00:00", 10000)),
    (2, record("a", "2024-03-01 10:00:00", 10000)),
    (3, record("a", "2024-03-02 10:00:00", 9000)),
    (4, record("a", "2024-02-28 10:00:00", 11000)),
    (5, ""),
    (6, "null"),
    (7, "[1, 2]"),
    (8, '{"id":"b","vin":'),
    (9, '{"id":"c","vehicle":{"make":123,"year":"2020"},"retailListing":{"price":"9"}}'),
    (10, '{"id":"d","createdAt":"03/01/2024 10:00","extras":{"x":1},"retailListing":null}'),
    (11, "   "),
    (12, '{"id":"a","createdAt":"2024-03-02 10:00:00","note":"same time, arrives later"}'),
]


def lines_df(spark):
    rows = [(i, "feed-000.jsonl", T0 + dt.timedelta(minutes=i), v) for i, v in LINES]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_parse_keeps_objects_with_typed_fields(spark):
    got = {r.line_id: r for r in feed.parse_feed(lines_df(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 9, 10, 12]
    a = got[1]
    assert (a.make, a.city, a.year, a.price, a.miles, a.owners) == ("Åkra", "Zürich", 2020, 10000.0, 5000, 2)
    assert a.created_at == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert a.accidents is False and a.frame_damage is None
    c = got[9]
    assert (c.make, c.year, c.price) == (None, None, None)
    assert got[10].created_at is None and got[10].price is None


def test_rejects_cover_the_rest(spark):
    got = {r.line_id: r.reason for r in feed.feed_rejects(lines_df(spark)).collect()}
    assert got == {5: "empty", 6: "not_object", 7: "not_object", 8: "malformed", 11: "empty"}


def test_every_line_is_one_record_or_one_reject(spark):
    # Lines made up for the test: joined, trailing and repeated parts, and white space.
    lines = {'{"id":"a"}{"id":"b"}': "malformed", '{"id":"a"} junk}': "malformed", '{"id":"a"},"y":1': "malformed",
             '{"id":"a","id":"b"}': None, "[1] x]": "malformed", '{"id":"a"}}': "malformed", '"x"': "not_object",
             " [1]\t": "not_object", "\r": "empty", '{"id":"a"}\r': None, '\t{"id":"a"}\t ': None, "{}": None}
    rows = [(i, "f", T0, value) for i, value in enumerate(lines)]
    df = spark.createDataFrame(rows, FEED_LINE_SCHEMA)
    rejects = {r.value: r.reason for r in feed.feed_rejects(df).collect()}
    assert rejects == {value: reason for value, reason in lines.items() if reason}
    assert {r.line_id for r in feed.parse_feed(df).collect()} == {i for i, v in enumerate(lines) if lines[v] is None}


def test_dedupe_keeps_first_arrival(spark):
    got = sorted(r.line_id for r in feed_plan.dedupe_feed(lines_df(spark)).collect())
    assert got == [1, 3, 4, 9, 10, 12]


def _state(spark):
    lines = lines_df(spark)
    parsed = feed.parse_records(lines.withColumn("digest", feed_plan.line_digest(F.col("value"))),
                                STATE_FIELDS, keep=["line_id", "arrived_at", "digest"])
    deduped = feed_plan.dedupe_lines(parsed, ["line_id", "arrived_at"] + STATE_FIELDS)
    return feed_plan.current_listings(deduped)


def test_latest_state_per_listing(spark):
    got = {r.id: (r.line_id, r.line_count) for r in _state(spark).collect()}
    # Line 12 ties line 3 on creation time and arrives later, so it wins;
    # the older line 4 arrived late and never replaces a newer state.
    assert got == {"a": (12, 4), "c": (9, 1), "d": (10, 1)}


# Stored responses made up for the tests.
def pages_df(spark):
    good = json.dumps({"data": [json.loads(record("p", "2024-02-01 00:00:00", 5)),
                                json.loads(record("q", "2024-02-02 00:00:00", None)), 5],
                       "page": 1, "limit": 40})
    rows = [(1, 1, T0, 200, good), (2, 2, T0, 429, '{"error":"Too Many Requests"}'),
            (3, 3, T0, 500, None), (4, 4, T0, 200, '{"data":[]}'), (5, 5, T0, 200, good[:50])]
    return spark.createDataFrame(rows, API_PAGE_SCHEMA)


def test_unnest_responses(spark):
    got = sorted(((r.page_id, r.id, r.price) for r in pages.unnest_responses(pages_df(spark)).collect()),
                 key=str)
    assert got == sorted([(1, "p", 5.0), (1, "q", None), (1, None, None)], key=str)


def test_stamp_replaces_creation_time_only(spark):
    recs = pages.unnest_responses(pages_df(spark))
    out = feed_plan.stamp_records(recs, utc_timestamp(F.lit("2024-03-15 12:00:00")))
    assert out.columns == recs.columns
    assert {r.created_at for r in out.collect()} == {"2024-03-15 12:00:00"}


def test_perturbed_prices_follow_the_law(spark, sf0001):
    recs = jobs.unnest_responses(spark, sf0001)
    first = feed_plan.perturb_prices(recs, seed=7).collect()
    again = feed_plan.perturb_prices(recs, seed=7).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    for r in first:
        if r.price is None:
            assert r.new_price is None
            continue
        assert r.new_price == int(r.new_price)
        assert 0.95 * r.price - 0.5 <= r.new_price <= 1.05 * r.price + 0.5


def test_sample_is_reproducible_and_real(spark, sf001):
    recs = jobs.unnest_responses(spark, sf001)
    first = sorted(map(tuple, feed_plan.sample_records(recs, seed=7).collect()))
    assert first == sorted(map(tuple, feed_plan.sample_records(recs, seed=7).collect()))
    assert 1 <= len(first) <= 5 and len({p for p, _, _ in first}) == len(first)
    existing = {tuple(r) for r in recs.select("page_id", "id", "vin").collect()}
    assert set(first) <= existing


def test_perturb_struct_field_in_place(spark):
    # Records made up for the test: one with a nested price, one without.
    df = spark.createDataFrame(
        [("a", {"price": 1000.0, "city": "Reno"}), ("b", None)],
        "id string, retailListing struct<price: double, city: string>")
    out = feed_plan.perturb_field(df, "retailListing", ["id"], seed=7, field="price").collect()
    got = {r.id: r.retailListing for r in out}
    assert got["b"] is None and got["a"].city == "Reno"
    assert 950 <= got["a"].price <= 1050 and got["a"].price == int(got["a"].price)


def test_sample_any_group(spark, sf001):
    recs = jobs.unnest_responses(spark, sf001)
    out = feed_plan.sample_records(recs, seed=3, group="make", fields=("id",)).collect()
    assert 1 <= len(out) <= 5 and out[0].__fields__ == ["make", "id"]


def test_times_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = feed.parse_feed(lines_df(spark)).where("line_id = 1").select(
            F.date_format(F.to_utc_timestamp("created_at", F.current_timezone()),
                          "yyyy-MM-dd HH:mm:ss").alias("t")).first()
        assert row.t == "2024-03-01 10:00:00"
        stamped = feed_plan.stamp_records(spark.range(1), utc_timestamp(F.lit("2024-03-15 12:00:00")))
        assert stamped.first().created_at == "2024-03-15 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_objects_with_a_repeated_key_are_records(spark, scratch):
    lines = [(1, '{"id":"1","note":{"a":1,"a":2}}'), (2, '{"id":"1","id":"2"}'), (3, '{"id":"3"} {"id":"4"}'),
             (4, '{"id":"5"},"end":1'), (5, '{"id":"6"}],[1'), (6, '[{"id":"7"}]')]
    frame = spark.createDataFrame(lines, "line_id long, value string").selectExpr(
        "line_id", "'f' AS file_name", "timestamp'2024-03-01 00:00:00' AS arrived_at", "value")
    setting = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    assert {r["line_id"]: r["id"] for r in feed.parse_feed(frame).collect()} == {1: "1", 2: "2"}
    assert {r["line_id"]: r["reason"] for r in feed.feed_rejects(frame).collect()} == {
        3: "malformed", 4: "malformed", 5: "malformed", 6: "not_object"}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == setting
    frame.write.parquet(f"{scratch}/lines")
    seen = feed.parse_records(feed_stream.feed_line_stream(spark, f"{scratch}/lines"), ["id"], ["line_id"])
    seen.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    assert {r["line_id"]: r["id"] for r in spark.read.parquet(f"{scratch}/out").collect()} == {1: "1", 2: "2"}
