"""Sources and sinks: round trips with awkward text, replacement, appends."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dealerflow.schema import BRONZE_COLUMNS, FEED_LINE_SCHEMA, SOURCE_FILE
from dealerflow.sources import bronze, feed, pages, tables
from tests.rows import bronze_rows

# Text made up to stress CSV quoting: commas, straight and curly quotes,
# non-ASCII letters, symbols and white space at the ends.
AWKWARD = ['He said "mint", really', "“curly” ‘quotes’, €, ✓", "São Paulo ", "  lead", ""]


def awkward_bronze(spark):
    return bronze_rows(spark, [{"description": t, "city": t, "sp_name": t} for t in AWKWARD]
                       + [{"description": None, "city": None}])


def as_set(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = awkward_bronze(spark)
    bronze.write_csv(df, f"{scratch}/b")
    back = bronze.read_bronze(spark, f"{scratch}/b")
    cols = BRONZE_COLUMNS + [SOURCE_FILE]
    assert as_set(back, cols) == as_set(df, cols)


def test_line_breaks_inside_values_survive(spark, scratch):
    df = bronze_rows(spark, [{"description": "first line\nsecond, line\r\n\nthird"}, {}])
    bronze.write_csv(df, f"{scratch}/b")
    assert as_set(bronze.read_bronze(spark, f"{scratch}/b"), ["description"]) == as_set(df, ["description"])
    assert sum(r.row_count for r in bronze.land_bronze(spark, df, f"{scratch}/landed").collect()) == 2


def test_source_file_comes_from_the_file_name(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/listings_x.csv", "w", encoding="utf-8") as fh:
        fh.write("vin,city,price\nV1,Reno,100.0\n")
    row = bronze.read_bronze(spark, f"{scratch}/in").collect()[0]
    assert (row.vin, row.city, row.price, row.source_file, row.year) == (
        "V1", "Reno", "100.0", "listings_x.csv", None)


def test_each_file_binds_by_its_own_header(spark, scratch):
    os.makedirs(f"{scratch}/in")
    wide = [f"extra_{i}" for i in range(64)]
    files = {"a.csv": "vin,city\nV1,Reno\n", "b.csv": 'city,"vin"\nBoise,V2\n', "c.csv": "vin\nV3\n",
             "d.csv": ",".join(["city", *wide, "vin"]) + "\n" + ",".join(["Ogden", *wide, "V4"]) + "\n", "e.csv": ""}
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write(text)
    back = bronze.read_bronze(spark, f"{scratch}/in")
    assert back.columns == BRONZE_COLUMNS + [SOURCE_FILE]
    assert sorted(map(tuple, back.select("vin", "city", SOURCE_FILE).collect())) == [
        ("V1", "Reno", "a.csv"), ("V2", "Boise", "b.csv"), ("V3", None, "c.csv"), ("V4", "Ogden", "d.csv")]


def test_stage_dataset_drops_description(spark, scratch):
    df = awkward_bronze(spark)
    bronze.stage_dataset(df, f"{scratch}/staged")
    assert os.path.exists(f"{scratch}/staged/_SUCCESS")
    back = bronze.read_bronze(spark, f"{scratch}/staged")
    assert back.where("description IS NOT NULL").count() == 0
    assert as_set(back, ["city", "listing_id"]) == as_set(df, ["city", "listing_id"])


def test_land_bronze_limits_file_size(spark, scratch):
    df = bronze_rows(spark, [{} for _ in range(25)]).repartition(2)
    first = bronze.land_bronze(spark, df, f"{scratch}/bronze", max_rows=10).collect()
    second = bronze.land_bronze(spark, df, f"{scratch}/bronze", max_rows=10).collect()
    assert all(1 <= r.row_count <= 10 for r in first + second)
    assert sum(r.row_count for r in first) == 25
    assert not {r.file_name for r in first} & {r.file_name for r in second}


def test_convert_format_keeps_text_columns(spark, scratch):
    df = awkward_bronze(spark)
    bronze.write_csv(df, f"{scratch}/b")
    back = bronze.convert_format(spark, f"{scratch}/b", f"{scratch}/p")
    assert back.columns == BRONZE_COLUMNS + [SOURCE_FILE]
    assert as_set(back, ["city", "description"]) == as_set(df, ["city", "description"])


def test_silver_replacement_leaves_only_the_last_table(spark, scratch):
    first = bronze_rows(spark, [{}, {}])
    second = bronze_rows(spark, [{"city": "Boise"}])
    tables.write_silver(first, f"{scratch}/silver")
    tables.write_silver(second, f"{scratch}/silver")
    tables.write_silver(second, f"{scratch}/silver")
    back = tables.read_silver(spark, f"{scratch}/silver")
    assert [r.city for r in back.collect()] == ["Boise"]


def test_unfinished_version_is_never_read(spark, scratch):
    tables.write_silver(bronze_rows(spark, [{}]), f"{scratch}/silver")
    os.makedirs(f"{scratch}/silver/version=99999999999999999999-broken")
    assert tables.read_silver(spark, f"{scratch}/silver").count() == 1


def test_publish_json_records(spark, scratch):
    df = bronze_rows(spark, [{}]).selectExpr("city", "CAST(1 AS BIGINT) AS n", "CAST(0.5 AS DOUBLE) AS share")
    tables.publish(df, f"{scratch}/gold")
    tables.publish(df, f"{scratch}/gold")
    back = tables.read_published(spark, f"{scratch}/gold", df.schema)
    assert back.collect() == df.collect() and back.dtypes == df.dtypes


def test_append_feed_keeps_nulls_and_text(spark, scratch):
    t = dt.datetime(2024, 3, 1)
    # Feed lines made up for the test.
    lines = spark.createDataFrame([
        (1, "f", t, '{"id":"a","createdAt":"2024-03-01 10:00:00","retailListing":{"price":null},"city":"Zürich"}'),
        (2, "f", t, '{"id":"b","createdAt":"2024-03-01 11:00:00","retailListing":{"price":12.5}}'),
        (3, "f", t, "broken {"), (4, "f", t, "{}")], FEED_LINE_SCHEMA)
    feed.append_feed(lines.where("line_id < 3"), f"{scratch}/feed")
    feed.append_feed(lines.where("line_id >= 3"), f"{scratch}/feed")
    back = sorted(tuple(r) for r in feed.read_appended_feed(spark, f"{scratch}/feed").collect())
    assert back == [(1, "a", "2024-03-01 10:00:00", None), (2, "b", "2024-03-01 11:00:00", 12.5),
                    (4, None, None, None)]
    text = "".join(r.value for r in spark.read.text(f"{scratch}/feed").collect())
    assert '"price":null' in text and "Zürich" in text


def test_read_pages_skips_bad_files(spark, scratch):
    os.makedirs(f"{scratch}/pages")
    # Page files made up for the test.
    files = {
        "11.json.staging": '[\n  {"id": "a", "vin": "V1", "retailListing": {"price": 5}},\n  {"id": "b"}\n]',
        "12.json.staging": "",
        "13.json.staging": '[{"id": "c"',
        "14.json.staging": '{"error": "Too Many Requests"}',
        "16.json.staging": '[{"id":"d"}] trailing',
        "15.txt": '[{"id": "ignored"}]',
    }
    for name, text in files.items():
        with open(f"{scratch}/pages/{name}", "w") as fh:
            fh.write(text)
    got = sorted((r.page_id, r.id, r.price) for r in pages.read_pages(spark, f"{scratch}/pages").collect())
    assert got == [(11, "a", 5.0), (11, "b", None)]


def test_staging_is_all_or_nothing(spark, scratch):
    df = awkward_bronze(spark)
    bronze.stage_dataset(df, f"{scratch}/staged")
    with pytest.raises(FileExistsError):
        bronze.stage_dataset(df, f"{scratch}/staged")
    with pytest.raises(Exception):
        bronze.stage_dataset(df.selectExpr("*", "raise_error('made to fail') AS broken"), f"{scratch}/other")
    assert not os.path.exists(f"{scratch}/other")


def test_plain_read_finds_only_the_last_table_whoever_wrote_it(spark, scratch):
    tables.write_version(spark.range(5), f"{scratch}/gold")
    tables.write_version(spark.range(9), f"{scratch}/gold", batch_id=0)
    assert tables.read_latest(spark, f"{scratch}/gold").count() == 9
    tables.write_version(spark.range(2), f"{scratch}/gold")
    assert spark.read.parquet(f"{scratch}/gold").count() == 2
