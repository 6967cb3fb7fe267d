"""Cleaning rules on hand-built edge cases."""

from __future__ import annotations

import math

import pytest

from dealerflow.plans.cleaning import clean_listings, cleaning_report, listing_rejects
from dealerflow.schema import REQUIRED_COLUMNS, SILVER_COLUMNS
from tests.rows import bronze_rows


def clean_one(spark, **change):
    rows = clean_listings(bronze_rows(spark, [change])).collect()
    return rows[0] if rows else None


@pytest.mark.parametrize("column", REQUIRED_COLUMNS)
def test_missing_required_value_drops_row(spark, column):
    assert clean_one(spark, **{column: None}) is None


def test_required_values_are_tested_before_conversion(spark):
    row = clean_one(spark, price="call", listed_date="unknown", year="n/a")
    assert row is not None
    assert row.price is None and row.year is None and row.listed_date == "unknown"


@pytest.mark.parametrize("text, expected", [
    ("2018", 2018), ("2018.0", 2018), ("2018.9", 2018), (" 2018 ", 2018), ("-12.9", -12),
    (".5", 0), ("2e3", None), ("n/a", None), ("", None), ("99999999999", None)])
def test_integer_rule(spark, text, expected):
    assert clean_one(spark, year=text).year == expected


@pytest.mark.parametrize("text, expected", [
    ("200 in", 508.0), ("200", 508.0), ("200in", None), ("--", None), (" 1e2 in", 254.0),
    (None, None)])
def test_measure_rule(spark, text, expected):
    got = clean_one(spark, length=text).length
    assert (got is None and expected is None) or math.isclose(got, expected)


@pytest.mark.parametrize("text, expected", [
    ("32235.0", 32235.0), (" +1.5e3 ", 1500.0), ("NaN", None), ("Infinity", None),
    ("1,000", None), ("12.5d", None), ("0x10", None)])
def test_double_rule(spark, text, expected):
    assert clean_one(spark, price=text).price == expected


@pytest.mark.parametrize("text, expected", [
    ("True", True), ("true", True), ("TRUE", False), ("1", False), (None, False), ("False", False)])
def test_flag_rule(spark, text, expected):
    assert clean_one(spark, has_accidents=text).has_accidents is expected


@pytest.mark.parametrize("city, highway, combined, exp_city, exp_comb, exp_hwy", [
    ("20", "40", None, 5.0, 100 / 29, 2.5),
    ("20", "40", "25", 5.0, 4.0, 2.5),
    ("20", None, None, 5.0, None, None),
    ("0", "40", None, None, 100 / 18, 2.5),
    ("0", "0", "0", None, None, None),
])
def test_economy_imputation_and_inversion(spark, city, highway, combined, exp_city, exp_comb, exp_hwy):
    row = clean_one(spark, city_fuel_economy=city, highway_fuel_economy=highway,
                    combine_fuel_economy=combined)
    for got, exp in [(row.city_fuel_economy, exp_city), (row.combine_fuel_economy, exp_comb),
                     (row.highway_fuel_economy, exp_hwy)]:
        assert (got is None and exp is None) or math.isclose(got, exp)


def test_text_is_copied_unchanged(spark):
    row = clean_one(spark, city="São Paulo ", model_name="Civic ", exterior_color="BLACK")
    assert (row.city, row.model_name, row.exterior_color) == ("São Paulo ", "Civic ", "BLACK")


def test_silver_columns_and_types(spark):
    df = clean_listings(bronze_rows(spark, [{}]))
    assert df.columns == SILVER_COLUMNS
    types = dict(df.dtypes)
    assert types["year"] == "int" and types["days_on_market"] == "int"
    assert types["owner_count"] == "double" and types["listed_date"] == "string"
    assert types["frame_damaged"] == "boolean"


def test_repeated_rows_are_kept(spark):
    assert clean_listings(bronze_rows(spark, [{}, {}, {"listing_id": "0"}])).count() == 3


def test_rejects_name_first_missing_value(spark):
    bronze = bronze_rows(spark, [{}, {"price": None, "year": None}, {"vin": None, "mileage": None},
                                 {"year": None}])
    got = sorted((r.listing_id, r.missing) for r in listing_rejects(bronze).collect())
    assert got == [("1", "price"), ("2", "vin"), ("3", "year")]
    assert listing_rejects(bronze).count() + clean_listings(bronze).count() == 4


def test_cleaning_report_counts_unreadable_text(spark):
    bronze = bronze_rows(spark, [{"length": "200in", "has_accidents": "TRUE", "price": "call"},
                                 {"length": None, "city_fuel_economy": "0"},
                                 {"vin": None, "length": "--"}])
    report = {r.column_name: (r.raw_present, r.unreadable) for r in cleaning_report(bronze).collect()}
    assert len(report) == 16
    assert report["length"] == (1, 1)
    assert report["has_accidents"] == (2, 1)
    assert report["price"] == (2, 1)
    assert report["city_fuel_economy"] == (2, 0)
    assert report["combine_fuel_economy"] == (0, 0)
