"""Small hand-built inputs for unit tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dealerflow.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_SCHEMA, SOURCE_FILE
from pyspark.sql import types as T

# A complete, valid bronze row; tests override single fields.  Values are
# made up for the tests.
VALID_BRONZE = {
    "vin": "1HGCM82633A004352", "back_legroom": "35.1 in", "body_type": "Sedan",
    "city": "Reno", "city_fuel_economy": "20.0", "combine_fuel_economy": None,
    "daysonmarket": "12", "dealer_zip": "89501", "description": 'clean, "one owner"',
    "engine_type": "I4", "exterior_color": "Black", "frame_damaged": "False",
    "franchise_dealer": "True", "fuel_tank_volume": "14.0 gal", "fuel_type": "Gasoline",
    "has_accidents": "False", "height": "57.0 in", "highway_fuel_economy": "40.0",
    "horsepower": "158.0", "interior_color": "Gray", "is_new": "False",
    "latitude": "39.5", "length": "200 in", "listed_date": "2020-01-10",
    "listing_id": "1", "longitude": "-119.8", "major_options": "['Bluetooth']",
    "make_name": "Honda", "maximum_seating": "5 seats", "mileage": "42000",
    "model_name": "Civic", "owner_count": "2.0", "price": "999.5", "seller_rating": "4.5",
    "sp_name": "Reno Motors", "transmission": "A", "trim_name": "EX",
    "wheel_system": "FWD", "width": "75 in", "year": "2018",
}

BRONZE_WITH_SOURCE = T.StructType(BRONZE_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType())])


def bronze_rows(spark: SparkSession, changes: list[dict]):
    """One bronze row per dict of changed fields; listing_id numbers them."""
    rows = []
    for i, change in enumerate(changes):
        row = {**VALID_BRONZE, "listing_id": str(i), SOURCE_FILE: "listings_test.csv", **change}
        rows.append(tuple(row[c] for c in BRONZE_COLUMNS + [SOURCE_FILE]))
    return spark.createDataFrame(rows, BRONZE_WITH_SOURCE)


def silver_rows(spark: SparkSession, rows: list[dict]):
    """Silver rows from dicts; absent columns are NULL, flags default false."""
    out = []
    for r in rows:
        full = {"frame_damaged": False, "has_accidents": False, **r}
        out.append(tuple(full.get(f.name) for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(out, SILVER_SCHEMA)
