"""Schemas of the bronze, silver and feed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze columns in the order the landed CSV header gives them (after the
# description-free staging step adds nothing and removes nothing else).
BRONZE_COLUMNS = [
    "vin", "back_legroom", "body_type", "city", "city_fuel_economy",
    "combine_fuel_economy", "daysonmarket", "dealer_zip", "description",
    "engine_type", "exterior_color", "frame_damaged", "franchise_dealer",
    "fuel_tank_volume", "fuel_type", "has_accidents", "height",
    "highway_fuel_economy", "horsepower", "interior_color", "is_new",
    "latitude", "length", "listed_date", "listing_id", "longitude",
    "major_options", "make_name", "maximum_seating", "mileage", "model_name",
    "owner_count", "price", "seller_rating", "sp_name", "transmission",
    "trim_name", "wheel_system", "width", "year",
]

# Column holding the name of the landed file a bronze row came from.
SOURCE_FILE = "source_file"

BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in BRONZE_COLUMNS]
)

# Silver: the typed 25-column listing table, in output order.
SILVER_FIELDS = [
    ("vin", T.StringType()),
    ("body_type", T.StringType()),
    ("city", T.StringType()),
    ("city_fuel_economy", T.DoubleType()),
    ("combine_fuel_economy", T.DoubleType()),
    ("days_on_market", T.IntegerType()),
    ("exterior_color", T.StringType()),
    ("frame_damaged", T.BooleanType()),
    ("fuel_type", T.StringType()),
    ("has_accidents", T.BooleanType()),
    ("height", T.DoubleType()),
    ("highway_fuel_economy", T.DoubleType()),
    ("horsepower", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("length", T.DoubleType()),
    ("listed_date", T.StringType()),
    ("longitude", T.DoubleType()),
    ("make_name", T.StringType()),
    ("mileage", T.DoubleType()),
    ("model_name", T.StringType()),
    ("owner_count", T.DoubleType()),
    ("price", T.DoubleType()),
    ("transmission", T.StringType()),
    ("width", T.DoubleType()),
    ("year", T.IntegerType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SILVER_FIELDS])

# Columns a bronze row must carry (as raw text) to enter silver, in the order
# a reject report names the first missing one.
REQUIRED_COLUMNS = ["vin", "listed_date", "make_name", "mileage", "model_name", "price", "year"]

# One line of the listing feed as it lands: arrival id, feed file, arrival
# time and the raw JSON text.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# One stored API page fetch.
API_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
