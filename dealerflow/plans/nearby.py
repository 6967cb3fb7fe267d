"""The cheapest comparable offer within reach of each listing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.plans.cleaning import _sql_double, _sql_int
from dealerflow.schema import REQUIRED_COLUMNS

EARTH_KM = 6371.0
_KIND = ["make_name", "model_name", "year"]
_PLACE = [*_KIND, "latitude", "longitude"]
_AXES = ["x", "y", "z"]
_OFFER = ["price", "listing_id", "vin"]
#: Pairs of places compared at a time.
_PAIRS = 1 << 20


def _on_sphere() -> dict[str, Column]:
    """A place as a point in space, in km from the earth's centre: no seam at the 180th meridian or the poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}


def _two_cheapest(offers: DataFrame) -> DataFrame:
    """The two cheapest vehicles at each place; for any vehicle, one of them is the cheapest other one."""
    each = offers.groupBy(*_PLACE, "vin").agg(F.min(F.struct("price", "listing_id")).alias("offer"))
    rank = F.row_number().over(Window.partitionBy(*_PLACE).orderBy("offer", "vin"))
    return each.withColumn("rank", rank).where(F.col("rank") <= 2).select(*_PLACE, "vin", "rank", "offer.*")


def _first_near(points: np.ndarray, vins: np.ndarray, asked: np.ndarray, start: np.ndarray, stop: np.ndarray,
                but: np.ndarray, chord: float) -> np.ndarray:
    """For each row of ``asked``, the first row from ``start`` to before ``stop`` at most ``chord`` away and of another vehicle than ``but``; else -1."""
    found, at, left, width = np.full(len(asked), -1), start.copy(), np.flatnonzero(start < stop), 16
    while len(left):
        rows = at[left, None] + np.arange(width)
        within = rows < stop[left, None]
        rows = np.where(within, rows, 0)
        apart = sum((axis[rows] - axis[asked[left], None]) ** 2 for axis in points)
        near = within & (apart <= chord * chord) & (vins[rows] != but[left, None])
        hit = near.any(axis=1)
        found[left[hit]] = rows[hit, near[hit].argmax(axis=1)]
        at[left] += width
        left = left[~hit & (at[left] < stop[left])]
        width = max(16, min(2 * width, _PAIRS // max(len(left), 1)))
    return found


def _answers(offers: pa.Table, chord: float) -> Iterator[pa.RecordBatch]:
    """The two cheapest vehicles within ``chord`` of each place asked for; ``offers`` are whole cubes, cheapest first."""
    begins = offers["nth"].to_numpy() == 1
    stops = np.append(np.flatnonzero(begins)[1:], len(begins))[np.cumsum(begins) - 1]
    points = np.stack([offers[a].to_numpy() for a in _AXES])
    vins = offers["vin"].combine_chunks().dictionary_encode().indices.to_numpy()
    every = np.flatnonzero(offers["asked"].to_numpy())
    for i in range(0, len(every), _PAIRS // 16):
        asked = every[i:i + _PAIRS // 16]
        first = _first_near(points, vins, asked, asked - offers["nth"].to_numpy()[asked] + 1, stops[asked], np.full(len(asked), -1), chord)
        second = _first_near(points, vins, asked, first + 1, stops[asked], vins[first], chord)
        found = [offers.select(_OFFER).take(pa.array(rows, mask=rows < 0)).columns for rows in (first, second)]
        names = [*_PLACE, *[f"{c}_{n}" for n in (1, 2) for c in _OFFER]]
        yield from pa.table([*offers.select(_PLACE).take(pa.array(asked)).columns, *found[0], *found[1]], names=names).to_batches()


def _search(chord: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            begins = np.flatnonzero(batch["nth"].to_numpy() == 1)
            if held and len(begins):  # the last cube of a batch may go on in the next one
                yield from _answers(pa.Table.from_batches([*held, batch.slice(0, begins[-1])]), chord)
                held = []
                batch = batch.slice(begins[-1])
            held.append(batch)
        if held:
            yield from _answers(pa.Table.from_batches(held), chord)
    return search


def cheapest_nearby(listings: DataFrame, km: float = 50.0) -> DataFrame:
    """For each listing, the cheapest lower-priced offer of the same make, model and model year within ``km``.

    ``listings`` is silver with ``listing_id``.  Listings without a price above 0, a model year or
    valid coordinates are left out; repeated ones stay.  Other offers of the same vehicle don't
    count.  Of equal prices the smallest ``listing_id`` is named; without an offer both columns are null.

    Each place first keeps its two cheapest vehicles of a kind.  Then each place goes through the
    offers in its cube of space and close to it from the cheapest on, and stops at the second vehicle
    within reach, so no pairs of places are stored, however many lie near each other.
    """
    offers = listings.where((F.col("price") > 0) & F.col("year").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
                            ).select("listing_id", "vin", "price", *_PLACE)
    side = 8 * km
    chord = 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2)
    # An offer goes to every cube that it may reach into; its place asks in its own cube only.
    reach = _two_cheapest(offers.where(F.col("vin").isNotNull())).withColumns(_on_sphere())
    own = F.col("rank") == 1
    for a in _AXES:
        reach = reach.withColumn(f"in_{a}", F.explode(F.sequence(F.floor((F.col(a) - km) / side), F.floor((F.col(a) + km) / side))))
        own = own & (F.col(f"in_{a}") == F.floor(F.col(a) / side))
    cube = [*_KIND, *[f"in_{a}" for a in _AXES]]
    nth = F.row_number().over(Window.partitionBy(*cube).orderBy(*_OFFER))
    in_order = reach.withColumns({"asked": own, "nth": nth}).sortWithinPartitions(*cube, *_OFFER).select(*_PLACE, *_OFFER, *_AXES, "asked", "nth")
    kinds = {field.name: field.dataType.simpleString() for field in in_order.schema}
    found = ", ".join([*[f"{c} {kinds[c]}" for c in _PLACE], *[f"{c}_{n} {kinds[c]}" for n in (1, 2) for c in _OFFER]])
    two = F.array(*[F.struct(*[F.col(f"{c}_{n}").alias(c) for c in _OFFER]) for n in (1, 2)])
    cheapest = in_order.mapInArrow(_search(chord), found).select(*_PLACE, two.alias("cheapest"))
    other = F.get(F.filter("cheapest", lambda offer: offer["vin"] != F.col("vin")), F.lit(0))
    best = offers.join(cheapest, _PLACE, "left").withColumn("other", other)
    lower = F.when(F.col("other.price") < F.col("price"), F.col("other"))
    return best.select("listing_id", "price", lower["listing_id"].alias("offer_listing_id"), lower["price"].alias("offer_price"))


# Reference SQL (DuckDB): every pair of comparable listings by the haversine formula.
CHEAPEST_NEARBY_SQL = f"""
WITH listings AS (
  SELECT listing_id, vin, make_name, model_name, {_sql_int("year")} AS year, {_sql_double("price")} AS price,
    {_sql_double("latitude")} AS latitude, {_sql_double("longitude")} AS longitude
  FROM listings_raw WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)}
), offers AS (
  SELECT *, row_number() OVER () AS nth FROM listings
  WHERE price > 0 AND year IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), rivals AS (
  SELECT a.nth, min(row(b.price, b.listing_id)) AS best
  FROM offers a JOIN offers b ON a.make_name = b.make_name AND a.model_name = b.model_name AND a.year = b.year
    AND a.vin <> b.vin AND b.price < a.price
  WHERE 2 * {EARTH_KM} * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 50
  GROUP BY a.nth
)
SELECT listing_id, price, best[2] AS offer_listing_id, best[1] AS offer_price FROM offers LEFT JOIN rivals USING (nth)
"""
