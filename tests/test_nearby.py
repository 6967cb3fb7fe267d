"""The cheapest offer nearby against a comparison of all pairs."""

from __future__ import annotations

import math
import random

from dealerflow.plans.nearby import cheapest_nearby


def km_apart(a: tuple[float, float], b: tuple[float, float]) -> float:
    la, lb, turn = math.radians(a[0]), math.radians(b[0]), math.radians(a[1] - b[1])
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(turn / 2) ** 2)))


def test_offers_nearby_also_across_the_date_line_and_the_pole(spark):
    rng = random.Random(2)
    # Places made up for the test: around a city, both sides of the 180th meridian, and around a pole.
    around = [(52.5, 13.4, 0.6), (0.0, 180.0, 0.6), (89.8, 0.0, 180.0)]
    places = [(min(lat + rng.uniform(-0.5, 0.5), 90.0), (lon + rng.uniform(-spread, spread) + 180) % 360 - 180) for lat, lon, spread in around for _ in range(15)]
    rows = [(f"{i}", rng.choice("abcdefgh") * 17, float(rng.randrange(0, 12)), "Mini", rng.choice("XY"), 2018, *rng.choice(places)) for i in range(400)]
    odd = [("o1", "v", 5.0, "Mini", "X", None, 52.5, 13.4), ("o2", "v", 5.0, "Mini", "X", 2018, 91.0, 13.4), ("o3", "v", 5.0, "Mini", "X", 2018, None, None)]
    schema = "listing_id string, vin string, price double, make_name string, model_name string, year int, latitude double, longitude double"
    want = []
    for row in rows + rows[:1]:
        if row[2] > 0:
            rivals = [(r[2], r[0]) for r in rows if r[1] != row[1] and r[3:6] == row[3:6] and 0 < r[2] < row[2] and km_apart(r[6:], row[6:]) <= 50]
            price, listing = min(rivals, default=(None, None))
            want.append((row[0], row[2], listing, price))
    got = [tuple(r) for r in cheapest_nearby(spark.createDataFrame(rows + rows[:1] + odd, schema)).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert 50 < sum(row[2] is not None for row in want) < len(want)


def rows_moved(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return rows_moved(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return rows_moved(plan.plan())
    wrote = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (wrote.get().value() if wrote.isDefined() else 0) + sum(rows_moved(children.apply(i)) for i in range(children.size()))


def test_many_places_near_each_other_are_not_stored_in_pairs(spark):
    rng = random.Random(3)
    # 1200 places made up for the test, all within reach of each other; every vehicle is listed twice.
    rows = [(f"{i}", f"{i // 2}", float(rng.randrange(1, 500)), "Mini", "X", 2018, 52.5 + rng.uniform(-0.1, 0.1), 13.4 + rng.uniform(-0.1, 0.1)) for i in range(1200)]
    schema = "listing_id string, vin string, price double, make_name string, model_name string, year int, latitude double, longitude double"
    found = cheapest_nearby(spark.createDataFrame(rows, schema))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "100")
    try:
        got = {row["listing_id"]: tuple(row) for row in found.collect()}
    finally:
        spark.conf.set(batch, before)
    for listing, vin, price, *_ in rows:
        best, offer = min(((r[2], r[0]) for r in rows if r[1] != vin and r[2] < price), default=(None, None))
        assert got[listing] == (listing, price, offer, best)
    assert 0 < rows_moved(found._jdf.queryExecution().executedPlan()) < 20 * len(rows)
