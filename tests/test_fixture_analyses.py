"""The analyses on a six-row silver table with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealerflow.plans import analyses, dashboards, deliveries, pricing, reports
from tests.rows import bronze_rows, silver_rows

ROWS = [
    dict(make_name="A", model_name="X", year=2018, listed_date="2020-01-10", city="Reno",
         body_type="Sedan", fuel_type="Gasoline", exterior_color="Red", price=10000.0,
         days_on_market=10, owner_count=1.0, horsepower=150.0, city_fuel_economy=5.0,
         combine_fuel_economy=4.5, highway_fuel_economy=4.0, length=400.0, width=190.0),
    dict(make_name="A", model_name="X", year=2018, listed_date="2020-01-10", city="Reno",
         body_type="Sedan", fuel_type="Gasoline", exterior_color="Blue", price=14000.0,
         days_on_market=30, owner_count=1.0, horsepower=150.0, city_fuel_economy=4.0,
         combine_fuel_economy=3.5, highway_fuel_economy=2.0, length=400.0, width=200.0,
         frame_damaged=True, has_accidents=True),
    dict(make_name="B", model_name="Y", year=2015, listed_date="2020-01-20", city="Reno",
         body_type="Sedan", fuel_type="Diesel", exterior_color="Red", price=999.5,
         days_on_market=0, owner_count=2.0, horsepower=200.0, city_fuel_economy=5.0,
         combine_fuel_economy=4.5, highway_fuel_economy=4.0, length=420.0, width=200.0),
    dict(make_name="B", model_name="Z", year=2015, listed_date="2020-02-05", city="Reno",
         body_type="Van", fuel_type="Gasoline", price=1000.0, days_on_market=40,
         city_fuel_economy=5.0, combine_fuel_economy=4.5, highway_fuel_economy=4.0,
         length=600.0, width=200.0, has_accidents=True),
    dict(make_name="A", model_name="W", year=2018, listed_date="2020-02-06", city="Reno",
         body_type="Van", exterior_color="Red", price=10500.0, owner_count=2.0,
         horsepower=150.0, width=200.0),
    dict(make_name="C", model_name="V", year=2010, listed_date="2013-08-31", city="Boise",
         body_type="Pickup Truck", fuel_type="Hybrid", days_on_market=5, owner_count=3.0),
]


@pytest.fixture(scope="module")
def silver(spark):
    return silver_rows(spark, ROWS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(v) for v in t))


def test_popular_models(silver):
    assert rows(analyses.popular_models(silver)) == rows_of([
        ("Boise", "Pickup Truck", 2013, "C", "V", 1), ("Reno", "Sedan", 2020, "A", "X", 2),
        ("Reno", "Van", 2020, "A", "W", 1)])


def rows_of(tuples):
    return sorted(tuples, key=lambda t: tuple(str(v) for v in t))


def test_consumption_by_power(silver):
    assert rows(analyses.consumption_by_power(silver)) == [(2018, 150.0, 4.5, 4.0, 3.0)]


def test_daily_model_price(silver):
    assert rows(analyses.daily_model_price(silver)) == rows_of([
        ("A", "W", 2018, "2020-02-06", 10500.0), ("A", "X", 2018, "2020-01-10", 12000.0),
        ("B", "Y", 2015, "2020-01-20", 999.5), ("B", "Z", 2015, "2020-02-05", 1000.0),
        ("C", "V", 2010, "2013-08-31", None)])


def test_monthly_fuel_mix(silver):
    df = analyses.monthly_fuel_mix(silver)
    assert df.columns == ["Diesel", "Gasoline", "year_month"]
    assert [tuple(r) for r in df.collect()] == [(33.33333, 66.66667, "2020-01"), (0.0, 100.0, "2020-02")]


def test_damage_by_size(silver):
    assert rows(analyses.damage_by_size(silver)) == rows_of([
        ("0-8 m2", 1, 0, 0.0), ("8-9 m2", 2, 1, 50.0), ("12+ m2", 1, 1, 100.0)])


def test_price_histogram(silver):
    assert [tuple(r) for r in analyses.price_histogram(silver).collect()] == [
        (2010, None, None, 1), (2015, 0, 999, 1), (2015, 1000, 1999, 1),
        (2018, 10000, 10999, 2), (2018, 14000, 14999, 1)]


def test_market_days_by_owners(silver):
    assert [tuple(r) for r in analyses.market_days_by_owners(silver).collect()] == [
        (1.0, 20.0, 10, 30, 2), (2.0, 0.0, 0, 0, 1), (3.0, 5.0, 5, 5, 1)]


def test_color_impact(silver):
    assert rows(analyses.color_impact(silver)) == rows_of([
        ("A", "X", 2018, "Blue", 14000.0, 30.0, 12000.0, 20.0, 2000.0, 10.0, "$USD +2000.0",
         "+10.0", 16.67, 50.0, "+16.67 %", "+50.0 %"),
        ("A", "X", 2018, "Red", 10000.0, 10.0, 12000.0, 20.0, -2000.0, -10.0, "$USD -2000.0",
         "-10.0", -16.67, -50.0, "-16.67 %", "-50.0 %"),
        ("B", "Y", 2015, "Red", 999.5, 0.0, 999.5, 0.0, 0.0, 0.0, "$USD 0.0", "0.0", 0.0, None,
         "0.0 %", None)])


def test_body_types_by_city(silver):
    df = analyses.body_types_by_city(silver)
    assert df.columns == ["city", "year", "Sedan", "SUV / Crossover", "Convertible", "Hatchback",
                          "Coupe", "Van"]
    assert rows(df) == [("Reno", 2020, 3, 0, 0, 0, 0, 2)]


def test_model_year_profile(silver):
    assert [tuple(r) for r in analyses.model_year_profile(silver).collect()] == [
        (2013, 2010, 1, 2010.0), (2020, 2015, 2, 2016.8), (2020, 2018, 3, 2016.8)]


def test_body_type_share(silver):
    got = {(r.year, r.body_type): (r["count"], r.share) for r in
           dashboards.body_type_share(silver).collect()}
    assert len(got) == 6
    assert got[(2020, "Sedan")] == (3, 60.0) and got[(2020, "Van")] == (2, 40.0)
    assert got[(2020, "Coupe")] == (0, 0.0)


def test_average_age_and_distribution(silver):
    assert rows(dashboards.average_age(silver)) == [(2013, 1, 3.0), (2020, 5, 3.2)]
    assert rows(dashboards.age_distribution(silver)) == rows_of([
        (2013, 3, 1, 100.0), (2020, 2, 3, 60.0), (2020, 5, 2, 40.0)])


def test_max_listing_price(silver):
    assert analyses.max_listing_price(silver).collect()[0].max_price == 14000.0


def test_results_do_not_depend_on_ansi_mode(spark, silver):
    before = rows(analyses.color_impact(silver))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert rows(analyses.color_impact(silver)) == before
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_fuel_mix_takes_any_fuel_text(spark, scratch):
    fuels = ["Gasoline", "gasoline", "E8.5", "a`b", "year_month", "x,(y)"]
    rows = silver_rows(spark, [{"fuel_type": fuel, "listed_date": "2020-06-01"} for fuel in fuels])
    df = analyses.monthly_fuel_mix(rows)
    assert df.columns == ["E8.5", "Gasoline", "a`b", "gasoline (2)", "x,(y)", "year_month (2)", "year_month"]
    assert [round(v, 3) for v in df.first()[:6]] == [16.667] * 6
    df.write.json(f"{scratch}/mix")


def test_extreme_prices_have_no_bucket_and_no_label(spark):
    rows = silver_rows(spark, [{"price": p, "year": 2020, "make_name": "M", "model_name": "X", "exterior_color": c,
                                "days_on_market": 5} for p, c in ((1e20, "Red"), (1e40, "Blue"), (500.0, "Red"))])
    assert None in {row[1] for row in analyses.price_histogram(rows).collect()}
    assert analyses.color_impact(rows).count() == 2


def test_relisting_prefers_a_price_that_reads(spark):
    days = [("2020-01-01", None), ("2020-01-01", 900.0), ("2020-02-01", 800.0)]
    rows = silver_rows(spark, [{"vin": "V", "listed_date": d, "price": p} for d, p in days])
    row = reports.relist_price_changes(rows).first()
    assert (row.first_price, row.price_change) == (900.0, -100.0)


def test_estimates_come_from_earlier_prices_only(spark):
    def row(i, day, price, make="A"):
        return {"make_name": make, "model_name": f"m{i % 3}", "year": 2015 + i % 5, "mileage": 1e4 * (i % 5), "listed_date": day, "price": price}

    old = [row(i, "2020-05-01", 10_000.0 + 5_000 * (i % 3) + 1_000 * (i % 5)) for i in range(300)]
    new = [row(i, "2020-09-02", 1e9) for i in range(9)] + [row(1, "2020-10-01", None, None), row(1, "2020-10-01", 5.0, "new make")]
    rows = silver_rows(spark, [*old, *new, row(1, "unknown", 1.0)]).withColumn("listing_id", F.lit("x"))
    got = pricing.estimate_prices(rows).toPandas()
    assert len(got) == 11
    for i, estimate in enumerate(got["estimated_price"][:9]):
        assert estimate == pytest.approx(10_000 + 5_000 * (i % 3) + 1_000 * (i % 5), rel=0.15)
    assert got["estimated_price"].between(10_000, 24_000).all()


def test_live_offers_are_compared_with_their_like(spark):
    silver = silver_rows(spark, [{"make_name": "A", "model_name": "X", "year": 2020, "price": p} for p in (100.0, 300.0, None)])
    current = spark.createDataFrame([("1", "A", "X", 2020, 150.0), ("2", "A", "X", 2021, 10.0), ("3", None, "X", 2020, 10.0),
                                     ("4", "A", "X", 2020, None)], "id string, make string, model string, year int, price double")
    got = {r.id: (r.comparable_count, r.avg_price, r.percent_diff) for r in pricing.live_price_check(current, silver).collect()}
    assert got == {"1": (2, 200.0, -25.0), "2": (0, None, None), "3": (0, None, None)}


def test_repeated_deliveries_count_once(spark, scratch):
    first = bronze_rows(spark, [{}, {}, {"vin": None}]).union(bronze_rows(spark, [{}]))
    for name in ("a.csv", "b.csv"):
        deliveries.load_delivery(first.withColumn("source_file", F.lit(name)), f"{scratch}/silver")
    deliveries.load_delivery(bronze_rows(spark, [{"price": "1.0"}, {}]), f"{scratch}/silver")
    got = deliveries.read_delivered(spark, f"{scratch}/silver")
    assert sorted((r.listing_id, r.price) for r in got.collect()) == [("0", 1.0), ("0", 999.5), ("1", 999.5)]


def test_deliveries_of_other_dates_add_up(spark, scratch):
    dates = ["2020-01-10", "2020-03-05", "2020-03-06", "2020-09-01"]
    for some in (dates, dates[1:3] + ["2020-03-07"], ["2020-03-04"], []):
        rows = bronze_rows(spark, [{"listed_date": date} for date in dates + ["2020-03-07", "2020-03-04"]])
        deliveries.load_delivery(rows.where(F.col("listed_date").isin(some)), f"{scratch}/silver")
    got = deliveries.read_delivered(spark, f"{scratch}/silver").collect()
    assert sorted(r.listed_date for r in got) == sorted([*dates, "2020-03-07", "2020-03-04"])
