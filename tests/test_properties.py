"""Properties that hold for any input, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dealerflow import jobs
from dealerflow.plans import analyses, dashboards


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def silver(request, spark):
    from tests.conftest import data_root
    return jobs.silver(spark, f"{data_root()}/{request.param}")


def test_fuel_mix_rows_sum_to_100(silver):
    df = analyses.monthly_fuel_mix(silver)
    fuels = [c for c in df.columns if c != "year_month"]
    for row in df.collect():
        assert abs(sum(row[f] for f in fuels) - 100.0) < 1e-4 * len(fuels)


def test_histogram_counts_cover_silver(silver):
    total = silver.count()
    assert analyses.price_histogram(silver).agg(F.sum("count")).first()[0] == total
    assert analyses.overall_price_histogram(silver).agg(F.sum("count")).first()[0] == total


def test_one_row_per_key(silver):
    df = analyses.popular_models(silver)
    assert df.count() == df.select("city", "body_type", "year").distinct().count()
    top3 = analyses.popular_models_ranked(silver, 3)
    assert top3.groupBy("city", "body_type", "year").agg(F.max("rank").alias("m"),
                                                         F.count(F.lit(1)).alias("n")) \
        .where("m != n").count() == 0


def test_shares_sum_to_100(silver):
    for df, keys in [(dashboards.body_type_share(silver), ["year"]),
                     (dashboards.body_type_share(silver, by_city=True), ["city", "year"]),
                     (dashboards.age_distribution(silver), ["listing_year"])]:
        sums = df.groupBy(*keys).agg(F.sum("share").alias("s")).collect()
        assert all(math.isclose(r.s, 100.0) for r in sums)


def test_results_do_not_depend_on_partitioning(spark, silver):
    before = sorted(map(tuple, analyses.color_impact(silver).collect()), key=str)
    spread = silver.repartition(13, "vin")
    after = sorted(map(tuple, analyses.color_impact(spread).collect()), key=str)
    assert before == after
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(map(tuple, analyses.model_year_profile(spread).collect()), key=str) == \
            sorted(map(tuple, analyses.model_year_profile(silver).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _within_rank(values, q, got):
    """``got`` is a value of the group whose rank is within ceil(0.01 n) of
    the exact rank ceil(q n) (1-based; equal values may take any of their
    ranks)."""
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= tol


def test_approximate_quantiles_keep_their_rank_bound(silver):
    from dealerflow.plans import reports
    rows = silver.where("price IS NOT NULL AND NOT isnan(price)").select("year", "price").toPandas()
    groups = {k: list(g["price"]) for k, g in rows.groupby(rows["year"].fillna(-1))}
    for r in reports.price_quantiles_by_year(silver).collect():
        values = groups[-1 if r.year is None else r.year]
        assert r.listing_count == len(values)
        for q, got in [(0.25, r.p25), (0.5, r.median), (0.75, r.p75)]:
            assert _within_rank(values, q, got), (r.year, q, got)
    kept = silver.where("owner_count IS NOT NULL AND days_on_market IS NOT NULL").select(
        "owner_count", "days_on_market").toPandas()
    days = {k: list(g["days_on_market"]) for k, g in kept.groupby("owner_count")}
    for r in reports.market_days_quantiles_by_owners(silver).collect():
        assert r.listing_count == len(days[r.owner_count])
        assert _within_rank(days[r.owner_count], 0.5, r.median)
        assert _within_rank(days[r.owner_count], 0.9, r.p90)


def test_hot_keys_give_whole_results(spark):
    """One city holds a third of all rows and one vin repeats on many days;
    results are whole and equal a brute-force pandas count."""
    import random

    from dealerflow.plans import reports
    from tests.rows import silver_rows
    rng = random.Random(11)
    # Listings made up for the test.
    rows = []
    for i in range(3000):
        city = "Hotville" if i % 3 == 0 else f"C{rng.randrange(40)}"
        vin = "HOTVIN" if i % 5 == 0 else f"V{i}"
        rows.append(dict(vin=vin, city=city, body_type=rng.choice(["Sedan", "Van"]),
                         make_name=rng.choice("ABC"), model_name=rng.choice("XYZ"),
                         listed_date=f"2020-{1 + i % 12:02d}-{1 + i % 28:02d}", year=2015,
                         mileage=1.0, price=1000.0 + i))
    silver = silver_rows(spark, rows).repartition(7)
    ref = silver.toPandas()

    got = {(r.city, r.body_type): (r.make_name, r.model_name, r["count"])
           for r in analyses.popular_models(silver).collect()}
    counts = ref.groupby(["city", "body_type", "make_name", "model_name"]).size().reset_index(name="n")
    best = counts.sort_values(["city", "body_type", "n", "make_name", "model_name"],
                              ascending=[True, True, False, True, True]).groupby(["city", "body_type"]).head(1)
    assert got == {(r.city, r.body_type): (r.make_name, r.model_name, r.n) for r in best.itertuples()}

    hot = reports.duplicate_vins(silver).where("vin = 'HOTVIN'").first()
    part = ref[ref.vin == "HOTVIN"]
    assert (hot.row_count, hot.distinct_listed_dates) == (len(part), part.listed_date.nunique())
