"""Physical plan checks: one pruned scan per analysis, filters pushed into
the scan, partial aggregation, no Python in the plan."""

from __future__ import annotations

import re

import pytest

from dealerflow import jobs
from dealerflow.plans import analyses, dashboards, reports
from dealerflow.sources.tables import read_silver, write_silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("silver"))
    write_silver(jobs.silver(spark, sf0001), path)
    return read_silver(spark, path)


ANALYSES = {
    "popular_models": analyses.popular_models,
    "consumption_by_power": analyses.consumption_by_power,
    "daily_model_price": analyses.daily_model_price,
    "damage_by_size": analyses.damage_by_size,
    "price_histogram": analyses.price_histogram,
    "market_days_by_owners": analyses.market_days_by_owners,
    "color_impact": analyses.color_impact,
    "body_types_by_city": analyses.body_types_by_city,
    "model_year_profile": analyses.model_year_profile,
    "body_type_share": dashboards.body_type_share,
    "age_distribution": dashboards.age_distribution,
    "duplicate_vins": reports.duplicate_vins,
    "price_quantiles_by_year": reports.price_quantiles_by_year,
    "consumption_trend_by_fuel": reports.consumption_trend_by_fuel,
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_one_scan_no_python_partial_aggregates(silver, name):
    text = plan_text(ANALYSES[name](silver))
    assert len(re.findall(r"FileScan parquet", text)) == 1, text
    assert not any(node in text for node in PYTHON_NODES)
    if "Exchange hashpartitioning" in text:
        assert re.search(r"partial_|ObjectHashAggregate|SortAggregate", text), text


def test_scan_reads_only_needed_columns(silver):
    text = plan_text(analyses.damage_by_size(silver))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "frame_damaged", "has_accidents", "length", "width"]


def test_filters_reach_the_scan(silver):
    text = plan_text(analyses.consumption_by_power(silver))
    assert "PushedFilters: [IsNotNull(fuel_type), EqualTo(fuel_type,Gasoline)" in text


def test_top_k_is_limited_per_group_before_the_shuffle(silver):
    text = plan_text(analyses.popular_models(silver))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_monthly_fuel_mix_scans_silver_once_given_the_fuels(silver):
    text = plan_text(analyses.monthly_fuel_mix(silver, fuels=["Diesel", "Gasoline"]))
    assert len(re.findall(r"FileScan parquet", text)) == 1


def test_cleaning_is_map_only(spark, sf0001):
    from dealerflow.plans.cleaning import clean_listings
    text = plan_text(clean_listings(jobs.bronze(spark, sf0001)))
    assert "FileScan parquet" in text
    assert "Exchange" not in text and not any(node in text for node in PYTHON_NODES)


def test_feed_jobs_stay_in_the_jvm(spark, sf0001):
    for job in (jobs.parse_feed, jobs.dedupe_feed, jobs.unnest_responses, jobs.perturb_prices):
        assert not any(node in plan_text(job(spark, sf0001)) for node in PYTHON_NODES)
