"""Every batch job against independent reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from dealerflow.plans.feed import CURRENT_COLUMNS
from dealerflow import jobs
from dealerflow.plans import analyses, cleaning, dashboards, names, nearby, reports
from dealerflow.sources import feed, pages
from tests.compare import assert_same_rows, duck

CASES = {
    "clean_listings": cleaning.SILVER_SQL,
    "listing_rejects": cleaning.LISTING_REJECTS_SQL,
    "cleaning_report": cleaning.CLEANING_REPORT_SQL,
    "popular_models": analyses.POPULAR_MODELS_SQL,
    "popular_models_top3": analyses.POPULAR_MODELS_TOP3_SQL,
    "consumption_by_power": analyses.CONSUMPTION_BY_POWER_SQL,
    "daily_model_price": analyses.DAILY_MODEL_PRICE_SQL,
    "damage_by_size": analyses.DAMAGE_BY_SIZE_SQL,
    "price_histogram": analyses.PRICE_HISTOGRAM_SQL,
    "overall_price_histogram": analyses.OVERALL_PRICE_HISTOGRAM_SQL,
    "market_days_by_owners": analyses.MARKET_DAYS_BY_OWNERS_SQL,
    "color_impact": analyses.COLOR_IMPACT_SQL,
    "body_types_by_city": analyses.BODY_TYPES_BY_CITY_SQL,
    "model_year_profile": analyses.MODEL_YEAR_PROFILE_SQL,
    "max_listing_price": analyses.MAX_LISTING_PRICE_SQL,
    "body_type_share": dashboards.BODY_TYPE_SHARE_SQL,
    "body_type_share_by_city": dashboards.BODY_TYPE_SHARE_BY_CITY_SQL,
    "average_age": dashboards.AVERAGE_AGE_SQL,
    "age_distribution": dashboards.AGE_DISTRIBUTION_SQL,
    "duplicate_vins": reports.DUPLICATE_VINS_SQL,
    "daily_price_deviation": reports.DAILY_PRICE_DEVIATION_SQL,
    "consumption_trend_by_fuel": reports.CONSUMPTION_TREND_BY_FUEL_SQL,
    "file_overlap": reports.FILE_OVERLAP_SQL,
    "relist_price_changes": reports.RELIST_PRICE_CHANGES_SQL,
    "feed_price_moves": feed.FEED_PRICE_MOVES_SQL,
    "fetch_report": reports.FETCH_REPORT_SQL,
    "parse_feed": feed.PARSE_FEED_SQL,
    "feed_rejects": feed.FEED_REJECTS_SQL,
    "dedupe_feed": feed.DEDUPE_FEED_SQL,
    "unnest_responses": pages.UNNEST_RESPONSES_SQL,
    "stamp_records": pages.STAMPED_RECORDS_SQL,
    "unify_names": names.UNIFIED_SILVER_SQL,
    "cheapest_nearby": nearby.CHEAPEST_NEARBY_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    assert_same_rows(getattr(jobs, name)(spark, tables), duck(tables, CASES[name]))


def test_monthly_fuel_mix_matches_reference_sql(spark, tables):
    fuels = [r[0] for r in duck(tables, cleaning.SILVER_SQL.join(["WITH s AS (", ") "]) +
                                "SELECT DISTINCT fuel_type FROM s WHERE fuel_type IS NOT NULL "
                                "AND listed_date >= '2013-09-01'").itertuples(index=False)]
    expected = duck(tables, analyses.monthly_fuel_mix_sql(fuels))
    assert_same_rows(jobs.monthly_fuel_mix(spark, tables), expected)


def _batch_state(lines):
    from pyspark.sql import functions as F
    from dealerflow.plans import feed as feed_plan
    from dealerflow.sources.feed import parse_records
    from dealerflow.streaming.feed import STATE_FIELDS
    parsed = parse_records(lines.withColumn("digest", feed_plan.line_digest(F.col("value"))),
                           STATE_FIELDS, keep=["line_id", "arrived_at", "digest"])
    deduped = feed_plan.dedupe_lines(parsed, ["line_id", "arrived_at"] + STATE_FIELDS)
    carried = [c for c in STATE_FIELDS if c != "id"] + ["line_id", "arrived_at"]
    return feed_plan.latest_state(deduped, carried)


def test_feed_state_and_its_gold_match_reference_sql(spark, tables):
    from dealerflow.streaming import feed as fs
    state = _batch_state(jobs.feed_lines(spark, tables))
    assert_same_rows(state.select(*CURRENT_COLUMNS, "line_count"), duck(tables, fs.CURRENT_LISTINGS_SQL))
    silver = fs.state_to_silver(state)
    assert_same_rows(analyses.price_histogram(silver), duck(tables, fs.FEED_PRICE_HISTOGRAM_SQL))
    assert_same_rows(analyses.model_year_profile(silver), duck(tables, fs.FEED_MODEL_YEAR_PROFILE_SQL))
    assert_same_rows(analyses.popular_models(silver), duck(tables, fs.FEED_POPULAR_MODELS_SQL))


def test_clean_records_match_reference_sql(spark, tables):
    from dealerflow.streaming import feed as fs
    assert_same_rows(fs.clean_records(jobs.feed_lines(spark, tables)), duck(tables, fs.CLEAN_STREAM_SQL))


def test_refresh_gold_counts_match_reference_sql(spark, tables, tmp_path):
    from dealerflow.plans.refresh import REFRESH_GOLD_SQL, refresh_gold
    got = refresh_gold(spark, jobs.bronze(spark, tables), str(tmp_path))
    assert_same_rows(got, duck(tables, REFRESH_GOLD_SQL))


@pytest.fixture()
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_give_the_same_result_without_ansi(spark, ansi_off, name):
    from tests.conftest import data_root
    tables = f"{data_root()}/sf0.01"
    assert_same_rows(getattr(jobs, name)(spark, tables), duck(tables, CASES[name]))
