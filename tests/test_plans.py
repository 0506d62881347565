"""Plan checks: no Python UDFs in the relational jobs, pruned scans, pushed-down filters."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import cleaning, features, market, profiling
from tests.conftest import data_root

RELATIONAL_JOBS = [cleaning.clean_listings, cleaning.clean_calendar, market.listing_occupancy,
                   market.market_summary, market.calendar_modes, market.offer_price_summary,
                   market.review_sentiment, market.top_reviewers, profiling.numeric_profile,
                   profiling.duplicate_report, features.group_price_stats, features.distance_to_center]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_in_relational_jobs(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_occupancy_scan_reads_only_needed_columns(spark):
    plan = _plan(market.listing_occupancy(spark, os.path.join(data_root(), "sf0.01")))
    read_schema = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "available" in read_schema and "price" in read_schema
    assert "adjusted_price" not in read_schema and "maximum_nights" not in read_schema


def test_coordinate_filters_reach_the_scan(spark):
    plan = _plan(cleaning.clean_listings(spark, os.path.join(data_root(), "sf0.01")))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in plan


def test_top_reviewers_preselects_within_salted_groups(spark):
    plan = _plan(market.top_reviewers(spark, os.path.join(data_root(), "sf0.01")))
    assert plan.count("Window [") >= 2 or plan.count("Window") >= 2


def test_enrichment_joins_use_broadcast_dimensions(spark):
    from pyspark.sql import functions as F
    from marketlens.operators.stats import checked_broadcast
    from marketlens.sources.tables import read_raw
    root = os.path.join(data_root(), "sf0.01")
    cal = read_raw(spark, root, "calendar")
    markets = checked_broadcast(read_raw(spark, root, "markets"))
    plan = _plan(cal.join(markets, "city").select(F.count("*")))
    assert "BroadcastHashJoin" in plan
