"""Results of the non-model operators do not depend on partitioning."""

from __future__ import annotations

import pytest

from millwright.operators import conform, features, reports
from millwright.sources.tables import read_table
from tests.conftest import data_root, rows_of

AS_OF = "2025-03-17 06:00:00"

FACT_JOBS = {
    "alerts": lambda f: reports.maintenance_alerts(f, AS_OF),
    "detail": lambda f: reports.machine_detail(f, AS_OF),
    "events": lambda f: reports.recent_maintenance_events(f, AS_OF),
    "breakdown": reports.downtime_breakdown,
    "moving": features.moving_averages,
    "latest": features.latest_per_machine,
}


def same(a, b):
    assert sorted(rows_of(a.toPandas()), key=repr) == sorted(rows_of(b.toPandas()), key=repr)


@pytest.mark.parametrize("name", sorted(FACT_JOBS))
def test_fact_jobs_ignore_partitioning(spark, name):
    facts = read_table(spark, data_root("odd"), "job_records")
    same(FACT_JOBS[name](facts.repartition(1)), FACT_JOBS[name](facts.repartition(13, "id")))


@pytest.mark.parametrize("name", ["period", "alerts", "moving", "trends"])
def test_results_ignore_the_session_time_zone(spark, name):
    facts = read_table(spark, data_root("sf0.01"), "job_records")
    jobs = {
        "period": lambda: reports.machine_period_rollup(facts, "week"),
        "alerts": lambda: reports.maintenance_alerts(facts, AS_OF),
        "moving": lambda: features.moving_averages(facts),
        "trends": lambda: reports.maintenance_trends(facts, AS_OF),
    }
    utc = jobs[name]().toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = jobs[name]().toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(rows_of(utc), key=repr) == sorted(rows_of(other), key=repr)


def test_durations_ignore_daylight_saving_in_the_session_zone(spark):
    log = read_table(spark, data_root("sf0.01"), "joblog")
    utc = conform.job_metrics(log).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = conform.job_metrics(log).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(rows_of(utc), key=repr) == sorted(rows_of(local), key=repr)
