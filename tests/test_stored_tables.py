"""Jobs over stored tables: day pruning, stored schemas, the metrics table, ending alerts, forecasts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from millwright.plans import analysis, reports
from millwright.plans.sync import open_warehouse
from millwright.schemas import JOBLOG_SCHEMA
from millwright.sources.tables import read_table
from millwright.streaming.alerts import machine_alerts, update_alerts
from tests.conftest import AS_OF, assert_same_rows, data_root


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    wh = open_warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    wh.store_facts(read_table(spark, data_root("sf0.001"), "job_records"))
    return wh


@pytest.mark.parametrize("name", ["maintenance_alerts", "maintenance_trends", "machine_detail", "recent_maintenance_events", "operator_performance"])
def test_reports_open_only_the_days_of_the_look_back(spark, warehouse, name):
    report = getattr(reports, name)
    stored = report(spark, warehouse.root, AS_OF)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "start_day" in plan.split("PartitionFilters: [", 1)[1].split("PushedFilters", 1)[0]
    assert_same_rows(stored.toPandas(), report(spark, data_root("sf0.001"), AS_OF).toPandas())


def test_daily_metrics_are_stored_by_month(spark, tmp_path):
    rollup = reports.machine_daily_rollup(spark, data_root("sf0.001"), str(tmp_path))
    months = {f"month={r[0]:%Y-%m}-01" for r in rollup.select("date").distinct().collect()}
    assert months == {name for name in os.listdir(tmp_path / "machine_daily_metrics") if name.startswith("month=")}


def test_an_alert_ends_when_its_jobs_leave_the_look_back(spark, tmp_path):
    wh = open_warehouse(spark, str(tmp_path))

    def jobs(machine, day, first_id):
        rows = []
        for i in range(3):
            start = dt.datetime(2024, 1, day, 8 + i)
            values = {"log_id": first_id + i, "machine": machine, "job_number": f"W{first_id + i}", "state": "CLOSED", "start_time": start,
                      "end_time": start + dt.timedelta(hours=1), "running_time": 60, "maintenance_time": 5000}
            rows.append(tuple(values.get(name) for name in JOBLOG_SCHEMA.fieldNames()))
        return spark.createDataFrame(rows, JOBLOG_SCHEMA)

    update_alerts(wh, jobs("000001", 2, 1), "first", "2024-01-03 00:00:00")
    assert [r["machine_id"] for r in machine_alerts(wh).collect()] == ["000001"]
    update_alerts(wh, jobs("000002", 20, 11), "second", "2024-01-21 00:00:00")
    assert [r["machine_id"] for r in machine_alerts(wh).collect()] == ["000002"]


def test_full_analyses_forecast_with_the_trained_forest(spark):
    root = data_root("sf0.001")
    service = analysis.full_analysis(spark, root, num_trees=2)
    baseline = {r["machine_id"]: r["predicted_maintenance_time"] for r in analysis.predict_risk(spark, root).collect()}
    forest = {r["machine_id"]: r["predicted_maintenance_time"] for r in service["predictions"].collect()}
    assert forest.keys() == baseline.keys() and forest != baseline
    script = analysis.script_full_analysis(spark, root, num_trees=2)
    baseline = {r["machine"]: r["predicted_maintenance"] for r in analysis.predict_relative_risk(spark, root).collect()}
    forest = {r["machine"]: r["predicted_maintenance"] for r in script["forecasts"].collect()}
    assert forest and any(forest[machine] != baseline[machine] for machine in forest)
    assert service["model"].count() == script["model"].count() == 1
