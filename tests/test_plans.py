"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from functools import partial

import pytest

from millwright.operators.reports import machine_daily_rollup
from millwright.plans import analysis, cleaning, reports
from millwright.sources.tables import read_table
from tests.conftest import AS_OF, data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filter_reaches_the_scan(spark):
    p = plan(reports.maintenance_alerts(spark, data_root("sf0.01"), AS_OF))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in p
    assert "partial_avg" in p  # map-side combine before the machine shuffle
    # only the needed columns are read
    assert "ReadSchema: struct<machine_id:string,start_time:timestamp_ntz,job_duration:bigint" in p


def test_newest_rows_are_limited_before_the_shuffle(spark):
    p = plan(reports.recent_maintenance_events(spark, data_root("sf0.01"), AS_OF))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_rolling_window_is_never_one_partition_per_machine(spark):
    p = plan(analysis.rolling_means(spark, data_root("sf0.01")))
    for line in p.splitlines():
        if "Window [" in line and "specifiedwindowframe(RowFrame, -6" in line:
            assert "_bk" in line.split("windowspecdefinition(")[1].split(",")[1]


@pytest.mark.parametrize(
    "job",
    [
        partial(reports.maintenance_summary, as_of=AS_OF),
        reports.downtime_breakdown,
        lambda spark, root: machine_daily_rollup(read_table(spark, root, "job_records")),
        cleaning.conform_jobs,
        cleaning.time_categories,
        cleaning.late_arrivals,
        analysis.rolling_means,
    ],
)
def test_no_python_on_the_executors(spark, job):
    p = plan(job(spark, data_root("sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_late_arrivals_has_no_unpartitioned_window_over_rows(spark):
    p = plan(cleaning.late_arrivals(spark, data_root("sf0.01")))
    windows = [line for line in p.splitlines() if "Window [" in line]
    # the only window without a partition key runs over one row per id range
    unpartitioned = [w for w in windows if "], [], [" in w or "windowspecdefinition(_b" not in w]
    assert len(unpartitioned) <= 1
