"""Weekly downtime and its forecast."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from millwright.operators.weekly_downtime import fit_weeks, predict_weeks, weekly_downtime
from millwright.plans import analysis
from millwright.schemas import JOB_RECORDS_SCHEMA
from tests.conftest import AS_OF, data_root, duck_for

NOW = dt.datetime(2024, 3, 1, 12)


def jobs(spark, *rows):
    """Made-up jobs: (machine, age at NOW, setup seconds, idle seconds)."""
    names = JOB_RECORDS_SCHEMA.fieldNames()
    full = [dict(machine_id=m, start_time=NOW - age, setup_time=setup, idle_time=idle) for m, age, setup, idle in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], JOB_RECORDS_SCHEMA)


def test_weeks_end_at_now_and_gaps_have_no_downtime(spark):
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    rows = jobs(
        spark,
        ("a", tick, 1, None), ("a", week, 2, 3), ("a", week + tick, 10, None), ("a", 4 * week, 100, 0),
        ("a", dt.timedelta(0), 7000, 0),  # starts now, so it isn't past
        ("b", tick, None, None),
    )
    got = {(r.machine_id, r.week): (r.downtime, r.last_week, r.last_month, r.ever) for r in weekly_downtime(rows, NOW).collect()}
    assert got == {
        ("a", 4): (100, None, None, None),
        ("a", 3): (0, 100, 100, 100),
        ("a", 2): (10, 0, 50, 50),
        ("a", 1): (6, 10, 110 / 3, 110 / 3),
        ("a", 0): (None, 6, 29, 29),
        ("b", 1): (0, None, None, None),
        ("b", 0): (None, 0, 0, 0),
    }


def test_without_two_weeks_the_last_one_is_repeated(spark):
    weeks = weekly_downtime(jobs(spark, ("a", dt.timedelta(hours=1), 50, 5)), NOW)
    assert fit_weeks(weeks) is None
    assert [r.predicted_seconds for r in predict_weeks(weeks.filter("week = 0"), None).collect()] == [55]
    assert weekly_downtime(jobs(spark), NOW).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, tmp_path, dataset):
    root = data_root(dataset)
    first = sorted(analysis.downtime_forecast(spark, root, AS_OF, warehouse=str(tmp_path)).collect())
    (stored,) = glob.glob(f"{tmp_path}/downtime-model-*")
    assert sorted(analysis.downtime_forecast(spark, root, AS_OF, model_path=stored).collect()) == first
    machines = duck_for(root).execute(f"SELECT count(DISTINCT machine_id) FROM job_records WHERE start_time < '{AS_OF}'").fetchone()[0]
    assert len({r.machine_id for r in first}) == len(first) == machines
    assert all(r.predicted_seconds >= 0 and r.test_mae < r.baseline_mae for r in first)
