"""Stored daily profiles within their stated errors, and the survival estimate on a table worked by hand (made-up jobs)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from millwright.operators.daily_profiles import period_profiles, rolling_profiles
from millwright.operators.survival import time_to_maintenance
from millwright.plans import reports
from millwright.schemas import JOB_RECORDS_SCHEMA
from tests.conftest import data_root

T0 = dt.datetime(2025, 1, 1)


def jobs(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in JOB_RECORDS_SCHEMA.fieldNames()) for r in rows], JOB_RECORDS_SCHEMA)


def check(row, rows):
    """Exact jobs, machines within 5 % (one below 20), quantiles within 1 % of the ranks."""
    machines = len({r["machine_id"] for r in rows if r["machine_id"]})
    assert row["jobs"] == len(rows)
    assert abs(row["active_machines"] - machines) <= (1 if machines < 20 else 0.05 * machines)
    values = sorted(r["maintenance_time"] for r in rows if r["maintenance_time"] is not None)
    for name, q in (("p50", 0.5), ("p80", 0.8), ("p95", 0.95)):
        if not values:
            assert row[name] is None
            continue
        low, high = values.index(row[name]), len(values) - values[::-1].index(row[name])
        assert low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values) + 1


def test_any_period_is_answered_from_stored_days(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        dict(machine_id=rng.choice([None, *map(str, range(300))]), start_time=T0 + dt.timedelta(days=rng.choice([0, 1, 2, 5, 40]), hours=rng.randrange(24)), maintenance_time=rng.choice([None, 0, 0, rng.randrange(9000)]))
        for _ in range(9000)
    ]
    rows += [dict(machine_id="x", start_time=T0 + dt.timedelta(days=90), maintenance_time=None)]
    path = str(tmp_path / "profiles")
    stored = reports.store_daily_profiles(jobs(spark, rows), path)
    # A day loaded again replaces its summary.
    day = [r for r in rows if r["start_time"].date() == T0.date()]
    stored = reports.store_daily_profiles(jobs(spark, day), path)
    got = {r["date"]: r for r in rolling_profiles(stored).collect()}
    assert set(got) == {r["start_time"].date() for r in rows}
    for date, row in got.items():
        check(row, [r for r in rows if date - dt.timedelta(days=30) < r["start_time"].date() <= date])
    check(period_profiles(stored).collect()[0], rows)


def test_rolling_profile_of_the_fleet(spark):
    root = data_root("sf0.01")
    facts = [r.asDict() for r in spark.read.parquet(f"{root}/job_records.parquet").select("machine_id", "start_time", "maintenance_time").collect()]
    for row in reports.rolling_fleet_profile(spark, root).orderBy(F.rand(1)).limit(5).collect():
        check(row, [r for r in facts if row["date"] - dt.timedelta(days=30) < r["start_time"].date() <= row["date"]])


def test_survival_of_machines_not_yet_maintained(spark):
    """Finished intervals of 2, 4 and 4 days; unfinished ones of 4, 4 and 10 days.

    Six intervals last 2 days or more, five 4 days or more, so the estimate
    is 5/6 after 2 days and 5/6 * 3/5 = 1/2 after 4.
    """
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [dict(machine_id="a", start_time=day(n), maintenance_time=m) for n, m in ((0, 0), (2, 4000), (2, 4000), (6, 3601), (6.5, 3600))]
    rows += [dict(machine_id="b", start_time=day(n), maintenance_time=m) for n, m in ((2, 5000), (6, 5000), (6.2, None), (11, 9000))]
    rows += [dict(machine_id="c", start_time=day(0), maintenance_time=None)]
    got = {r["machine_id"]: tuple(r)[1:] for r in time_to_maintenance(jobs(spark, rows), day(10)).collect()}
    assert got["a"][:2] == got["b"][:2] == (day(6), 4 * 86400)
    assert got["c"] == (None, 10 * 86400, None, None)
    # After 4 days the estimate never halves again, and 11 days are not reached.
    assert got["a"][2:] == (None, None)
    # At 6.5 days one of four intervals of 2 days or more ended there, and two of three after 4 days.
    early = {r["machine_id"]: tuple(r)[1:] for r in time_to_maintenance(jobs(spark, rows), day(6.5), days=1).collect()}
    assert early["a"][0] == day(6) and early["a"][1] == 43200
    assert early["a"][3] == day(6) + dt.timedelta(days=4)
    assert early["a"][2] == pytest.approx(0)
    assert time_to_maintenance(jobs(spark, []), day(1)).count() == 0
