"""Operators on small hand-made tables (made up for the tests), checked
against values worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.operators import conform, features, model, reports
from millwright.schemas import JOB_RECORDS_SCHEMA, JOBLOG_SCHEMA

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def fact_rows(spark, rows):
    """Fact rows from dicts; missing columns are NULL (made-up jobs)."""
    names = JOB_RECORDS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_RECORDS_SCHEMA)


def log_rows(spark, rows):
    names = JOBLOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOBLOG_SCHEMA)


def test_job_metrics_and_downtime_shares(spark):
    log = log_rows(
        spark,
        [dict(log_id=1, machine="0007", job_number="J1", state="CLOSED", start_time=T0,
              end_time=T0 + dt.timedelta(hours=1), running_time=2700, setup_time=600, idle_time=300)],
    )
    m = conform.job_metrics(log).collect()[0]
    assert (m["total_downtime"], m["job_duration"], m["efficiency_percentage"]) == (900, 3600, 75.0)
    d = {r["downtime_type"]: r for r in conform.downtime_unpivot(log).collect()}
    assert set(d) == {"setup_time", "idle_time"}
    assert d["setup_time"]["percentage_of_job"] == pytest.approx(100 * 600 / 3600)
    assert d["setup_time"]["is_planned"] and not d["idle_time"]["is_planned"]


def test_rejects_keep_first_reason(spark):
    log = log_rows(
        spark,
        [
            dict(log_id=1, machine=" machine ", start_time=None, state=None),
            dict(log_id=2, machine="0007", start_time=None, state="CLOSED"),
            dict(log_id=3, machine="0007", start_time=T0, state=None),
            dict(log_id=4, machine="0007", start_time=T0, state="CLOSED"),
            dict(log_id=4, machine="0007", start_time=T0, state="CLOSED"),
        ],
    )
    got = {r["log_id"]: r["reject_reason"] for r in conform.reject_jobs(log).collect()}
    assert got == {1: "no_machine_id", 2: "no_start_time", 3: "no_state"}
    assert [r["log_id"] for r in conform.conform_jobs(log).collect()] == [4]


def test_latest_version_wins_with_null_job_number(spark):
    log = log_rows(
        spark,
        [
            dict(log_id=1, machine="0007", job_number=None, start_time=T0, state="OPENED"),
            dict(log_id=5, machine="Machine 0007", job_number=None, start_time=T0, state="CLOSED"),
            dict(log_id=3, machine="0008", job_number="J", start_time=T0, state="OPENED"),
        ],
    )
    got = {(r["machine_id"], r["job_number"]): (r["log_id"], r["state"], r["versions"])
           for r in conform.latest_job_versions(log).collect()}
    assert got == {("0007", None): (5, "CLOSED", 2), ("0008", "J"): (3, "OPENED", 1)}


def test_late_arrivals_prefix_max_across_ranges(spark):
    # small id ranges so the prefix crosses many of them
    rows = [dict(log_id=i, start_time=T0 + dt.timedelta(minutes=m)) for i, m in
            enumerate([5, 1, 7, 2, 9, 9, 3, 10, 0, 11], start=1)]
    log = log_rows(spark, rows)
    got = {r["log_id"]: r["lag_seconds"] for r in conform.late_arrivals(log, bucket_width=3).collect()}
    expect, mark = {}, None
    for r in rows:
        if mark is not None and r["start_time"] < mark:
            expect[r["log_id"]] = int((mark - r["start_time"]).total_seconds())
        mark = r["start_time"] if mark is None else max(mark, r["start_time"])
    assert got == expect
    assert set(r["log_id"] for r in conform.late_arrivals(log, lookback=300, bucket_width=3).collect()) <= set(got)


def test_alert_levels_and_thresholds(spark):
    as_of = T0 + dt.timedelta(days=1)
    rows = []
    # two jobs only: no alert; exactly 3600 with eff 1: no alert; 3601 and eff 0.5: CRITICAL
    for i in range(2):
        rows.append(dict(id=f"a{i}", machine_id="A", start_time=T0, maintenance_time=99999, running_time=1,
                         job_duration=100))
    for i in range(3):
        rows.append(dict(id=f"b{i}", machine_id="B", start_time=T0, maintenance_time=3600, running_time=10,
                         job_duration=10))
        rows.append(dict(id=f"c{i}", machine_id="C", start_time=T0, maintenance_time=3601, running_time=5,
                         job_duration=10))
    out = reports.maintenance_alerts(fact_rows(spark, rows), as_of).collect()
    assert [(r["machine_id"], r["alert_level"]) for r in out] == [("C", "CRITICAL")]
    assert out[0]["reasons"] == ["High maintenance time (60.0 min avg)", "Low efficiency (50.0%)"]


def test_summary_of_empty_window(spark):
    rows = [dict(id="x", machine_id="A", start_time=T0, created_at=T0, maintenance_time=5)]
    s = reports.maintenance_summary(fact_rows(spark, rows), T0 + dt.timedelta(days=90)).collect()[0]
    assert s["total_jobs"] == 0 and s["jobs_with_maintenance"] == 0 and s["total_machines"] == 0
    assert s["maintenance_rate_percent"] is None and s["avg_efficiency_percent"] is None


def test_ratios_smoothed_and_guarded(spark):
    facts = fact_rows(spark, [dict(id="x", machine_id="A", start_time=T0, setup_time=60, job_duration=0)])
    assert features.smoothed_ratios(facts).collect()[0]["setup_ratio"] == 60.0
    log = log_rows(spark, [dict(log_id=1, setup_time=60, job_duration=0)])
    assert features.guarded_ratios(log).collect()[0]["setup_ratio"] == 0.0


def test_maintenance_flags_cut(spark):
    log = log_rows(spark, [dict(log_id=i, maintenance_time=m) for i, m in enumerate([0, 0, 10, 50, None])])
    got = {r["log_id"]: (r["has_maintenance"], r["high_maintenance"], r["p80"]) for r in
           features.maintenance_flags(log).collect()}
    assert got[3][:2] == (1, 1) and got[2][:2] == (1, 0) and got[4][:2] == (0, 0)
    assert got[3][2] == pytest.approx(26.0)


def test_rolling_means_halo_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for machine in ("A", "B"):
        t = T0
        for i in range(120):
            # bursts and gaps: many rows in some hours, empty hours between
            t += dt.timedelta(minutes=rnd.choice([1, 2, 5, 59, 180, 600]))
            rows.append(dict(id=f"{machine}{i:03d}", machine_id=machine, start_time=t,
                             job_number=rnd.choice([None, "J1", "J2"]), maintenance_time=rnd.randint(0, 100),
                             running_time=rnd.randint(0, 50), job_duration=rnd.choice([0, 60]),
                             setup_time=rnd.randint(0, 9)))
    got = {r["id"]: r for r in features.moving_averages(fact_rows(spark, rows)).collect()}
    for machine in ("A", "B"):
        mine = sorted((r for r in rows if r["machine_id"] == machine),
                      key=lambda r: (r["start_time"], r["job_number"] is not None, r["job_number"] or "", r["id"]))
        for i, r in enumerate(mine):
            frame = mine[max(0, i - 6): i + 1]
            m = sum(x["maintenance_time"] for x in frame) / len(frame)
            assert got[r["id"]]["maintenance_time_ma7"] == pytest.approx(m)
    values = fact_rows(spark, [dict(id=str(i), machine_id="Z", start_time=T0 + dt.timedelta(hours=i),
                                    maintenance_time=i + 1) for i in range(8)])
    seq = [r["maintenance_time_ma7"] for r in features.moving_averages(values).orderBy("id").collect()]
    assert seq == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_risk_bands_and_schedule(spark):
    as_of = dt.datetime(2024, 2, 1)
    latest = spark.createDataFrame(
        [("A", 1800.0, 0.5, 1.0, 1.0, 1.0), ("B", 3600.0, 0.5, 1.0, 1.0, 1.0), ("C", 3601.0, 0.5, 1.0, 1.0, 1.0)],
        "machine_id string, predicted double, newest_eff double, mean_seconds double, max_seconds double, "
        "frequency_percent double",
    )
    got = {r["machine_id"]: (r["priority"], r["days_until_maintenance"]) for r in
           model.maintenance_schedule(latest, as_of).collect()}
    assert got == {"A": ("LOW", 30), "B": ("MEDIUM", 14), "C": ("HIGH", 7)}
    capped = {r["machine_id"]: r["days_until_maintenance"] for r in
              model.maintenance_schedule(latest, as_of, days_ahead=5).collect()}
    assert set(capped.values()) == {5}
    with pytest.raises(ValueError):
        model.maintenance_schedule(latest, as_of, days_ahead=91)


def test_split_refuses_too_few_rows(spark):
    frame = spark.range(99).select(F.col("id").cast("string").alias("id"), F.lit(1.0).alias("x"),
                                   F.lit(2.0).alias("y"))
    with pytest.raises(model.InsufficientData):
        model.train_test_split(frame, ["x"], "y")
    frame = spark.range(100).select(F.col("id").cast("string").alias("id"), F.lit(1.0).alias("x"),
                                    F.lit(2.0).alias("y"))
    assert model.train_test_split(frame, ["x"], "y").count() == 100


def test_split_is_independent_of_partitioning(spark):
    frame = spark.range(20000).select(F.col("id").cast("string").alias("id"), F.lit(1.0).alias("x"),
                                      F.lit(2.0).alias("y"))
    a = {r["id"]: r["split"] for r in model.train_test_split(frame.repartition(3), ["x"], "y").collect()}
    b = {r["id"]: r["split"] for r in model.train_test_split(frame.repartition(11), ["x"], "y").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.19 <= share <= 0.21


def test_lead_time_of_an_order_that_waits(spark):
    """Two overlapping jobs, a wait of 3 hours ended by a job without length, one of 3 hours and one of 1."""
    hours = lambda h: T0 + dt.timedelta(hours=h)
    spans = {"a": [("m1", 0, 4), ("m2", 1, 2), ("m9", 7, 7), ("m3", 10, 11), ("m3", 12, 13), ("m3", 12, 13)], "b": [("m1", 0, 4), ("m1", 5, None)], "c": [("m1", 3, 2)], "None": [("m1", 0, 1)]}
    rows = [dict(job_number=j, machine_id=m, start_time=hours(a), end_time=None if b is None else hours(b)) for j, own in spans.items() for m, a, b in own]
    names = JOB_RECORDS_SCHEMA.fieldNames()
    table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_RECORDS_SCHEMA)
    got = {r["job_number"]: tuple(r)[1:] for r in reports.order_lead_times(table).collect()}
    assert got == {
        "a": (4, hours(0), hours(13), 13 * 3600, 6 * 3600, 7 * 3600, 3 * 3600, "m9"),
        "b": (1, hours(0), *[None] * 6),
        "c": (1, hours(3), *[None] * 6),
    }
