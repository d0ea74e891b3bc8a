"""Shift reports, OEE, the alert backtest and reconciliation on small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from millwright.operators.audit import warehouse_reconcile
from millwright.operators.reports import HIGH_MAINTENANCE_SECONDS, LOW_EFFICIENCY_RATIO, alert_backtest
from millwright.operators.shifts import oee_by_machine, shift_efficiency, unlogged_shift_time
from millwright.plans import reports
from millwright.schemas import JOB_RECORDS_SCHEMA, JOBLOG_SCHEMA
from tests.conftest import data_root

T0 = dt.datetime(2025, 1, 6)
SHIFT = "shift_id long, machine_id string, shift_name string, start_time timestamp_ntz, end_time timestamp_ntz, planned_seconds long"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def jobs(spark, *rows):
    return table(spark, JOB_RECORDS_SCHEMA, rows)


def test_unlogged_time_equals_a_count_of_seconds(spark):
    """Nested, repeated, open, reversed and week-long jobs; shifts over midnight and overlapping ones."""
    rng = random.Random(1)
    rows = []
    for machine in ("a", "b"):
        for _ in range(40):
            start = rng.uniform(-30, 200)
            end = rng.choice([start + rng.expovariate(0.5), start + rng.expovariate(0.5), start - 1, start])
            rows.append(dict(machine_id=machine, start_time=at(start), end_time=at(end)))
        rows.append(dict(machine_id=machine, start_time=at(20.5), end_time=at(20.5 + 75)))
    rows += [dict(machine_id="a", start_time=at(170)), dict(machine_id="a", start_time=at(400)), rows[0], rows[0], dict(start_time=at(1), end_time=at(9))]
    shifts = [(i, "abc"[i % 3], "Night", at(3.5 * i), at(3.5 * i + rng.choice([8, 8, 30, 0])), 0) for i in range(60)]
    now = at(190)
    got = {r["shift_id"]: r for r in unlogged_shift_time(jobs(spark, *rows), spark.createDataFrame(shifts, SHIFT), now).collect()}
    assert set(got) == {i for i, _, _, start, end, _ in shifts if start < end <= now}
    for i, machine, _, start, end, _ in shifts:
        if i not in got:
            continue
        spans = sorted((max(start, r["start_time"]), min(end, r.get("end_time") or now)) for r in rows if r.get("machine_id") == machine)
        covered, reached = dt.timedelta(0), start
        for since, until in spans:
            covered += max(dt.timedelta(0), until - max(since, reached))
            reached = max(reached, until)
        row = got[i]
        assert (row["shift_seconds"], row["logged_seconds"]) == ((end - start) // dt.timedelta(seconds=1), covered // dt.timedelta(seconds=1))
        assert row["unlogged_seconds"] == row["shift_seconds"] - row["logged_seconds"]


def test_jobs_belong_to_the_shift_that_started_last(spark):
    shifts = [(1, "a", "Early", at(6), at(15), 0), (2, "a", "Late", at(14), at(22), 0), (3, "a", "Night", at(22), at(30), 0), (4, "a", "Extra", at(14), at(16), 0), (5, "b", "Early", at(6), at(14), 0)]
    starts = {6: "Early", 13.9: "Early", 14: "Extra", 15.5: "Extra", 16: "Late", 25: "Night", 30: None, 5: None}
    rows = [dict(machine_id="a", start_time=at(h), running_time=50, job_duration=100, setup_time=7, idle_time=5) for h in starts]
    rows += [rows[0], dict(machine_id=None, start_time=at(7)), dict(machine_id="b", start_time=at(7), running_time=None, job_duration=10)]
    got = {(r["machine_id"], r["shift_name"]): r for r in shift_efficiency(jobs(spark, *rows), spark.createDataFrame(shifts, SHIFT)).collect()}
    counts = {key: r["jobs"] for key, r in got.items()}
    assert counts == {("a", "Early"): 3, ("a", "Extra"): 2, ("a", "Late"): 1, ("a", "Night"): 1, ("a", None): 2, (None, None): 1, ("b", "Early"): 1}
    assert tuple(got["a", "Early"])[3:] == (150, 21, 15, 50.0)
    assert got["b", "Early"]["efficiency_percent"] == 0


def test_shift_joins_compare_no_pairs_across_days(spark):
    for frame in (reports.shift_efficiency(spark, data_root("sf0.01")), reports.unlogged_shift_time(spark, data_root("sf0.01"), at(1700))):
        assert "NestedLoop" not in frame._jdf.queryExecution().executedPlan().toString()


def test_oee_keeps_tables_of_different_grain_apart(spark):
    rows = [dict(machine_id="a", start_time=at(h), part_number=p, running_time=100, parts_produced=10) for h, p in ((1, "p"), (2, "p"), (3, "q"), (4, None))]
    rows += [dict(machine_id="b", start_time=at(50))]
    shifts = [(1, "a", "E", at(0), at(8), 300), (2, "a", "L", at(8), at(16), 500), (3, "b", "E", at(24), at(30), 100), (4, "a", "E", at(51), at(60), 9)]
    cycles = spark.createDataFrame([(1, "a", "p", 99.0), (2, "a", "p", 4.0), (3, "b", "q", 1.0)], "cycle_id long, machine_id string, part_number string, ideal_cycle_seconds double")
    scrap = [(1, "a", at(1), 3), (2, "a", at(1), 5), (3, "a", at(1), None), (4, "a", at(24), 1), (5, "b", at(50), 1)]
    scrap = spark.createDataFrame(scrap, "scrap_id long, machine_id string, start_time timestamp_ntz, parts_rejected long")
    got = {(r["machine_id"], r["date"].day): tuple(r)[2:] for r in oee_by_machine(jobs(spark, *rows), spark.createDataFrame(shifts, SHIFT), cycles, scrap).collect()}
    assert got == {("a", 6): (800, 0.5, 0.4, 0.8, 0.5 * 0.4 * 0.8), ("b", 7): (100, 0.0, None, None, None), ("b", 8): (0, None, None, None, None)}


def test_oee_is_stored_as_daily_metrics(spark, tmp_path):
    for _ in range(2):
        stored = reports.oee_by_machine(spark, data_root("sf0.001"), warehouse=str(tmp_path))
    metrics = spark.read.parquet(str(tmp_path / "machine_metrics"))
    assert metrics.count() == stored.count() == stored.select("machine_id", "date").distinct().count()
    assert {r[0] for r in metrics.select("period_type").distinct().collect()} == {"day"}


def test_backtest_equals_the_alert_rule_day_by_day(spark):
    rng = random.Random(2)
    rows = [
        dict(machine_id=rng.choice("abcdef"), start_time=at(rng.uniform(0, 24 * 40)), maintenance_time=rng.choice([None, 0, 3000, 6000, 9000]), running_time=rng.choice([None, 60, 95]), job_duration=rng.choice([None, 0, 100, 100, 100]))
        for _ in range(260)
    ]

    def week(machine, first):
        return [r for r in rows if r["machine_id"] == machine and first <= r["start_time"] < first + dt.timedelta(days=7)]

    def bad(week):
        eff = [(r["running_time"] or 0) / r["job_duration"] if r["job_duration"] else 0 for r in week]
        return sum(r["maintenance_time"] or 0 for r in week) / len(week) > HIGH_MAINTENANCE_SECONDS or sum(eff) / len(week) < LOW_EFFICIENCY_RATIO

    expected = {}
    for day in (T0 + dt.timedelta(days=d) for d in range(-8, 50)):
        weeks = [(week(m, day - dt.timedelta(days=7)), week(m, day)) for m in "abcdef"]
        judged = [(bad(a), bad(b)) for a, b in weeks if len(a) >= 3 and len(b) >= 3]
        if judged:
            alerted, confirmed, missed = (sum(map(test, judged)) for test in (lambda x: x[0], all, lambda x: x[1] and not x[0]))
            expected[day.date()] = (len(judged), alerted, confirmed, missed, confirmed / alerted if alerted else None, confirmed / (confirmed + missed) if confirmed + missed else None)
    assert {r["date"]: tuple(r)[1:] for r in alert_backtest(jobs(spark, *rows)).collect()} == expected


@pytest.mark.parametrize(
    "log, facts, finding",
    [
        ([{}], [], "MISSING"),
        ([], [{}], "ORPHAN"),
        ([dict(state=None)], [{}], "ORPHAN"),
        ([{}], [{}, {}], "REPEATED"),
        ([{}], [dict(parts_produced=4)], "OUTDATED"),
        ([{}], [dict(end_time=at(9))], "OUTDATED"),
        ([dict(log_id=1), dict(log_id=2, idle_time=5)], [{}], "OUTDATED"),
        ([dict(log_id=2), dict(log_id=1, idle_time=5)], [{}], None),
        ([{}], [dict(idle_time=None)], "OUTDATED"),
        ([dict(state=" closed", machine="Machine 7"), {}], [{}], None),
        ([dict(job_number=None)], [dict(job_number=None)], None),
    ],
)
def test_each_finding_of_the_reconciliation(spark, log, facts, finding):
    source = dict(log_id=3, machine="7", job_number="J", state="CLOSED", start_time=at(1))
    zeros = {f.name: 0 for f in JOB_RECORDS_SCHEMA.fields if f.name.endswith("_time") and f.name not in ("start_time", "end_time")}
    fact = dict(zeros, parts_produced=0, machine_id="7", job_number="J", state="CLOSED", start_time=at(1))
    got = warehouse_reconcile(table(spark, JOBLOG_SCHEMA, [source | r for r in log]), jobs(spark, *[fact | r for r in facts])).collect()
    assert [r["finding"] for r in got] == ([finding] if finding else [])
    if finding:
        assert got[0]["target_rows"] == len(facts) and (got[0]["log_id"] is None) == (finding == "ORPHAN")
