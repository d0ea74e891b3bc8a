"""Jobs whose result plain SQL cannot state exactly, checked against brute
force, exact round trips or their stated tolerances."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.operators.features import guarded_ratios
from millwright.plans import analysis, reports, sync
from millwright.plans import sql as reference
from millwright.schemas import JOBLOG_SCHEMA
from millwright.sources.tables import read_table
from tests.conftest import data_root, duck_for, rows_of


def test_quantiles_within_rank_tolerance(spark):
    root = data_root("sf0.01")
    got = {r["machine_id"]: r for r in reports.maintenance_quantiles_approx(spark, root).collect()}
    facts = read_table(spark, root, "job_records").filter(F.col("maintenance_time").isNotNull())
    values = {}
    for r in facts.select("machine_id", "maintenance_time").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for machine, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[machine]["jobs"] == n
        for q, col in ((0.5, "p50"), (0.8, "p80"), (0.95, "p95")):
            v = got[machine][col]
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_active_machines_within_tolerance(spark):
    root = data_root("sf0.1")
    got = {r["date"]: r for r in reports.daily_active_machines_approx(spark, root).collect()}
    exact = (
        read_table(spark, root, "job_records")
        .groupBy(F.to_date("start_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("jobs"), F.count_distinct("machine_id").alias("machines"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["date"]]
        assert g["jobs"] == r["jobs"]
        tolerance = 1 if r["machines"] < 20 else 0.05 * r["machines"]
        assert abs(g["active_machines"] - r["machines"]) <= tolerance


def _duck(root, sql):
    con = duck_for(root)
    con.execute(reference.macros())
    return sorted(rows_of(con.execute(sql).df()), key=repr)


def test_machine_dimension_from_master_and_from_jobs(spark, tmp_path):
    root = data_root("odd")
    got = sync.sync_machines_from_equipment(spark, root, warehouse=str(tmp_path / "a"))
    expected = _duck(root, """
        SELECT clean_machine(machine_number) AS machine_id,
               arg_max(description, machine_number) AS name, arg_max(machine_type, machine_number) AS type,
               arg_max(area, machine_number) AS location, true AS is_active
        FROM equipment WHERE clean_machine(machine_number) IS NOT NULL GROUP BY 1""")
    assert sorted(rows_of(got.toPandas()), key=repr) == expected
    got = sync.sync_machines_from_jobs(spark, root, warehouse=str(tmp_path / "b"))
    expected = _duck(root, """
        SELECT clean_machine(machine) AS machine_id, min(machine) AS name, CAST(NULL AS VARCHAR) AS type,
               CAST(NULL AS VARCHAR) AS location, true AS is_active
        FROM joblog WHERE machine IS NOT NULL AND machine <> '' AND clean_machine(machine) IS NOT NULL
        GROUP BY 1""")
    assert sorted(rows_of(got.toPandas()), key=repr) == expected


def test_operator_dimension_newest_job_wins(spark, tmp_path):
    root = data_root("odd")
    got = sync.sync_operators_from_jobs(spark, root, warehouse=str(tmp_path / "c"))
    expected = _duck(root, """
        SELECT emp_id, operator_name, op_number, true AS is_active FROM joblog
        WHERE emp_id IS NOT NULL AND emp_id <> ''
        QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY start_time DESC NULLS LAST,
                                   operator_name DESC NULLS LAST, op_number DESC NULLS LAST) = 1""")
    assert sorted(rows_of(got.toPandas()), key=repr) == expected


def test_all_stages_counters(spark, tmp_path):
    root = data_root("sf0.01")
    stages = {r["stage"]: r for r in sync.sync_all_stages(spark, root, warehouse=str(tmp_path / "wh")).collect()}
    con = duck_for(root)
    con.execute(reference.macros())
    eq = con.execute("""SELECT count(*), count(*) FILTER (WHERE clean_machine(machine_number) IS NULL),
                        count(DISTINCT clean_machine(machine_number)) FROM equipment""").fetchall()[0]
    m = stages["machines"]
    assert (m["processed"], m["failed"], m["inserted"]) == eq
    ops = con.execute("""SELECT count(*), count(DISTINCT emp_id) FROM (SELECT DISTINCT emp_id, operator_name,
                         op_number FROM joblog WHERE emp_id IS NOT NULL AND emp_id <> '')""").fetchall()[0]
    o = stages["operators"]
    assert (o["processed"], o["inserted"], o["failed"]) == (ops[0], ops[1], 0)
    for r in stages.values():
        assert r["processed"] == r["inserted"] + r["updated"] + r["failed"]
        assert r["status"] == "completed" and r["overall"] == "success"


@pytest.mark.parametrize("job", ["detect_anomalies", "detect_anomalies_script"])
def test_anomaly_queries_flag_at_most_a_tenth(spark, job):
    root = data_root("sf0.01")
    out = getattr(analysis, job)(spark, root).toPandas()
    assert 0 < out["is_anomaly"].mean() <= 0.1
    assert out["anomaly_score"].between(0, 1, inclusive="right").all()
    cut = np.sort(out["anomaly_score"].to_numpy())[math.ceil(0.9 * len(out)) - 1]
    assert (out["is_anomaly"] == (out["anomaly_score"] > cut)).all()


def test_script_detector_refuses_too_few_rows(spark, tmp_path):
    from millwright.operators.model import InsufficientData

    log = read_table(spark, data_root("sf0.001"), "joblog").limit(40)
    log.write.parquet(str(tmp_path / "joblog.parquet"))
    with pytest.raises(InsufficientData):
        analysis.detect_anomalies_script(spark, str(tmp_path))


def test_actual_duration_keeps_fractions_of_a_second(spark):
    """One made-up job of 1.75 seconds, and one without an end."""
    names = JOBLOG_SCHEMA.fieldNames()
    start = dt.datetime(2024, 1, 1, 23, 59, 59, 500_000)
    rows = [dict(log_id=1, start_time=start, end_time=start + dt.timedelta(seconds=1.75)), dict(log_id=2, start_time=start)]
    got = guarded_ratios(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOBLOG_SCHEMA)).collect()
    assert {r["log_id"]: r["actual_duration"] for r in got} == {1: 1.75, 2: None}
