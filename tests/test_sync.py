"""Warehouse sync properties: reruns, splits, counters, failures, downtime."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millwright.operators import merge
from millwright.plans import sync
from millwright.plans.warehouse import SyncAudit
from millwright.schemas import JOB_BUSINESS_COLUMNS, JOB_RECORDS_SCHEMA, JOBLOG_SCHEMA
from millwright.sources.tables import read_table
from tests.conftest import data_root, rows_of

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def business(df):
    return sorted(rows_of(df.select(*JOB_BUSINESS_COLUMNS).toPandas()), key=repr)


def counters_add_up(wh):
    logs = wh.read("sync_logs").collect()
    assert logs
    for r in logs:
        assert r["records_processed"] == r["records_inserted"] + r["records_updated"] + r["records_failed"]


def test_full_load_then_rerun_changes_no_business_column(spark, tmp_path):
    root = data_root("sf0.001")
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    log = read_table(spark, root, "joblog")
    sync.sync_jobs(wh, log)
    first = business(wh.facts())
    sync.sync_jobs(wh, log, start_date="2000-01-01 00:00:00")
    assert business(wh.facts()) == first
    counters_add_up(wh)
    # one row per key, every accepted key loaded
    keys = wh.facts().groupBy("job_number", "machine_id", "start_time").count()
    assert keys.filter("count > 1").count() == 0


def test_split_load_equals_full_load(spark, tmp_path):
    root = data_root("sf0.001")
    log = read_table(spark, root, "joblog")
    full = sync.open_warehouse(spark, str(tmp_path / "full"))
    sync.sync_jobs(full, log)
    parts = sync.open_warehouse(spark, str(tmp_path / "parts"))
    middle = log.agg(F.percentile_approx("log_id", 0.5)).collect()[0][0]
    sync.sync_jobs(parts, log.filter(F.col("log_id") <= middle))
    sync.sync_jobs(parts, log, start_date="2000-01-01 00:00:00")
    assert business(parts.facts()) == business(full.facts())


def test_key_matching_two_target_rows_fails_and_stays(spark, tmp_path):
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    names = JOB_RECORDS_SCHEMA.fieldNames()

    def fact(id_, parts):
        r = dict(id=id_, machine_id="0007", job_number="J1", state="CLOSED", start_time=T0,
                 parts_produced=parts, created_at=T0, updated_at=T0, synced_at=T0)
        return tuple(r.get(n) for n in names)

    # made-up target with one key loaded twice
    sync.adopt_facts(wh, spark.createDataFrame([fact("a", 1), fact("b", 2)], JOB_RECORDS_SCHEMA))
    log_names = JOBLOG_SCHEMA.fieldNames()
    row = dict(log_id=1, machine="0007", job_number="J1", state="CLOSED", start_time=T0, parts_produced=9)
    audit = sync.sync_jobs(wh, spark.createDataFrame([tuple(row.get(n) for n in log_names)], JOBLOG_SCHEMA))
    assert (audit.processed, audit.inserted, audit.updated, audit.failed) == (1, 0, 0, 1)
    assert sorted(r["parts_produced"] for r in wh.facts().collect()) == [1, 2]


def test_category_corrected_to_zero_loses_its_downtime_row(spark, tmp_path):
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    names = JOBLOG_SCHEMA.fieldNames()
    base = dict(machine="0007", job_number="J1", state="CLOSED", start_time=T0,
                end_time=T0 + dt.timedelta(hours=1), running_time=3000)
    first = dict(base, log_id=1, setup_time=60, idle_time=30)
    sync.sync_jobs(wh, spark.createDataFrame([tuple(first.get(n) for n in names)], JOBLOG_SCHEMA))
    assert sorted(r["downtime_type"] for r in wh.read("downtime_records").collect()) == ["idle_time", "setup_time"]
    fixed = dict(base, log_id=2, setup_time=0, idle_time=30)
    audit = sync.sync_jobs(
        wh, spark.createDataFrame([tuple(fixed.get(n) for n in names)], JOBLOG_SCHEMA), start_date=T0
    )
    assert (audit.inserted, audit.updated) == (0, 1)
    assert [r["downtime_type"] for r in wh.read("downtime_records").collect()] == ["idle_time"]
    assert wh.read("machines").select("machine_id").collect()[0][0] == "0007"


def test_backfill_resumes_after_completed_batches(spark, tmp_path):
    root = data_root("sf0.001")
    log = read_table(spark, root, "joblog")
    whole = sync.open_warehouse(spark, str(tmp_path / "whole"))
    once = sync.backfill(whole, log, batch_size=300).collect()[0]
    resumed = sync.open_warehouse(spark, str(tmp_path / "resumed"))
    plan = sync.batch_plan(log, 300)
    assert plan.agg(F.sum("_copies")).collect()[0][0] == log.count()
    # run the first batch alone, as if the job had stopped after it
    first = log.join(plan.filter("batch_no = 0").select("log_id", "_copies"), "log_id").dropDuplicates(["log_id"])
    audit = SyncAudit("jobs", "joblog", sync_id="backfill:000000")
    sync.merge_batch(resumed, first, audit, weight_col="_copies")
    resumed.log_sync(audit.finish())
    again = sync.backfill(resumed, log, batch_size=300).collect()[0]
    assert again.asDict() == once.asDict()
    assert once["processed"] == log.count()
    assert once["batches"] == log.count() // 300 + 1
    counters_add_up(resumed)


def test_dimension_syncs(spark, tmp_path):
    root = data_root("sf0.001")
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    eq = read_table(spark, root, "equipment")
    audit = sync.sync_machines(wh, eq, read_table(spark, root, "joblog"))
    assert audit.status == "completed"
    assert audit.processed == eq.count() == audit.inserted + audit.updated + audit.failed
    assert wh.read("machines").filter("machine_id LIKE '%achine%'").count() == 0
    again = sync.sync_machines(wh, eq, read_table(spark, root, "joblog"))
    assert again.inserted == 0
    ops = sync.sync_operators(wh, read_table(spark, root, "joblog"))
    assert ops.processed == ops.inserted + ops.updated and ops.failed == 0


LATEST_SQL = """
SELECT * FROM accepted_log()
QUALIFY row_number() OVER (PARTITION BY job_number, machine_id, start_time ORDER BY log_id DESC) = 1
"""


def _expected_business(con, sql):
    from millwright.plans import sql as reference

    con.execute(reference.macros())
    df = con.execute(sql).df()
    return sorted(rows_of(df[list(JOB_BUSINESS_COLUMNS)]), key=repr)


def test_full_load_matches_latest_versions(spark, tmp_path):
    from tests.conftest import duck_for

    root = data_root("sf0.01")
    facts = sync.full_job_load(spark, root, warehouse=str(tmp_path / "wh"))
    assert business(facts) == _expected_business(duck_for(root), LATEST_SQL)


def test_incremental_sync_matches_merge_semantics(spark, tmp_path):
    from tests.conftest import duck_for

    root = data_root("sf0.01")
    facts = sync.incremental_job_sync(spark, root, warehouse=str(tmp_path / "wh"))
    expected_sql = f"""
    WITH b AS ({LATEST_SQL.replace("accepted_log()",
        "accepted_log() WHERE start_time >= (SELECT max(start_time) FROM job_records)")}),
    n AS (SELECT job_number, machine_id, start_time, count(*) AS n FROM job_records GROUP BY ALL),
    bn AS (SELECT b.*, n.n FROM b LEFT JOIN n ON b.job_number IS NOT DISTINCT FROM n.job_number
           AND b.machine_id = n.machine_id AND b.start_time = n.start_time),
    kept AS (
      SELECT t.* FROM job_records t
      WHERE NOT EXISTS (SELECT 1 FROM bn WHERE bn.n = 1 AND bn.job_number IS NOT DISTINCT FROM t.job_number
                        AND bn.machine_id = t.machine_id AND bn.start_time = t.start_time)
    )
    SELECT machine_id, job_number, part_number, state, start_time, end_time, emp_id, operator_name, op_number,
           parts_produced, job_duration, running_time, setup_time, waiting_setup_time, not_feeding_time,
           adjustment_time, dressing_time, tooling_time, engineering_time, maintenance_time, buy_in_time,
           break_shift_change_time, idle_time FROM kept
    UNION ALL
    SELECT machine_id, job_number, part_number, state, start_time, end_time, emp_id, operator_name, op_number,
           parts_produced, job_duration, running_time, setup_time, waiting_setup_time, not_feeding_time,
           adjustment_time, dressing_time, tooling_time, engineering_time, maintenance_time, buy_in_time,
           break_shift_change_time, idle_time FROM bn WHERE n IS NULL OR n = 1
    """
    assert business(facts) == _expected_business(duck_for(root), expected_sql)


def test_merged_jobs_stay_grouped_by_day(spark):
    # Made-up jobs: ten days with forty jobs each, of which every second one is stored.
    known = {"id": "string(id)", "machine_id": "'0007'", "job_number": "string(id)", "start_time": "timestamp_ntz '2024-01-10 08:00:00' + make_dt_interval(int(id % 10))"}
    columns = [f"cast({known.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in JOB_RECORDS_SCHEMA]
    jobs = spark.range(400).selectExpr(*columns)
    batch = jobs.select(*JOB_BUSINESS_COLUMNS, F.lit(1).alias("_versions"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        merged = merge.merged_rows(merge.resolve_jobs(jobs.filter("id < 200"), batch, F.lit(T0)))
        places = merged.select(merge.start_day().alias("day"), F.spark_partition_id().alias("place")).groupBy("day").agg(F.countDistinct("place").alias("n"), F.count("*").alias("jobs"))
        assert [(r["n"], r["jobs"]) for r in places.collect()] == [(1, 40)] * 10
    finally:
        spark.conf.set(coalesce, before)
    # A large day is split, but not the rows of one key.
    days = merge.with_partitions(jobs.unionAll(jobs))
    parts = merge.day_parts(days, days, "id", rows_each=20)
    assert parts.groupBy("start_day").agg(F.countDistinct("_part").alias("n")).filter("n not between 2 and 4").isEmpty()
    assert parts.groupBy("id").agg(F.countDistinct("_part").alias("n"), F.count("*").alias("rows")).filter("n != 1 or rows != 2").isEmpty()
