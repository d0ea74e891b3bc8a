"""Syncs that stop halfway, resume with other settings or see corrected rows lose nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millwright.functions.cleaning import truncated_number
from millwright.operators import features
from millwright.operators.merge import replace_downtime, with_partitions
from millwright.plans import sync
from millwright.plans.warehouse import Warehouse
from millwright.schemas import JOB_BUSINESS_COLUMNS, JOB_RECORDS_SCHEMA, JOBLOG_SCHEMA
from tests.conftest import rows_of

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def log(spark, *rows):
    """Made-up job-log rows: (log_id, days after T0, setup seconds)."""
    names = JOBLOG_SCHEMA.fieldNames()
    full = [
        dict(log_id=i, machine="0007", job_number=f"J{days}", state="CLOSED", start_time=T0 + dt.timedelta(days=days),
             end_time=T0 + dt.timedelta(days=days, hours=1), running_time=3000, setup_time=setup)
        for i, days, setup in rows
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], JOBLOG_SCHEMA)


def content(wh):
    facts = sorted(rows_of(wh.facts().select(*JOB_BUSINESS_COLUMNS).toPandas()), key=repr)
    return facts, sorted((r["duration"], r["start_day"]) for r in wh.read("downtime_records").collect())


@pytest.mark.parametrize("table", ["downtime_records", "job_records"])
def test_a_sync_that_stops_while_publishing_is_made_good(spark, tmp_path, monkeypatch, table):
    rows = log(spark, (1, 0, 60), (2, 1, 50), (3, 2, 40))
    clean = sync.open_warehouse(spark, str(tmp_path / "clean"))
    sync.sync_jobs(clean, rows)
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    publish = Warehouse.publish_partitions

    def stop(self, name, rows, **options):
        if name == table:
            # only the newest day gets through before the stop
            publish(self, name, rows.filter(F.col("start_day") == F.lit((T0 + dt.timedelta(days=2)).date())), **options)
            raise RuntimeError("stopped")
        publish(self, name, rows, **options)

    monkeypatch.setattr(Warehouse, "publish_partitions", stop)
    with pytest.raises(RuntimeError):
        sync.sync_jobs(wh, rows)
    monkeypatch.undo()
    sync.sync_jobs(wh, rows)
    assert content(wh) == content(clean)
    assert wh.unfinished_marks() == []


def test_backfill_resumes_with_another_batch_size_and_takes_new_rows(spark, tmp_path, monkeypatch):
    first = log(spark, *[(i, i, 60) for i in range(8)])
    clean = sync.open_warehouse(spark, str(tmp_path / "clean"))
    sync.sync_jobs(clean, first.union(log(spark, (8, 8, 60), (9, 9, 60))))
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    merge, calls = sync.merge_batch, []

    def stop(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(*args, **options)

    monkeypatch.setattr(sync, "merge_batch", stop)
    with pytest.raises(RuntimeError):
        sync.backfill(wh, first, batch_size=3)
    monkeypatch.undo()
    assert sync.backfill(wh, first, batch_size=7).collect()[0]["processed"] == 8
    assert sync.backfill(wh, first.union(log(spark, (8, 8, 60), (9, 9, 60))), batch_size=5).collect()[0]["processed"] == 10
    assert content(wh) == content(clean)


def test_backfill_of_a_log_that_was_empty_at_first(spark, tmp_path):
    rows = log(spark, *[(i, i, 60) for i in range(7)])
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    assert sync.backfill(wh, rows.limit(0), batch_size=3).collect()[0].asDict() == {"batches": 1, "processed": 0, "inserted": 0, "updated": 0, "failed": 0}
    assert sync.backfill(wh, rows, batch_size=3).collect()[0]["processed"] == 7
    clean = sync.open_warehouse(spark, str(tmp_path / "clean"))
    sync.sync_jobs(clean, rows)
    assert content(wh) == content(clean)


def test_backfill_counts_copies_across_batches_once(spark, tmp_path):
    """Seven copies of one row fill one batch of five and start the next."""
    rows = log(spark, (1, 0, 60), (2, 1, 60), *[(3, 2, 60)] * 7, (4, 3, 60))
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    total = sync.backfill(wh, rows, batch_size=5).collect()[0]
    assert (total["batches"], total["processed"], total["inserted"]) == (3, 10, 4)


def test_a_later_start_date_does_not_hide_a_stopped_sync(spark, tmp_path, monkeypatch):
    rows = log(spark, *[(i, i, 60) for i in range(5)])
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    sync.sync_jobs(wh, rows.filter("log_id = 0"))
    monkeypatch.setattr(sync, "merge_batch", lambda *args, **options: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        sync.sync_jobs(wh, rows)
    monkeypatch.undo()
    sync.sync_jobs(wh, rows, start_date=str(T0 + dt.timedelta(days=4)))
    assert wh.facts().count() == 2 and len(wh.unfinished_marks()) == 1
    sync.sync_jobs(wh, rows)
    assert wh.facts().count() == 5 and wh.unfinished_marks() == []


def test_a_finished_sync_leaves_no_staged_files(spark, tmp_path):
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    sync.sync_jobs(wh, log(spark, (1, 0, 60), (2, 1, 50)))
    assert list((tmp_path / "wh" / "_staging").iterdir()) == []


def test_a_day_whose_only_downtime_becomes_zero_keeps_none(spark, tmp_path):
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    sync.sync_jobs(wh, log(spark, (1, 0, 60), (2, 1, 50)))
    sync.sync_jobs(wh, log(spark, (3, 0, 0)), start_date="2000-01-01 00:00:00")
    assert [r["duration"] for r in wh.read("downtime_records").collect()] == [50]


def test_one_machine_can_be_synced_without_hiding_others(spark, tmp_path):
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    rows = log(spark, (1, 0, 60)).union(log(spark, (2, 1, 50)).withColumn("machine", F.lit("0008")))
    sync.sync_jobs(wh, rows, machine="0008", incremental=False)
    assert wh.facts().count() == 1
    sync.sync_jobs(wh, rows)
    assert wh.facts().count() == 2


def test_rewriting_a_month_leaves_only_the_new_rows(spark, tmp_path):
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    names = JOB_RECORDS_SCHEMA.fieldNames()
    facts = [dict(id=str(d), machine_id="0007", job_number="J", state="CLOSED", start_time=T0 + dt.timedelta(days=d)) for d in (0, 1, 40)]
    table = with_partitions(spark.createDataFrame([tuple(r.get(n) for n in names) for r in facts], JOB_RECORDS_SCHEMA))
    wh.replace_months("job_records", table)
    wh.replace_months("job_records", table.filter("id = '0'"))
    assert sorted(r["id"] for r in wh.facts().collect()) == ["0", "40"]


def test_a_repeated_run_replaces_its_rejects(spark, tmp_path):
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    rejects = spark.sql("select 1L log_id, 'no state' reject_reason, 'x' machine, cast(null as string) state")
    for run in ("a", "a", "b"):
        wh.quarantine(rejects, run)
    assert (wh.read_rejects("a").count(), wh.read_rejects("b").count()) == (1, 1)


def test_whole_numbers_convert_exactly(spark):
    texts = ["9007199254740993", "9223372036854775807", "9223372036854775808", "-12.7", ".5", "1e3", "1e30", "x", " 7. ", "9007199254740993e0", "-9.223372036854775808e18", "12." + "9" * 30, "5e-1", "1e999999999", "1d"]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(truncated_number("t").alias("n")).collect()
    assert [r["n"] for r in out] == [9007199254740993, 9223372036854775807, None, -12, 0, 1000, None, None, 7, 9007199254740993, -(2**63), 12, 0, None, None]


def test_moving_means_leave_missing_values_out(spark):
    rows = spark.createDataFrame(
        [("m", T0 + dt.timedelta(hours=h), "j", str(h), v) for h, v in enumerate([10.0, None, 20.0])],
        "machine_id string, start_time timestamp_ntz, job_number string, id string, v double",
    )
    out = features.rolling_means(rows, {"mean": "v"}).orderBy("start_time").collect()
    assert [r["mean"] for r in out] == [10, 10, 15]


def test_a_repair_that_stops_loses_no_job_and_leaves_no_old_downtime(spark, tmp_path, monkeypatch):
    names = JOB_RECORDS_SCHEMA.fieldNames()
    base = dict(machine_id="0007", state="CLOSED", job_number="J", job_duration=1, setup_time=60)
    rows = [base | dict(id=f"{day}-{n}", start_time=T0 + dt.timedelta(days=day), running_time=n, created_at=T0 + dt.timedelta(hours=n), updated_at=T0 + dt.timedelta(hours=n)) for day in range(3) for n in range(2)]
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    wh.store_facts(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_RECORDS_SCHEMA))
    wh.publish_partitions("downtime_records", replace_downtime(wh.read("downtime_records"), wh.facts(), F.lit(T0)))
    publish = Warehouse.publish_partitions

    def stop(self, name, rows, **options):
        if name == "job_records":
            # Only one day gets through, and another one is lost.
            publish(self, name, rows.filter(F.col("start_day") == F.lit(T0.date())), **options)
            self._empty_days(name, [(T0 + dt.timedelta(days=1)).date()])
            raise RuntimeError("stopped")
        publish(self, name, rows, **options)

    monkeypatch.setattr(Warehouse, "publish_partitions", stop)
    with pytest.raises(RuntimeError):
        sync.repair_facts(wh)
    monkeypatch.undo()
    # A sync in between adds a job, which the next repair keeps.
    sync.sync_jobs(wh, log(spark, (9, 5, 60)))
    for _ in range(2):
        sync.repair_facts(wh)
        facts = {r["id"]: r["running_time"] for r in wh.facts().where("job_number = 'J'").collect()}
        assert facts == {"0-0": 1, "1-0": 1, "2-0": 1} and wh.facts().count() == 4
        assert {r["job_id"] for r in wh.read("downtime_records").collect()} == {r["id"] for r in wh.facts().collect()}


def test_an_outside_fact_table_is_stored_without_a_staged_copy(spark, tmp_path):
    names = JOB_RECORDS_SCHEMA.fieldNames()
    row = dict(id="a", machine_id="0007", job_number="J", state="CLOSED", start_time=T0)
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    sync.adopt_facts(wh, spark.createDataFrame([tuple(row.get(n) for n in names)], JOB_RECORDS_SCHEMA))
    assert wh.facts().count() == 1 and not (tmp_path / "wh" / "_staging").exists()


def test_a_backfill_merges_many_batches_at_once_and_counts_each_in_turn(spark, tmp_path, monkeypatch):
    """The made-up log opens jobs in one batch and corrects them in later ones; one job is stored twice."""
    names = JOB_RECORDS_SCHEMA.fieldNames()
    stored = [dict(id=i, machine_id="0007", job_number=f"J{day}", state="OPENED", start_time=T0 + dt.timedelta(days=day)) for i, day in (("a", 1), ("b", 2), ("c", 2))]
    facts = spark.createDataFrame([tuple(r.get(n) for n in names) for r in stored], JOB_RECORDS_SCHEMA)
    rows = log(spark, *[(i, i % 5, 10 + i) for i in range(12)], *[(12, 2, 5)] * 4, (13, 7, 5))
    rows = rows.withColumn("state", F.when(F.col("log_id") == 6, F.lit(None)).otherwise(F.col("state")))
    rows = rows.withColumns({"emp_id": F.lit("E1"), "operator_name": F.concat(F.lit("N"), F.col("log_id").cast("string"))})
    merge, results = sync.merge_batch, []
    for growth in (1, 100):
        calls = []
        monkeypatch.setattr(sync, "MERGE_GROWTH", growth)
        monkeypatch.setattr(sync, "merge_batch", lambda *args, **options: (calls.append(1), merge(*args, **options)))
        wh = sync.open_warehouse(spark, str(tmp_path / str(growth)))
        sync.adopt_facts(wh, facts)
        sync.backfill(wh, rows, batch_size=5)
        logs = wh.read("sync_logs").select("sync_id", "records_processed", "records_inserted", "records_updated", "records_failed")
        rejects = spark.read.parquet(wh.path("rejected_jobs")).select("run_id", "log_id")
        operators = wh.read("operators").select("emp_id", "operator_name")
        results.append((content(wh), *[sorted(map(tuple, df.collect())) for df in (logs, rejects, operators)]))
        assert len(calls) == {1: 4, 100: 2}[growth]
    assert results[0] == results[1]
    assert len(results[1][1]) == 4 and results[1][3] == [("E1", "N4")]
