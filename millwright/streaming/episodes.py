"""Alert history kept current while the job log streams in.

The stored history says from which moment on each alert level of a machine
holds, future moments included: when the jobs behind an alert leave the
look-back, it ends without any new row.  A micro-batch works out again only
its own machines, and only the days on which its jobs count, so late rows
revise what was stored before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import alert_timeline as A
from millwright.operators import conform as C
from millwright.operators import merge as M
from millwright.plans.warehouse import SyncAudit, Warehouse
from millwright.schemas import JOB_KEY, JOBLOG_SCHEMA
from millwright.streaming.ingest import _already_done, _batch_id, _run, file_stream

CHANGES_SCHEMA = "machine_id string, at timestamp_ntz, alert_level string, start_month date, start_day date"


def _shifted(days: list[dt.date], first: int, last: int) -> list[dt.date]:
    """All dates from ``first`` to ``last`` days after one of ``days``."""
    numbers = {day.toordinal() + shift for day in days for shift in range(first, last + 1)}
    return [dt.date.fromordinal(n) for n in sorted(numbers) if 1 <= n <= dt.date.max.toordinal()]


def update_episodes(wh: Warehouse, batch: DataFrame, sync_id: str, days: int = 7, min_jobs: int = 3) -> None:
    """Fold one micro-batch of raw job-log rows into the alert history.

    The newest ``log_id`` of a job counts.  A batch that was completed before
    is skipped, and one that stopped halfway gives the same result again.
    """
    if _already_done(wh, sync_id):
        return
    spark = wh.spark
    audit = SyncAudit("alert_history", "joblog", sync_id=sync_id)
    accepted = C.conform_rows(C.distinct_log(M.spread(batch, "log_id"))).filter(F.col("reject_reason").isNull())
    jobs = M.with_partitions(accepted.select(*JOB_KEY, "log_id", "maintenance_time", "running_time", "job_duration"))
    jobs = spark.read.schema(jobs.schema).parquet(wh.stage("history_batch", jobs))
    started = [row[0] for row in jobs.select("start_day").distinct().collect()]
    if started:
        stored = wh.read_state("history_jobs", jobs.schema)
        wh.publish_state("history_jobs", M.merge_latest(stored.filter(F.col("start_day").isin(started)), jobs, list(JOB_KEY), "log_id"))
        machines = jobs.select("machine_id").distinct()
        counting = _shifted(started, 0, days)
        near = wh.read_state("history_jobs", jobs.schema).filter(F.col("start_day").isin(_shifted(counting, -days, 0)))
        near = M.spread(near, "machine_id", "start_time").join(machines, "machine_id", "left_semi")
        fresh = M.with_partitions(A.alert_changes(near, days, min_jobs), "at")
        others = _changes(wh).join(machines, "machine_id", "left_anti")
        wh.publish_state("alert_changes", fresh.unionByName(others).filter(F.col("start_day").isin(counting)))
    audit.processed = batch.select("log_id").distinct().count()
    audit.updated = jobs.count()
    audit.failed = audit.processed - audit.updated
    audit.finish()
    wh.log_sync(audit)


def stream_alert_history(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_trigger: int = 100,
    available_now: bool = True,
    name: str = "alert_history",
):
    """Stream job-log files from ``landing`` and keep the alert history current."""
    rows = file_stream(spark, landing, JOBLOG_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_episodes(wh, batch, _batch_id(name, batch_id))

    return _run(rows.writeStream.foreachBatch(handle), checkpoint, name, available_now)


def _changes(wh: Warehouse) -> DataFrame:
    return wh.read_state("alert_changes", CHANGES_SCHEMA)


def alert_history(wh: Warehouse, as_of) -> DataFrame:
    """Every alert up to ``as_of``, with its level, when it was raised and when it ended."""
    return A.alert_episodes(_changes(wh), as_of)
