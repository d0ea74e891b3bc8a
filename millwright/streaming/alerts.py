"""Live maintenance alerts kept current while the job log streams in.

Each micro-batch updates a versioned fact state (newest ``log_id`` per job
key, partitioned by start month) and then judges every machine over the days of
the look-back.  So a late row revises its machine's alert, and an alert ends
once its jobs have left the look-back.  The alert table holds one row per
alerting machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.operators import conform as C
from millwright.operators import merge as M
from millwright.operators.reports import alert_statistics
from millwright.plans.warehouse import SyncAudit, Warehouse
from millwright.schemas import JOB_KEY, JOBLOG_SCHEMA
from millwright.streaming.ingest import _already_done, _batch_id, _run, file_stream

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("alert_level", T.StringType()),
        T.StructField("recent_jobs", T.LongType()),
        T.StructField("avg_maintenance_seconds", T.DoubleType()),
        T.StructField("avg_efficiency", T.DoubleType()),
    ]
)


def alert_levels(facts: DataFrame, as_of, days: int = 7, min_jobs: int = 3) -> DataFrame:
    """Alert level per machine over conformed facts started in the look-back."""
    return alert_statistics(facts, as_of, days, min_jobs).select(
        "machine_id",
        "alert_level",
        "recent_jobs",
        F.col("_m").cast("double").alias("avg_maintenance_seconds"),
        F.col("_e").alias("avg_efficiency"),
    )


def update_alerts(wh: Warehouse, batch: DataFrame, sync_id: str, as_of, days: int = 7, min_jobs: int = 3) -> None:
    """Fold one micro-batch of raw job-log rows into the fact state and
    refresh the alert table."""
    spark = wh.spark
    if _already_done(wh, sync_id):
        return
    audit = SyncAudit("alerts", "joblog", sync_id=sync_id)
    conformed = C.conform_rows(C.distinct_log(batch))
    accepted = conformed.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "_raw_machine", "_raw_state"
    )
    accepted = spark.read.parquet(wh.stage("alert_batch", M.with_partitions(accepted)))
    touched_days = sorted(r[0] for r in accepted.select("start_day").distinct().collect())
    if touched_days:
        state = wh.read_state("alert_facts", accepted.schema).filter(F.col("start_day").isin(touched_days))
        newest = M.merge_latest(state, accepted, list(JOB_KEY), "log_id")
        wh.publish_state("alert_facts", newest)
    facts = wh.read_state("alert_facts", accepted.schema)
    fresh = spark.read.schema(ALERTS_SCHEMA).parquet(wh.stage("machine_alerts", alert_levels(facts, as_of, days, min_jobs)))
    fresh.write.mode("overwrite").parquet(wh.path("machine_alerts"))
    audit.processed = batch.select("log_id").distinct().count()
    audit.updated = accepted.count()
    audit.failed = audit.processed - audit.updated
    audit.finish()
    wh.log_sync(audit)


def stream_machine_alerts(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    as_of,
    files_per_trigger: int = 100,
    available_now: bool = True,
    name: str = "machine_alerts",
):
    """Stream job-log files from ``landing`` and keep ``machine_alerts`` current.

    ``as_of`` is a fixed time, or a function that returns the time at which a
    batch is judged (``datetime.now`` for a live feed).
    """
    rows = file_stream(spark, landing, JOBLOG_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_alerts(wh, batch, _batch_id(name, batch_id), as_of() if callable(as_of) else as_of)

    return _run(rows.writeStream.foreachBatch(handle), checkpoint, name, available_now)


def machine_alerts(wh: Warehouse) -> DataFrame:
    return wh.read_state("machine_alerts", ALERTS_SCHEMA)
