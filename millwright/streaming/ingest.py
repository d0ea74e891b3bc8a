"""Structured Streaming ingest into the warehouse.

Sources are folders of files (export files from the line-side collector,
or job-log extracts) read with the file source; each micro-batch is merged
with ``foreachBatch``.  Progress lives in the query's checkpoint, and every
micro-batch writes one audit row whose ``sync_id`` is derived from the
query name and batch id.  A batch that is replayed after a failure finds
its completed audit row and is skipped; a batch that failed half-way is
merged again, which is harmless because every merge keeps the newest
version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions.metrics import ts_literal
from millwright.operators import conform as C
from millwright.operators import merge as M
from millwright.plans.sync import merge_batch
from millwright.plans.warehouse import SyncAudit, Warehouse
from millwright.schemas import EXPORT_SCHEMA, JOB_BUSINESS_COLUMNS, JOB_KEY, JOBLOG_SCHEMA
from millwright.sources.tables import stored_files

# A backlog of any length is drained in about so many micro-batches at most.
MICRO_BATCHES = 8


def _already_done(wh: Warehouse, sync_id: str) -> bool:
    done = wh.read("sync_logs").filter((F.col("sync_id") == sync_id) & (F.col("status") == "completed"))
    return done.limit(1).count() > 0


def _batch_id(name: str, batch_id: int) -> str:
    return f"{name}:{batch_id:09d}"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    """Files of ``folder`` in arrival (modification time) order.

    A micro-batch takes ``files_per_trigger`` files, or more if that many
    would need over ``MICRO_BATCHES`` micro-batches for the files in place:
    every merge has a fixed cost, so a long backlog needs larger ones.
    """
    files_per_trigger = max(files_per_trigger, -(-stored_files(spark, folder) // MICRO_BATCHES))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _run(query_builder, checkpoint: str, name: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return q


# ------------------------------------------------------------------- export


def export_state_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], EXPORT_SCHEMA)
    rows = M.with_partitions(C.conform_export_lines(empty))
    return rows.schema


def merge_export_batch(wh: Warehouse, lines: DataFrame, sync_id: str, state_name: str = "export_jobs") -> None:
    """Merge one micro-batch of export lines: keep the newest line per job
    key in the export state, then upsert the winners into ``job_records``."""
    spark = wh.spark
    if _already_done(wh, sync_id):
        return
    audit = SyncAudit("jobs", "joblog_export", sync_id=sync_id)
    load_time = ts_literal(audit.start_time)
    # The files of a batch are opened once: their lines are counted while they are conformed.
    seen = Observation()
    distinct = C.distinct_lines(lines).observe(seen, F.count(F.lit(1)).alias("lines"))
    conformed = M.with_partitions(C.conform_export_lines(distinct))
    conformed = spark.read.parquet(wh.stage("export_batch", conformed))
    days = sorted(r[0] for r in conformed.select("start_day").distinct().collect() if r[0] is not None)
    total = seen.get["lines"]
    if days:
        schema = conformed.schema
        state = wh.read_state(state_name, schema).filter(F.col("start_day").isin(days))
        newest = M.merge_latest(state, conformed, list(JOB_KEY), "line_id")
        staged = wh.publish_state(state_name, newest)
        # upsert this batch's winning lines into the fact table
        batch_keys = conformed.select(*[F.col(c).alias(f"_b_{c}") for c in (*JOB_KEY, "line_id")])
        same = [staged[c].eqNullSafe(batch_keys[f"_b_{c}"]) for c in (*JOB_KEY, "line_id")]
        winners = staged.join(batch_keys, same, "left_semi")
        batch = winners.select(*JOB_BUSINESS_COLUMNS, F.lit(1).cast("long").alias("_versions"))
        target = wh.read("job_records").filter(F.col("start_day").isin(days))
        resolved = spark.read.parquet(wh.stage("resolved_jobs", M.resolve_jobs(target, batch, load_time, conformed)))
        counts = M.action_counts(M.batch_actions(resolved)).collect()[0]
        wh.store_facts(M.merged_rows(resolved).drop("_touched"), staged_input=True, grouped=True)
        audit.inserted = int(counts["inserted_keys"])
        audit.failed = int(counts["failed_rows"])
    audit.processed = int(total)
    # Lines without a usable key never reached the merge.
    audit.failed += audit.processed - conformed.count()
    audit.updated = audit.processed - audit.inserted - audit.failed
    audit.finish()
    wh.log_sync(audit)


def ingest_export_stream(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_trigger: int = 100,
    available_now: bool = True,
    name: str = "export_ingest",
):
    """Stream export files from ``landing`` into the warehouse.

    With ``available_now`` the query drains what has arrived and stops;
    rerunning it with the same checkpoint resumes after the last committed
    file.  A file delivered twice repeats its lines, which changes nothing.
    """
    lines = file_stream(spark, landing, EXPORT_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_export_batch(wh, batch, _batch_id(name, batch_id))

    return _run(lines.writeStream.foreachBatch(handle), checkpoint, name, available_now)


def export_jobs(wh: Warehouse) -> DataFrame:
    """The conformed export rows (newest line per key), without helpers."""
    return wh.read_state("export_jobs", export_state_schema(wh.spark)).select(*JOB_BUSINESS_COLUMNS)


# ------------------------------------------------------------------ job log


def sync_joblog_stream(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_trigger: int = 100,
    available_now: bool = True,
    name: str = "joblog_sync",
    on_batch=None,
):
    """Stream job-log extracts (files in ``log_id`` order) into the fact
    table: each micro-batch is one incremental merge, so an OPENED row is
    later overwritten by its CLOSED row.  ``on_batch(wh, rows, batch_id)``
    runs after each merged batch."""
    rows = file_stream(spark, landing, JOBLOG_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sync_id = _batch_id(name, batch_id)
        if _already_done(wh, sync_id):
            return
        audit = SyncAudit("jobs", "joblog", sync_id=sync_id)
        merge_batch(wh, C.distinct_log(batch), audit)
        if on_batch is not None:
            on_batch(wh, batch, batch_id)
        audit.finish()
        wh.log_sync(audit)

    return _run(rows.writeStream.foreachBatch(handle), checkpoint, name, available_now)
