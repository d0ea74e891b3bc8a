"""Sync jobs: load the source job log and masters into the warehouse.

A job sync reads the batch with a pushed-down start-time filter, conforms
it, quarantines rejects, reduces the batch to one row per job key, merges
it into the days it touches, replaces the downtime rows of every touched
job, inserts placeholder machines and operators first seen, and appends one
audit row.  The merge result is staged as a written table before anything
is published, so retries after an executor loss recompute nothing that was
already decided, and surrogate ids are hashes of the key.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.cleaning import clean_machine_id
from millwright.functions.metrics import ts_literal
from millwright.operators import conform as C
from millwright.operators import dimensions as D
from millwright.operators import merge as M
from millwright.plans.warehouse import SyncAudit, Warehouse, run_together
from millwright.schemas import FACT_COLUMNS
from millwright.sources import discovery
from millwright.sources.tables import read_table, scratch_dir, table_path

# How many times more batches each merge of a backfill takes than the one before.
MERGE_GROWTH = 100


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """The warehouse at ``location``, or a new one in the shared scratch folder."""
    wh = Warehouse(spark, location or scratch_dir(spark, "warehouse"))
    wh.create_tables()
    return wh


def adopt_facts(wh: Warehouse, facts: DataFrame) -> None:
    """Store an existing fact table, kept outside the warehouse, in its layout (by start month and day)."""
    wh.store_facts(facts, staged_input=True)


def high_water_mark(wh: Warehouse, lookback: int = 0):
    """Latest start time in the fact table minus ``lookback`` seconds, or None.

    The newest day partition is found from the folder listing, so only that
    day's files are read.
    """
    day = wh.latest_day()
    if day is None:
        return None
    row = wh.read("job_records").filter(F.col("start_day") == F.lit(day)).agg(F.max("start_time")).collect()[0][0]
    if row is None:
        return None
    return row - dt.timedelta(seconds=lookback)


def merge_batch(
    wh: Warehouse,
    rows: DataFrame,
    audit: SyncAudit | dict[int, SyncAudit],
    weight_col: str | None = None,
) -> None:
    """Merge distinct source rows (optionally weighted) into the warehouse.

    ``rows`` are raw job-log rows, one per ``log_id``; ``weight_col`` counts
    how many stored copies each stands for.  Updates ``audit``'s counters.

    ``audit`` may hold the audits of several batches by number: ``rows`` then
    have a ``batch_no``, with one row per ``log_id`` and batch, and batches go
    by increasing ``log_id``.  Tables and counters end as if the batches had
    been merged one after the other.
    """
    spark = wh.spark
    audits = audit if isinstance(audit, dict) else {0: audit}
    if not isinstance(audit, dict):
        rows = rows.withColumn("batch_no", F.lit(0).cast("long"))
    load_time = ts_literal(next(iter(audits.values())).start_time)
    conformed = C.conform_rows(rows, carry=("batch_no", weight_col) if weight_col else ("batch_no",))
    # Conform once into a written table; every later step reads that copy.
    conformed = spark.read.parquet(wh.stage("conformed", conformed))
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    rejected = F.col("reject_reason").isNotNull()
    stats = conformed.groupBy("batch_no").agg(
        F.sum(weight).alias("rows"),
        F.coalesce(F.sum(F.when(rejected, weight)), F.lit(0)).alias("rejected"),
        F.collect_set(F.when(~rejected, M.start_day())).alias("days"),
    ).collect()
    days = sorted({day for batch in stats for day in batch["days"]})
    runs = spark.createDataFrame([(number, a.sync_id) for number, a in audits.items()], "batch_no long, run_id string")
    wh.quarantine(
        conformed.filter(rejected).join(F.broadcast(runs), "batch_no").select(
            "run_id",
            "log_id",
            "reject_reason",
            F.col("_raw_machine").alias("machine"),
            F.col("_raw_state").alias("state"),
        )
    )

    accepted = conformed.filter(F.col("reject_reason").isNull())
    latest = M.latest_per_key(accepted, "log_id", weight_col, "batch_no")
    inserted, failed = {}, {}
    if days:
        target = wh.read("job_records").filter(F.col("start_day").isin(days))
        resolved = M.resolve_jobs(target, latest, load_time, accepted)
        staged_path = wh.stage("resolved_jobs", resolved)
        staged = spark.read.parquet(staged_path)
        merged = M.merged_rows(staged)
        counts = M.action_counts(M.batch_actions(staged), "_first_batch").collect()
        inserted = {r["_first_batch"]: r["inserted_keys"] for r in counts}
        failed = {r["_first_batch"]: r["failed_rows"] for r in counts}
        if len(audits) > 1 and any(failed.values()):
            failed = _failed_rows(staged, accepted, weight)

        touched = merged.filter("_touched").select(*FACT_COLUMNS)
        old_downtime = wh.read("downtime_records").filter(F.col("start_day").isin(days))
        first_load = old_downtime.isEmpty()
        new_downtime = M.job_downtime(touched, load_time) if first_load else M.replace_downtime(old_downtime, touched, load_time)
        # placeholder dimensions for ids first seen in this batch
        machines = D.infer_machines(touched, wh.read("machines"))
        operators = D.infer_operators(_first_batches(accepted) if len(audits) > 1 else accepted, wh.read("operators"), known_col="emp_id")
        # independent writes: each reads staged rows or a table it does not
        # write, so they run as concurrent jobs; facts come last because they
        # move the high-water mark
        run_together(
            lambda: wh.publish_partitions("downtime_records", new_downtime, staged_input=first_load, days=None if first_load else days, grouped=True),
            lambda: _insert_dimension(wh, "machines", machines, "machine_id", load_time),
            lambda: _insert_dimension(wh, "operators", operators, "emp_id", load_time),
        )
        wh.store_facts(merged.drop("_touched"), staged_input=True, grouped=True)

    for batch in stats:
        number, a = batch["batch_no"], audits[batch["batch_no"]]
        a.processed += int(batch["rows"])
        a.inserted += int(inserted.get(number, 0))
        a.failed += int(batch["rejected"]) + int(failed.get(number, 0))
        a.updated = a.processed - a.failed - a.inserted


def _failed_rows(resolved: DataFrame, accepted: DataFrame, weight) -> dict[int, int]:
    """Per batch, the rows of keys that match several stored jobs."""
    keys = resolved.filter(F.col("_action") == M.FAIL).select(*[F.col(c).alias(f"_f_{c}") for c in M.JOB_KEY])
    same = [accepted[c].eqNullSafe(keys[f"_f_{c}"]) for c in M.JOB_KEY]
    counts = accepted.join(keys, same, "left_semi").groupBy("batch_no").agg(F.sum(weight).alias("n"))
    return {r["batch_no"]: r["n"] for r in counts.collect()}


def _first_batches(accepted: DataFrame) -> DataFrame:
    """Each employee's rows of the first batch that has any: later batches find the employee known."""
    rows = accepted.select("emp_id", "start_time", "log_id", "operator_name", "op_number", "batch_no")
    return rows.join(rows.groupBy("emp_id").agg(F.min("batch_no").alias("batch_no")), ["emp_id", "batch_no"])


def _insert_dimension(wh: Warehouse, name: str, rows: DataFrame, key: str, load_time) -> None:
    out = rows.withColumn("id", M.key_id(key)).withColumn("created_at", load_time).withColumn(
        "updated_at", load_time
    )
    wh.append(name, out)


def sync_jobs(
    wh: Warehouse,
    joblog: DataFrame,
    start_date=None,
    lookback: int = 0,
    audit: SyncAudit | None = None,
    machine: str | None = None,
    incremental: bool = True,
) -> SyncAudit:
    """Incremental job sync: rows started at or after ``start_date``, else at
    or after the fact table's latest start minus ``lookback`` seconds.

    A sync that stopped halfway left its own mark; the next one starts there,
    so it loses nothing that was only partly published.  ``machine`` (a raw
    value of the log) limits the sync to one machine; ``incremental=False`` reads the whole
    log again, whatever is loaded.
    """
    audit = audit or SyncAudit("jobs", "joblog")
    mark = dt.datetime.fromisoformat(start_date) if isinstance(start_date, str) else start_date
    if mark is None and incremental:
        mark = high_water_mark(wh, lookback)
        for earlier in wh.unfinished_marks():
            mark = None if earlier is None or mark is None else min(mark, earlier)
    batch = joblog
    if mark is not None:
        batch = batch.filter(F.col("start_time") >= ts_literal(mark))
    if machine is not None:
        batch = batch.filter(F.col("machine") == machine)
    try:
        wh.begin_sync(audit.sync_id, mark, whole=machine is None)
        merge_batch(wh, C.distinct_log(batch), audit)
        audit.finish()
    except Exception as exc:  # the audit row records the failure
        audit.finish(error=f"{type(exc).__name__}: {exc}"[:2000])
        wh.log_sync(audit)
        raise
    wh.log_sync(audit)
    return audit


# ------------------------------------------------------------------ the jobs


def seeded_warehouse(spark: SparkSession, root: str, warehouse: str | None) -> Warehouse:
    """The warehouse at ``warehouse``; an empty fact table first adopts
    ``root``'s existing ``job_records``.

    A seed that was interrupted is repeated: it replaces the days it wrote.
    """
    wh = open_warehouse(spark, warehouse)
    begun, done = wh.exists("_seed/begun"), wh.exists("_seed/done")
    if (begun and not done) or wh.read("job_records").isEmpty():
        spark.range(1).write.mode("overwrite").parquet(wh.path("_seed/begun"))
        adopt_facts(wh, read_table(spark, root, "job_records"))
        spark.range(1).write.mode("overwrite").parquet(wh.path("_seed/done"))
        wh.drop_staged()
    return wh


def incremental_job_sync(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    start_date=None,
    lookback: int = 0,
    machine: str | None = None,
    incremental: bool = True,
) -> DataFrame:
    """Merge job-log rows started since the warehouse's high-water mark.

    The warehouse starts from ``root``'s ``job_records`` when it is empty.
    ``machine`` and ``incremental`` are those of ``sync_jobs``.  Returns the
    fact table afterwards.
    """
    wh = seeded_warehouse(spark, root, warehouse)
    sync_jobs(wh, read_table(spark, root, "joblog"), start_date, lookback, machine=machine, incremental=incremental)
    return wh.facts()


def job_resync(
    spark: SparkSession, root: str, warehouse: str | None = None, machine: str | None = None
) -> DataFrame:
    """Merge the complete job log, or one machine's part of it, into the filled warehouse."""
    return incremental_job_sync(spark, root, warehouse, machine=machine, incremental=False)


def full_job_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Initial load of the whole job log into an empty warehouse."""
    wh = open_warehouse(spark, warehouse)
    if wh.read("job_records").limit(1).count() > 0:
        raise ValueError(f"fact table at {wh.path('job_records')} is not empty")
    sync_jobs(wh, read_table(spark, root, "joblog"))
    return wh.facts()


def warehouse_write(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Create the typed tables and store ``root``'s fact rows by start month."""
    wh = open_warehouse(spark, warehouse)
    wh.replace_months("job_records", M.with_partitions(read_table(spark, root, "job_records").select(*FACT_COLUMNS)))
    wh.drop_staged()
    return wh.read("job_records").drop("start_day")


# ------------------------------------------------------------- dimensions


def sync_machines(
    wh: Warehouse, master: DataFrame | None, joblog: DataFrame | None, audit: SyncAudit | None = None
) -> SyncAudit:
    """Upsert machines from a machine master, or else from the job log's raw ids."""
    audit = audit or SyncAudit("machines", "equipment" if master is not None else "joblog")
    load_time = ts_literal(audit.start_time)
    try:
        if master is not None:
            batch = D.machines_from_master(master)
            mapped = discovery.column_mapping("machines", master.columns)["machine_id"]
            stats = master.agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(clean_machine_id(mapped).isNull()).alias("bad"),
            ).collect()[0]
            processed, failed = stats["n"], stats["bad"]
        else:
            batch = D.machines_from_jobs(joblog)
            raw = joblog.select("machine").filter(F.col("machine").isNotNull() & (F.col("machine") != ""))
            stats = raw.distinct().agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(clean_machine_id("machine").isNull()).alias("bad"),
            ).collect()[0]
            processed, failed = stats["n"], stats["bad"]
        rows, actions = M.merge_dimension(
            wh.read("machines"),
            batch,
            "machine_id",
            ("name", "type", "location"),
            load_time,
            {"is_active": F.lit(True)},
        )
        staged = wh.spark.read.parquet(wh.stage("machines", rows))
        inserted = _count_inserts(wh, actions)
        wh.replace_table("machines", staged)
        audit.processed, audit.failed, audit.inserted = int(processed), int(failed), int(inserted)
        audit.updated = audit.processed - audit.failed - audit.inserted
        audit.finish()
    except Exception as exc:  # the audit row records the failure
        audit.finish(error=f"{type(exc).__name__}: {exc}"[:2000])
        wh.log_sync(audit)
        raise
    wh.log_sync(audit)
    return audit


def _count_inserts(wh: Warehouse, actions: DataFrame) -> int:
    return int(actions.filter(F.col("_action") == M.INSERT).count())


def sync_operators(wh: Warehouse, joblog: DataFrame, audit: SyncAudit | None = None) -> SyncAudit:
    """Upsert operators from employees seen in the job log (newest job wins)."""
    audit = audit or SyncAudit("operators", "joblog")
    load_time = ts_literal(audit.start_time)
    try:
        seen = joblog.filter(F.col("emp_id").isNotNull() & (F.col("emp_id") != ""))
        processed = seen.select("emp_id", "operator_name", "op_number").distinct().count()
        rows, actions = M.merge_dimension(
            wh.read("operators"),
            D.operators_from_jobs(joblog),
            "emp_id",
            ("operator_name", "op_number"),
            load_time,
            {"is_active": F.lit(True)},
        )
        staged = wh.spark.read.parquet(wh.stage("operators", rows))
        inserted = _count_inserts(wh, actions)
        wh.replace_table("operators", staged)
        audit.processed, audit.inserted, audit.failed = int(processed), int(inserted), 0
        audit.updated = audit.processed - audit.inserted
        audit.finish()
    except Exception as exc:  # the audit row records the failure
        audit.finish(error=f"{type(exc).__name__}: {exc}"[:2000])
        wh.log_sync(audit)
        raise
    wh.log_sync(audit)
    return audit


def _machine_view(wh: Warehouse) -> DataFrame:
    return wh.read("machines").select("machine_id", "name", "type", "location", "is_active")


def sync_machines_from_equipment(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the machine dimension from the machine master (``equipment``)."""
    wh = open_warehouse(spark, warehouse)
    sync_machines(wh, read_table(spark, root, "equipment"), None)
    return _machine_view(wh)


def sync_machines_from_jobs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the machine dimension from the job log when there is no master."""
    wh = open_warehouse(spark, warehouse)
    sync_machines(wh, None, read_table(spark, root, "joblog"))
    return _machine_view(wh)


def sync_operators_from_jobs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the operator dimension from employees seen in the job log."""
    wh = open_warehouse(spark, warehouse)
    sync_operators(wh, read_table(spark, root, "joblog"))
    return wh.read("operators").select("emp_id", "operator_name", "op_number", "is_active")


def _machine_master(spark: SparkSession, root: str) -> DataFrame | None:
    """The source machine master chosen by table-name discovery, if any."""
    for name in discovery.TABLE_CANDIDATES["machines"]:
        if table_path(spark, root, name) is not None:
            return read_table(spark, root, name)
    return None


def sync_all_stages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Machines, operators, then incremental jobs; a failed stage does not
    stop later ones.  One row per stage with its audit counters."""
    wh = seeded_warehouse(spark, root, warehouse)
    joblog = read_table(spark, root, "joblog")
    master = _machine_master(spark, root)
    audits = [
        SyncAudit("machines", "equipment" if master is not None else "joblog"),
        SyncAudit("operators", "joblog"),
        SyncAudit("jobs", "joblog"),
    ]
    for audit, stage in zip(
        audits,
        (
            lambda a: sync_machines(wh, master, joblog, a),
            lambda a: sync_operators(wh, joblog, a),
            lambda a: sync_jobs(wh, joblog, audit=a),
        ),
        strict=True,
    ):
        try:
            stage(audit)
        except Exception:
            pass  # recorded in the stage's audit row; later stages still report
    overall = "success" if all(a.status == "completed" for a in audits) else "partial_failure"
    rows = [
        (a.sync_type, a.processed, a.inserted, a.updated, a.failed, a.status, overall) for a in audits
    ]
    schema = (
        "stage string, processed bigint, inserted bigint, updated bigint, failed bigint, "
        "status string, overall string"
    )
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- backfill


def copy_positions(joblog: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Per ``log_id``: its stored copies and the 0-based position of its
    first copy when all stored rows are ordered by ``log_id``.

    A distributed prefix sum: running sums inside ``log_id`` ranges, plus
    the totals of all earlier ranges (one small row per range).
    """
    counts = joblog.groupBy("log_id").agg(F.count(F.lit(1)).alias("copies"))
    counts = counts.withColumn("_b", F.floor(F.col("log_id") / bucket_width))
    within = Window.partitionBy("_b").orderBy("log_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_in", F.coalesce(F.sum("copies").over(within), F.lit(0)))
    per_range = counts.groupBy("_b").agg(F.sum("copies").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_prev"))
    return counts.join(prefix, "_b").select("log_id", "copies", (F.col("_prev") + F.col("_in")).alias("first_pos"))


def batch_plan(joblog: DataFrame, batch_size: int) -> DataFrame:
    """(log_id, batch_no, _copies): how many stored copies of each row fall
    into each batch of ``batch_size`` rows taken in ``log_id`` order."""
    pos = copy_positions(joblog)
    start, end = F.col("first_pos"), F.col("first_pos") + F.col("copies")
    spans = pos.select(
        "log_id",
        start.alias("_s"),
        end.alias("_e"),
        F.explode(F.sequence(F.floor(start / batch_size), F.floor((end - 1) / batch_size))).alias("batch_no"),
    )
    lo = F.greatest(F.col("_s"), F.col("batch_no") * batch_size)
    hi = F.least(F.col("_e"), (F.col("batch_no") + 1) * batch_size)
    return spans.select("log_id", F.col("batch_no").cast("long"), (hi - lo).cast("long").alias("_copies"))


def batch_ranges(joblog: DataFrame, batch_size: int, first_batch: int) -> DataFrame:
    """One row per batch: its ``log_id`` range and how many stored copies of the two end ids fall into it.

    The last batch is always short, so it is empty when the rows fill the
    others exactly.
    """
    plan = batch_plan(joblog, batch_size)
    ranges = plan.groupBy("batch_no").agg(
        F.min("log_id").alias("low"),
        F.max("log_id").alias("high"),
        F.min_by("_copies", "log_id").alias("low_copies"),
        F.max_by("_copies", "log_id").alias("high_copies"),
    )
    n_batches = joblog.count() // batch_size + 1
    last = joblog.sparkSession.createDataFrame([(n_batches - 1,)], "batch_no long")
    return ranges.join(last, "batch_no", "full").withColumn("batch_no", F.col("batch_no") + first_batch)


def _plan_backfill(wh: Warehouse, joblog: DataFrame, batch_size: int, run_name: str) -> list:
    """The batches of a backfill in order, extended by those of rows that arrived since.

    Every part of the plan keeps the batch size it was made with, so a later
    call with another size changes only the batches of new rows.  A part
    counts once it is completely written.
    """
    batches, part = [], 0

    def stored() -> list:
        return wh.spark.read.parquet(wh.path(f"_backfill/{run_name}/plan-{part}")).orderBy("batch_no").collect()

    while wh.exists(f"_backfill/{run_name}/plan-{part}/_SUCCESS"):
        batches, part = batches + stored(), part + 1
    last_id = max((batch["high"] for batch in batches if batch["high"] is not None), default=None)
    fresh = joblog if last_id is None else joblog.filter(F.col("log_id") > last_id)
    if not batches or not fresh.isEmpty():
        batch_ranges(fresh, batch_size, len(batches)).write.mode("overwrite").parquet(wh.path(f"_backfill/{run_name}/plan-{part}"))
        batches = batches + stored()
    return batches


def _batch_rows(joblog: DataFrame, batches: list) -> DataFrame:
    """The distinct rows of each of ``batches`` (in order), with ``batch_no`` and the number of stored copies that it counts."""
    filled = [batch for batch in batches if batch["low"] is not None]
    lows, highs = [np.array([batch[end] for batch in filled], dtype="int64") for end in ("low", "high")]

    # A row whose copies fill up one batch belongs to the next one as well.
    @F.pandas_udf("first long, last long")
    def places(ids: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"first": np.searchsorted(highs, ids), "last": np.searchsorted(lows, ids, side="right") - 1})

    between = F.col("log_id").between(int(lows[0]), int(highs[-1])) if filled else F.lit(False)
    others = [c for c in joblog.columns if c != "log_id"]
    distinct = joblog.filter(between).groupBy("log_id").agg(F.first(F.struct(*others)).alias("_row"), F.count("*").alias("_stored"))
    placed = distinct.withColumn("_at", places("log_id")).filter("_at.first <= _at.last")
    placed = placed.withColumn("_place", F.explode(F.sequence("_at.first", "_at.last")))
    ends = joblog.sparkSession.createDataFrame(
        [(place, b["batch_no"], b["low"], b["high"], b["low_copies"], b["high_copies"]) for place, b in enumerate(filled)],
        "_place long, batch_no long, low long, high long, low_copies long, high_copies long",
    )
    copies = F.when(F.col("log_id") == F.col("low"), F.col("low_copies")).when(F.col("log_id") == F.col("high"), F.col("high_copies"))
    rows = placed.join(F.broadcast(ends), "_place")
    return rows.select("log_id", "_row.*", "batch_no", F.coalesce(copies, "_stored").alias("_copies"))


def backfill(
    wh: Warehouse, joblog: DataFrame, batch_size: int = 5000, run_name: str = "backfill"
) -> DataFrame:
    """Drain the whole job log in batches of at most ``batch_size`` stored
    rows by increasing ``log_id``, logging one audit row per batch.  A rerun
    with the same ``run_name`` resumes after the last completed batch and also
    takes rows logged since.  Returns one row of totals.

    The first batch is merged alone, and every later merge takes up to
    ``MERGE_GROWTH`` times as many batches as the one before: a fault shows
    early, and a long log needs few merges.
    """
    batches = _plan_backfill(wh, joblog, batch_size, run_name)
    prefix = f"{run_name}:"
    done = {
        r["sync_id"]
        for r in wh.read("sync_logs")
        .filter(F.col("sync_id").startswith(prefix) & (F.col("status") == "completed"))
        .select("sync_id")
        .collect()
    }
    waiting = [batch for batch in batches if f"{prefix}{batch['batch_no']:06d}" not in done]
    size = 1
    while waiting:
        group, waiting = waiting[:size], waiting[size:]
        size *= MERGE_GROWTH
        started = SyncAudit("jobs", "joblog").start_time
        audits = {b["batch_no"]: SyncAudit("jobs", "joblog", sync_id=f"{prefix}{b['batch_no']:06d}", started=started) for b in group}
        try:
            merge_batch(wh, _batch_rows(joblog, group), audits, weight_col="_copies")
        except Exception as exc:
            wh.log_sync(*[audit.finish(error=f"{type(exc).__name__}: {exc}"[:2000]) for audit in audits.values()])
            raise
        wh.log_sync(*[audit.finish() for audit in audits.values()])
    logs = wh.read("sync_logs").filter(F.col("sync_id").startswith(prefix) & (F.col("status") == "completed"))
    return logs.agg(
        F.lit(len(batches)).cast("long").alias("batches"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("long").alias("processed"),
        F.coalesce(F.sum("records_inserted"), F.lit(0)).cast("long").alias("inserted"),
        F.coalesce(F.sum("records_updated"), F.lit(0)).cast("long").alias("updated"),
        F.coalesce(F.sum("records_failed"), F.lit(0)).cast("long").alias("failed"),
    )


def backlog_backfill(
    spark: SparkSession, root: str, warehouse: str | None = None, batch_size: int = 5000
) -> DataFrame:
    """Drain the job-log backlog into the warehouse (seeded from ``root``'s
    fact table) in bounded batches and total the counters."""
    wh = seeded_warehouse(spark, root, warehouse)
    return backfill(wh, read_table(spark, root, "joblog"), batch_size)


def downtime_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the downtime rows of every fact row (all treated as touched)."""
    wh = seeded_warehouse(spark, root, warehouse)
    load_time = ts_literal(SyncAudit("downtime", "job_records").start_time)
    facts = wh.facts()
    existing = wh.read("downtime_records")
    days = [r[0] for r in existing.select("start_day").distinct().collect()]
    wh.publish_partitions("downtime_records", M.replace_downtime(existing, facts, load_time), days=days, grouped=True)
    wh.drop_staged()
    return wh.read("downtime_records").select("job_id", "downtime_type", "duration", "percentage_of_job", "is_planned")


def repair_facts(wh: Warehouse) -> None:
    """Merge repeated jobs of the stored fact table and drop the downtime rows of ids that go.

    The repaired rows are stored before any day is replaced.  A repair that
    stopped halfway is made good by the next one, which reads its rows
    together with the table as it is then.
    """
    facts, run = wh.facts(), 0
    while wh.exists(f"_repairs/{run}/facts/_SUCCESS"):
        run += 1
    if run and not wh.exists(f"_repairs/{run - 1}/done"):
        facts = facts.union(wh.spark.read.parquet(wh.path(f"_repairs/{run - 1}/facts")).select(*FACT_COLUMNS))
    M.repaired_facts(facts).write.mode("overwrite").parquet(wh.path(f"_repairs/{run}/facts"))
    repaired = wh.spark.read.parquet(wh.path(f"_repairs/{run}/facts"))
    downtime = wh.read("downtime_records")
    days = [r[0] for r in downtime.select("start_day").distinct().collect()]
    wh.publish_partitions("downtime_records", downtime.join(repaired.select(F.col("id").alias("job_id")), "job_id", "left_semi"), days=days)
    wh.store_facts(repaired, staged_input=True)
    wh.spark.range(1).write.mode("overwrite").parquet(wh.path(f"_repairs/{run}/done"))
    wh.drop_staged()


def warehouse_repair(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Repair the stored fact table (``root``'s, if the warehouse is empty) and return it."""
    wh = seeded_warehouse(spark, root, warehouse)
    repair_facts(wh)
    return wh.facts()
