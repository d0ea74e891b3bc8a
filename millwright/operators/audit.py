"""Reports over the sync audit trail (``sync_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.metrics import cutoff
from millwright.operators.conform import conform_rows
from millwright.schemas import DOWNTIME_CATEGORIES, JOB_KEY


def _newest_order():
    return [F.desc_nulls_last("start_time"), F.asc("id")]


def recent_syncs(sync_logs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest audit rows with ``rank`` 1..n."""
    order = _newest_order()
    top = sync_logs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *sync_logs.columns)


def sync_totals(sync_logs: DataFrame, n: int = 20) -> DataFrame:
    """Runs, completed runs and rows processed and inserted over the newest ``n`` runs."""
    top = sync_logs.orderBy(*_newest_order()).limit(n)
    return top.agg(
        F.count(F.lit(1)).alias("total_syncs"),
        F.count_if(F.col("status") == "completed").alias("completed_syncs"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("long").alias("total_records_processed"),
        F.coalesce(F.sum("records_inserted"), F.lit(0)).cast("long").alias("total_records_inserted"),
    )


def sync_log_checks(sync_logs: DataFrame, as_of, stuck_after_days: float = 1) -> DataFrame:
    """One row per audit row and issue: counters that do not add up, runs
    stuck in 'running', finished runs without an end time."""
    counters = ["records_processed", "records_inserted", "records_updated", "records_failed"]
    present = F.lit(True)
    for c in counters:
        present = present & F.col(c).isNotNull()
    mismatch = present & (
        F.col("records_processed")
        != F.col("records_inserted") + F.col("records_updated") + F.col("records_failed")
    )
    running = F.col("status") == "running"
    stuck = running & (F.col("start_time") < cutoff(as_of, stuck_after_days))
    missing_end = (~running) & F.col("end_time").isNull()
    issues = F.array_compact(
        F.array(
            F.when(mismatch, F.lit("counts_mismatch")),
            F.when(stuck, F.lit("stuck_running")),
            F.when(missing_end, F.lit("missing_end")),
        )
    )
    return sync_logs.select("id", F.explode(issues).alias("issue"), "sync_id", "status", "start_time")


# What a sync overwrites and the source can prove wrong.
COMPARED = ("state", "end_time", "parts_produced", "running_time", *DOWNTIME_CATEGORIES)


def warehouse_reconcile(joblog: DataFrame, job_records: DataFrame) -> DataFrame:
    """Jobs on which the fact table and the job log disagree, with the first finding that applies.

    ``MISSING``: no fact row; ``ORPHAN``: no accepted source row;
    ``REPEATED``: several fact rows; ``OUTDATED``: a compared column differs
    from the newest source row (NULL equals only NULL).  Jobs in order have
    no row.  Both tables are stacked and grouped by job key once, which also
    treats a missing job number as equal to another.
    """
    source = conform_rows(joblog).where("reject_reason is null")
    source = source.select(*JOB_KEY, "log_id", F.struct(*COMPARED).alias("_source"), F.lit(0).alias("_rows"))
    target = job_records.select(*JOB_KEY, F.struct(*COMPARED).alias("_target"), F.lit(1).alias("_rows"))
    keys = source.unionByName(target, allowMissingColumns=True).groupBy(*JOB_KEY).agg(
        F.max("log_id").alias("log_id"),
        F.max_by("_source", "log_id").alias("_source"),
        F.max("_target").alias("_target"),
        F.sum("_rows").alias("target_rows"),
    )
    finding = (
        F.when(F.col("target_rows") == 0, "MISSING")
        .when(F.col("log_id").isNull(), "ORPHAN")
        .when(F.col("target_rows") > 1, "REPEATED")
        .when(~F.col("_source").eqNullSafe(F.col("_target")), "OUTDATED")
    )
    return keys.select(*JOB_KEY, finding.alias("finding"), "log_id", "target_rows").where("finding is not null")
