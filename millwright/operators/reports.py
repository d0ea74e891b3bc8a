"""Maintenance and efficiency reports over the warehouse fact table.

All reports take the ``job_records`` DataFrame and return one DataFrame.
They filter first (so the predicate reaches the Parquet scan), aggregate
with Spark's partial/final hash aggregation (so a machine with a large
share of all jobs is pre-combined on every executor before the shuffle)
and round only at the end.  ``as_of`` stands for "now" and is always an
explicit parameter, which makes a report reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.metrics import as_datetime, cutoff, efficiency, r1, r2, wall_clock_trunc, wall_micros
from millwright.schemas import DOWNTIME_CATEGORIES, PLANNED_CATEGORIES

# Alert thresholds: mean maintenance seconds and mean efficiency ratio.
HIGH_MAINTENANCE_SECONDS = 3600
LOW_EFFICIENCY_RATIO = 0.7

_ALERT_ORDER = {"CRITICAL": 0, "HIGH_MAINTENANCE": 1, "LOW_EFFICIENCY": 2}


def _measures(df: DataFrame) -> DataFrame:
    return df.withColumn("_eff", efficiency()).withColumn(
        "_mjob", (F.col("maintenance_time") > 0).cast("int")
    )


def started_since(rows: DataFrame, as_of, days: int) -> DataFrame:
    """Rows started in the look-back.  Of a table partitioned by ``start_day``
    only the days of the look-back are read."""
    if "start_day" in rows.columns:
        first = (as_datetime(as_of) - dt.timedelta(days=days)).date()
        rows = rows.filter(F.col("start_day") >= F.lit(first))
    return rows.filter(F.col("start_time") >= cutoff(as_of, days))


def _rate(part, whole):
    return r2(F.try_divide(100.0 * part, whole))


def maintenance_summary(job_records: DataFrame, as_of, days: int = 30, time_col: str = "created_at") -> DataFrame:
    """Fleet summary over jobs loaded (``created_at``) in the last ``days``."""
    rows = _measures(job_records.filter(F.col(time_col) >= cutoff(as_of, days)))
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.coalesce(F.sum("_mjob"), F.lit(0)).cast("long").alias("jobs_with_maintenance"),
        F.sum("maintenance_time").alias("_msum"),
        F.avg("maintenance_time").alias("_mavg"),
        F.avg("_eff").alias("_eavg"),
        F.count_distinct("machine_id").alias("total_machines"),
    )
    return agg.select(
        "total_jobs",
        "jobs_with_maintenance",
        _rate(F.col("jobs_with_maintenance"), F.nullif(F.col("total_jobs"), F.lit(0))).alias(
            "maintenance_rate_percent"
        ),
        r2(F.col("_msum") / 3600).alias("total_maintenance_hours"),
        r2(F.col("_mavg") / 60).alias("avg_maintenance_minutes"),
        r2(100 * F.col("_eavg")).alias("avg_efficiency_percent"),
        "total_machines",
    )


def _per_machine(rows: DataFrame, extra=()):
    return rows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.sum("_mjob").cast("long").alias("maintenance_jobs"),
        F.sum("maintenance_time").alias("_msum"),
        F.avg("maintenance_time").alias("_mavg"),
        F.avg("_eff").alias("_eavg"),
        F.sum("parts_produced").alias("total_parts_produced"),
        F.max("start_time").alias("last_job_time"),
        *extra,
    )


def maintenance_by_machine(
    job_records: DataFrame, as_of, days: int = 30, limit: int = 20, time_col: str = "created_at"
) -> DataFrame:
    """Machines ranked by maintenance seconds over recently loaded jobs."""
    rows = _measures(job_records.filter(F.col(time_col) >= cutoff(as_of, days)))
    g = _per_machine(rows)
    w = Window.orderBy(F.desc_nulls_last("_msum"), F.asc("machine_id"))
    # A global top-k: Spark plans it as TakeOrderedAndProject over the small
    # per-machine aggregate, never a single-partition sort of the facts.
    top = g.orderBy(F.desc_nulls_last("_msum"), F.asc("machine_id")).limit(limit)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "machine_id",
        "total_jobs",
        "maintenance_jobs",
        _rate(F.col("maintenance_jobs"), F.col("total_jobs")).alias("maintenance_rate_percent"),
        r2(F.col("_msum") / 3600).alias("total_maintenance_hours"),
        r2(F.col("_mavg") / 60).alias("avg_maintenance_minutes"),
        r2(100 * F.col("_eavg")).alias("efficiency_percent"),
        "total_parts_produced",
        "last_job_time",
    )


def maintenance_trends(
    job_records: DataFrame, as_of, days: int = 30, machine_id: str | None = None
) -> DataFrame:
    """Daily maintenance trend over jobs started in the look-back, newest first."""
    rows = started_since(job_records, as_of, days)
    if machine_id is not None:
        rows = rows.filter(F.col("machine_id") == machine_id)
    rows = _measures(rows)
    g = rows.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("jobs_count"),
        F.sum("_mjob").cast("long").alias("maintenance_jobs"),
        F.sum("maintenance_time").alias("_msum"),
        F.avg("_eff").alias("_eavg"),
    )
    return g.select(
        "date",
        "jobs_count",
        "maintenance_jobs",
        _rate(F.col("maintenance_jobs"), F.col("jobs_count")).alias("maintenance_rate_percent"),
        r2(F.col("_msum") / 3600).alias("maintenance_hours"),
        r2(100 * F.col("_eavg")).alias("efficiency_percent"),
    ).orderBy(F.desc("date"))


def alert_statistics(job_records: DataFrame, as_of, days: int = 7, min_jobs: int = 3) -> DataFrame:
    """Alert level of every alerted machine, with the unrounded means behind it
    (``_m`` maintenance seconds, ``_e`` efficiency)."""
    rows = _measures(started_since(job_records, as_of, days))
    g = rows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("recent_jobs"),
        F.avg("maintenance_time").alias("_m"),
        F.avg("_eff").alias("_e"),
        F.sum("maintenance_time").alias("_msum"),
        F.max("start_time").alias("last_job_time"),
    )
    high = F.col("_m") > HIGH_MAINTENANCE_SECONDS
    low = F.col("_e") < LOW_EFFICIENCY_RATIO
    level = (
        F.when(high & low, F.lit("CRITICAL"))
        .when(high, F.lit("HIGH_MAINTENANCE"))
        .when(low, F.lit("LOW_EFFICIENCY"))
    )
    return (
        g.filter(F.col("recent_jobs") >= min_jobs)
        .withColumn("alert_level", level)
        .filter(F.col("alert_level").isNotNull())
        .withColumn("_high", high)
        .withColumn("_low", low)
    )


def _level_rank(col="alert_level"):
    expr = F.lit(None).cast("int")
    for name, rank in sorted(_ALERT_ORDER.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(col) == name, F.lit(rank)).otherwise(expr)
    return expr


def maintenance_alerts(job_records: DataFrame, as_of, days: int = 7, min_jobs: int = 3) -> DataFrame:
    """Machines whose recent jobs show high maintenance or low efficiency.

    Levels: CRITICAL (both), HIGH_MAINTENANCE, LOW_EFFICIENCY; machines with
    neither are absent.  ``reasons`` holds readable texts of the rounded
    values.  Ordered by level, then mean maintenance descending.
    """
    a = alert_statistics(job_records, as_of, days, min_jobs)
    minutes = r1(F.col("_m") / 60)
    eff_pct = r1(100 * F.col("_e"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_high"), F.format_string("High maintenance time (%.1f min avg)", minutes)),
            F.when(F.col("_low"), F.format_string("Low efficiency (%.1f%%)", eff_pct)),
        )
    )
    return a.orderBy(_level_rank(), F.desc("_m"), F.asc("machine_id")).select(
        "machine_id",
        "alert_level",
        reasons.alias("reasons"),
        "recent_jobs",
        minutes.alias("avg_maintenance_minutes"),
        eff_pct.alias("efficiency_percent"),
        r2(F.col("_msum") / 3600).alias("total_maintenance_hours"),
        "last_job_time",
    )


def alert_backtest(job_records: DataFrame, days: int = 7, min_jobs: int = 3) -> DataFrame:
    """For every date, how often the next ``days`` days bore out the alerts of the last ``days``.

    A machine is judged on a date if both spans hold at least ``min_jobs``
    jobs; a span is bad by the thresholds of the alerts.  Jobs are summed to
    one row per machine and day first, and each such row counts in the spans
    of the dates around it.  NULL measures count as 0.
    """
    maintenance, running = F.coalesce("maintenance_time", F.lit(0)), F.coalesce("running_time", F.lit(0))
    daily = job_records.groupBy("machine_id", F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("jobs"), F.sum(maintenance).alias("maintenance"), F.sum(efficiency(running)).alias("eff")
    )
    around = daily.select("*", F.explode(F.sequence(F.lit(1 - days), F.lit(days))).alias("shift"))
    ahead = F.col("shift") <= 0

    def part(inside: Column, name: str) -> list[Column]:
        return [F.sum(F.when(inside, F.col(c)).otherwise(0)).alias(f"{name}_{c}") for c in ("jobs", "maintenance", "eff")]

    spans = around.groupBy("machine_id", F.date_add("day", F.col("shift")).alias("date")).agg(*part(~ahead, "past"), *part(ahead, "next"))

    def bad(name: str) -> Column:
        jobs = F.col(f"{name}_jobs")
        return (F.col(f"{name}_maintenance") / jobs > HIGH_MAINTENANCE_SECONDS) | (F.col(f"{name}_eff") / jobs < LOW_EFFICIENCY_RATIO)

    judged = spans.where((F.col("past_jobs") >= min_jobs) & (F.col("next_jobs") >= min_jobs)).select("date", bad("past").alias("alert"), bad("next").alias("bad"))
    counts = judged.groupBy("date").agg(
        F.count("*").alias("judged"),
        F.count_if("alert").alias("alerted"),
        F.count_if(F.col("alert") & F.col("bad")).alias("confirmed"),
        F.count_if(~F.col("alert") & F.col("bad")).alias("missed"),
    )
    return counts.select(
        "*",
        F.when(F.col("alerted") > 0, F.col("confirmed") / F.col("alerted")).alias("alert_precision"),
        F.when(F.col("confirmed") + F.col("missed") > 0, F.col("confirmed") / (F.col("confirmed") + F.col("missed"))).alias("alert_recall"),
    )


def machine_detail(
    job_records: DataFrame, as_of, days: int = 30, machine_id: str | None = None
) -> DataFrame:
    """Per-machine maintenance detail over jobs started in the look-back."""
    rows = started_since(job_records, as_of, days)
    if machine_id is not None:
        rows = rows.filter(F.col("machine_id") == machine_id)
    g = _per_machine(
        _measures(rows),
        extra=(
            F.max("maintenance_time").alias("_mmax"),
            F.avg("setup_time").alias("_savg"),
            F.avg("idle_time").alias("_iavg"),
            F.min("start_time").alias("first_job_time"),
        ),
    )
    return g.select(
        "machine_id",
        "total_jobs",
        "maintenance_jobs",
        _rate(F.col("maintenance_jobs"), F.col("total_jobs")).alias("maintenance_rate_percent"),
        r2(F.col("_msum") / 3600).alias("total_maintenance_hours"),
        r2(F.col("_mavg") / 60).alias("avg_maintenance_minutes"),
        r2(F.col("_mmax") / 60).alias("max_maintenance_minutes"),
        r2(100 * F.col("_eavg")).alias("efficiency_percent"),
        "total_parts_produced",
        r2(F.col("_savg") / 60).alias("avg_setup_minutes"),
        r2(F.col("_iavg") / 60).alias("avg_idle_minutes"),
        "first_job_time",
        "last_job_time",
    )


def recent_maintenance_events(job_records: DataFrame, as_of, days: int = 30, n: int = 10) -> DataFrame:
    """Each machine's ``n`` newest maintenance jobs in the look-back window.

    ``row_number() <= n`` becomes a WindowGroupLimit that keeps at most ``n``
    rows per machine in every map task before the shuffle, so a machine
    with a large share of the log sends only ``n`` rows per task.
    """
    rows = started_since(job_records, as_of, days).filter(F.col("maintenance_time") > 0)
    w = Window.partitionBy("machine_id").orderBy(
        F.desc("start_time"), F.asc_nulls_last("job_number"), F.asc("id")
    )
    eff = F.when(
        F.col("job_duration") > 0, r1(100 * F.col("running_time") / F.col("job_duration"))
    ).otherwise(F.lit(0.0))
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "machine_id",
            "rank",
            "id",
            "start_time",
            "job_number",
            "parts_produced",
            r1(F.col("maintenance_time") / 60).alias("maintenance_minutes"),
            r1(F.col("setup_time") / 60).alias("setup_minutes"),
            r1(F.col("idle_time") / 60).alias("idle_minutes"),
            eff.alias("efficiency_percent"),
        )
    )


def downtime_breakdown(job_records: DataFrame) -> DataFrame:
    """Per machine and downtime category: seconds, share and planned flag.

    Aggregates the eleven categories side by side first (one partial
    aggregate per machine), then unpivots the small result.
    """
    aggs = []
    for c in DOWNTIME_CATEGORIES:
        v = F.coalesce(F.col(c), F.lit(0))
        aggs.append(F.sum(v).alias(f"s_{c}"))
        aggs.append(F.count_if(v > 0).alias(f"n_{c}"))
    g = job_records.groupBy("machine_id").agg(*aggs)
    total = sum((F.col(f"s_{c}") for c in DOWNTIME_CATEGORIES), F.lit(0))
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("downtime_type"),
                F.col(f"s_{c}").alias("total_seconds"),
                F.col(f"n_{c}").alias("jobs"),
            )
            for c in DOWNTIME_CATEGORIES
        ]
    )
    u = g.select("machine_id", total.alias("_total"), F.inline(entries))
    return u.filter(F.col("total_seconds") > 0).select(
        "machine_id",
        "downtime_type",
        F.col("total_seconds").cast("long").alias("total_seconds"),
        (100.0 * F.col("total_seconds") / F.col("_total")).alias("share_percent"),
        F.col("downtime_type").isin(*PLANNED_CATEGORIES).alias("is_planned"),
        F.col("jobs").cast("long").alias("jobs"),
    )


def machine_daily_rollup(job_records: DataFrame) -> DataFrame:
    """Daily per-machine totals for the machine metrics table."""
    return _rollup(job_records, F.to_date("start_time").alias("date"))


def _rollup(job_records: DataFrame, period: Column) -> DataFrame:
    """Totals of jobs, times and parts per machine and period; NULL measures count as 0."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    downtime = F.greatest(sum((z(c) for c in DOWNTIME_CATEGORIES), F.lit(0)), F.lit(0))
    return job_records.groupBy("machine_id", period).agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.sum(z("running_time")).cast("long").alias("running_seconds"),
        F.sum(downtime).cast("long").alias("downtime_seconds"),
        F.sum(z("maintenance_time")).cast("long").alias("maintenance_seconds"),
        F.count_if(F.col("maintenance_time") > 0).alias("maintenance_jobs"),
        F.sum(z("parts_produced")).cast("long").alias("parts_produced"),
        r2(100 * F.avg(efficiency(z("running_time")))).alias("efficiency_percent"),
    )


def daily_active_machines_approx(job_records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Jobs per day (exact) and distinct active machines per day (HyperLogLog++).

    The sketch merges across tasks, so the plan never gathers one day's
    machine ids in one place.
    """
    return job_records.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.approx_count_distinct("machine_id", rsd).alias("active_machines"),
    )


def maintenance_quantiles_approx(job_records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-machine approximate quantiles (0.5, 0.8, 0.95) of maintenance time.

    ``percentile_approx`` keeps a mergeable sketch per machine, so a busy
    machine costs one bounded sketch per task, not a list of its values.
    """
    rows = job_records.filter(F.col("maintenance_time").isNotNull())
    g = rows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx("maintenance_time", [0.5, 0.8, 0.95], accuracy).alias("_q"),
    )
    return g.select(
        "machine_id",
        "jobs",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p80"),
        F.col("_q")[2].cast("long").alias("p95"),
    )


def machine_period_rollup(job_records: DataFrame, period: str = "week") -> DataFrame:
    """Per machine and ``period`` ('hour', 'day', 'week' or 'month'): the
    daily rollup's totals over that period, keyed by the period's start."""
    if period not in ("hour", "day", "week", "month"):
        raise ValueError(f"unsupported period {period!r}")
    return _rollup(job_records, wall_clock_trunc(period, "start_time").alias("period_start"))


def downtime_period_breakdown(job_records: DataFrame, period: str = "month") -> DataFrame:
    """Per machine and period: planned and unplanned downtime seconds and the
    planned share of all downtime (NULL categories count as 0)."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"unsupported period {period!r}")

    def total(cols):
        return sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0))

    planned = total(PLANNED_CATEGORIES)
    unplanned = total([c for c in DOWNTIME_CATEGORIES if c not in PLANNED_CATEGORIES])
    g = job_records.groupBy("machine_id", wall_clock_trunc(period, "start_time").alias("period_start")).agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.sum(planned).cast("long").alias("planned_seconds"),
        F.sum(unplanned).cast("long").alias("unplanned_seconds"),
    )
    all_down = F.col("planned_seconds") + F.col("unplanned_seconds")
    return g.select(
        "machine_id",
        "period_start",
        "total_jobs",
        "planned_seconds",
        "unplanned_seconds",
        F.try_divide(100.0 * F.col("planned_seconds"), F.nullif(all_down, F.lit(0))).alias("planned_share_percent"),
    )


def order_lead_times(job_records: DataFrame) -> DataFrame:
    """Per work order: how long it took, how much of that some job of it ran, and its longest wait.

    A wait lasts from the latest end of all earlier jobs to the next start;
    ``waited_for`` is the machine of the job that ended the longest one (of
    equal waits the earliest).  An order with a job whose end is missing,
    from before 1970 or before its start keeps its machines and first start
    only.  Rows whose job number is missing or the text 'None' are left out.
    """
    jobs = job_records.where("job_number <> 'None'").select(
        "job_number", "machine_id", "start_time", "end_time", wall_micros("start_time").alias("_start"), wall_micros("end_time").alias("_end")
    )
    earlier = Window.partitionBy("job_number").orderBy("_start", "machine_id").rowsBetween(Window.unboundedPreceding, -1)
    waits = jobs.withColumn("_wait", F.greatest(F.lit(0), F.col("_start") - F.max("_end").over(earlier)))
    ended = F.coalesce((F.year("end_time") >= 1970) & (F.col("_end") >= F.col("_start")), F.lit(False))
    longest = F.max(F.when(F.col("_wait") > 0, F.struct("_wait", (-F.col("_start")).alias("_at"), "machine_id")))
    orders = waits.groupBy("job_number").agg(
        F.count_distinct("machine_id").alias("machines"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.every(ended).alias("_known"),
        (F.max("_end") - F.min("_start")).alias("_lead"),
        F.coalesce(F.sum("_wait"), F.lit(0)).alias("_waited"),
        longest.alias("_longest"),
    )
    known = {
        "last_end": F.col("last_end"),
        "lead_seconds": F.expr("_lead div 1000000"),
        "worked_seconds": F.expr("(_lead - _waited) div 1000000"),
        "waiting_seconds": F.expr("_lead div 1000000 - (_lead - _waited) div 1000000"),
        "longest_wait_seconds": F.expr("coalesce(_longest._wait, 0) div 1000000"),
        "waited_for": F.col("_longest.machine_id"),
    }
    return orders.select("job_number", "machines", "first_start", *(F.when(F.col("_known"), value).alias(name) for name, value in known.items()))


def operator_performance(job_records: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per operator (employee id) over jobs started in the look-back: jobs,
    machines run, parts, mean efficiency %, mean setup minutes and the share
    of jobs with maintenance.  Rows without an employee id are left out."""
    rows = _measures(started_since(job_records, as_of, days).filter(F.col("emp_id").isNotNull()))
    g = rows.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct("machine_id").alias("machines"),
        F.sum("parts_produced").alias("total_parts_produced"),
        F.avg("_eff").alias("_eavg"),
        F.avg("setup_time").alias("_savg"),
        F.sum("_mjob").alias("_mjobs"),
    )
    return g.select(
        "emp_id",
        "total_jobs",
        "machines",
        "total_parts_produced",
        r2(100 * F.col("_eavg")).alias("efficiency_percent"),
        r2(F.col("_savg") / 60).alias("avg_setup_minutes"),
        _rate(F.col("_mjobs"), F.col("total_jobs")).alias("maintenance_rate_percent"),
    )
