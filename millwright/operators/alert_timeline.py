"""When a machine's maintenance alert was raised, changed its level and ended.

A job counts from its start until the end of the look-back, so a machine's
level can only change at those two moments of one of its jobs.  The counts are
summed within each machine and day, on top of what the days before left open;
no task ever orders all jobs of a machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.metrics import efficiency, ts_literal
from millwright.operators.reports import HIGH_MAINTENANCE_SECONDS, LOW_EFFICIENCY_RATIO

_SUMS = ("jobs", "maintenance", "efficiency")


def alert_changes(jobs: DataFrame, days: int = 7, min_jobs: int = 3) -> DataFrame:
    """Alert levels by machine and moment: ``alert_level`` holds from ``at`` on, NULL meaning no alert.

    A day's first moment is always listed, later ones only if the level
    changed.  NULL measures count as 0.  A mean efficiency within 1e-9 of the
    threshold isn't below it.
    """
    maintenance = F.coalesce("maintenance_time", F.lit(0)).cast("decimal(38,0)")
    # Exact, so that taking a job out again leaves nothing behind.
    ratio = efficiency(F.coalesce("running_time", F.lit(0))).cast("decimal(38,12)")
    counted = jobs.select("machine_id", "start_time", F.lit(1).alias("jobs"), maintenance.alias("maintenance"), ratio.alias("efficiency"))

    def move(at: Column, sign: int) -> Column:
        return F.struct(at.alias("at"), *[(F.col(c) * sign if sign < 0 else F.col(c)).cast(counted.schema[c].dataType).alias(c) for c in _SUMS])

    ends = F.col("start_time") + F.make_dt_interval(F.lit(days))
    moves = counted.select("machine_id", F.inline(F.array(move(F.col("start_time"), 1), move(ends, -1))))
    # Jobs of the last days are all still open when a day begins.
    daily = counted.groupBy("machine_id", F.to_date("start_time").alias("day")).agg(*[F.sum(c).alias(c) for c in _SUMS])
    later = daily.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("shift"))
    opening = later.select("machine_id", F.date_add("day", F.col("shift")).cast("timestamp_ntz").alias("at"), *_SUMS)
    steps = moves.unionByName(opening).groupBy("machine_id", "at").agg(*[F.sum(c).alias(c) for c in _SUMS])

    in_day = Window.partitionBy("machine_id", F.to_date("at")).orderBy("at")
    open_jobs = steps.select("machine_id", "at", *[F.sum(c).over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in _SUMS])
    enough = F.col("jobs") >= min_jobs
    high = enough & (F.col("maintenance") > HIGH_MAINTENANCE_SECONDS * F.col("jobs"))
    low = enough & (F.col("efficiency").cast("double") / F.col("jobs") < LOW_EFFICIENCY_RATIO - 1e-9)
    level = F.when(high & low, "CRITICAL").when(high, "HIGH_MAINTENANCE").when(low, "LOW_EFFICIENCY")
    levels = open_jobs.select("machine_id", "at", level.alias("alert_level"))
    changed = (F.row_number().over(in_day) == 1) | ~F.col("alert_level").eqNullSafe(F.lag("alert_level").over(in_day))
    return levels.withColumn("_changed", changed).filter("_changed").drop("_changed")


def alert_episodes(changes: DataFrame, as_of) -> DataFrame:
    """One row per unbroken span of one alert level, as seen at ``as_of``; ``ended_at`` is NULL if it still holds."""
    by_time = Window.partitionBy("machine_id").orderBy("at")
    past = changes.filter(F.col("at") <= ts_literal(as_of)).withColumn("_before", F.lag("alert_level").over(by_time))
    turns = past.filter(~F.col("alert_level").eqNullSafe(F.col("_before"))).withColumn("ended_at", F.lead("at").over(by_time))
    return turns.filter("alert_level is not null").select("machine_id", F.col("at").alias("raised_at"), "ended_at", "alert_level")
