"""Stored summaries of single days that can be merged to answer any period.

A day is summed up by its number of jobs, a HyperLogLog sketch of its
machines and a KLL sketch of its maintenance times.  Sketches merge without
the jobs behind them, so a period costs as many rows as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers (as a power of two) of the machine sketch: about 1 % standard error.
MACHINE_SKETCH = 14
# Size of the quantile sketch: ranks within about 0.2 % of the rows.
QUANTILE_SKETCH = 2000
QUANTILES = {"p50": 0.5, "p80": 0.8, "p95": 0.95}


def daily_profiles(job_records: DataFrame) -> DataFrame:
    """One row per date with a job: ``jobs``, ``timed`` (jobs with a maintenance time) and the two sketches."""
    return job_records.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count("*").alias("jobs"),
        F.count("maintenance_time").alias("timed"),
        F.hll_sketch_agg("machine_id", MACHINE_SKETCH).alias("machines"),
        F.kll_sketch_agg_bigint("maintenance_time", QUANTILE_SKETCH).alias("maintenance"),
    )


def period_profiles(profiles: DataFrame, *period) -> DataFrame:
    """Merge stored days into one profile per value of the ``period`` columns.

    ``active_machines`` and the quantiles are estimates; a quantile is always
    a value that occurs, NULL without any maintenance time.
    """
    merged = profiles.groupBy(*period).agg(
        F.sum("jobs").alias("jobs"),
        F.hll_sketch_estimate(F.hll_union_agg("machines")).alias("active_machines"),
        F.kll_merge_agg_bigint(F.when(F.col("timed") > 0, F.col("maintenance"))).alias("_maintenance"),
        F.sum("timed").alias("_timed"),
    )
    some = F.col("_timed") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_bigint("_maintenance", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select("*", *quantiles).drop("_maintenance", "_timed")


def rolling_profiles(profiles: DataFrame, days: int = 30) -> DataFrame:
    """For every stored date, the profile of the ``days`` dates that end with it."""
    ends = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("end")
    dates = profiles.select(F.col("date").alias("end"))
    spread = profiles.select("*", ends).join(dates, "end", "left_semi").drop("date")
    return period_profiles(spread.withColumnRenamed("end", "date"), "date")
