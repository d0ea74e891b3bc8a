"""Model features of jobs, per job and per machine.

Two families exist.  The *service* frame is built from the warehouse fact
table: measures with NULL as 0, efficiency, calendar parts, ratios to the
duration plus one second and 7-job moving averages per machine.  The
*script* frame is built from the raw log: one row per ``log_id``, ratios
guarded by a positive source duration.

Per-machine orderings never run one window over a whole machine: a machine
may own a large share of all jobs.  Newest-N questions use
``row_number() <= n``, which Spark turns into a WindowGroupLimit that keeps
``n`` rows per machine in every map task before the shuffle; the moving
averages use time buckets with a small "halo" of preceding rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.cleaning import repair_end_time
from millwright.functions.metrics import efficiency, wall_clock_trunc, wall_micros
from millwright.operators.quantiles import exact_percentile

MEASURES = ("job_duration", "running_time", "setup_time", "idle_time", "maintenance_time", "parts_produced")

# The thirteen regression features of the service model, in model order.
SERVICE_FEATURES = (
    "job_duration",
    "setup_time",
    "idle_time",
    "parts_produced",
    "efficiency",
    "hour",
    "day_of_week",
    "month",
    "setup_ratio",
    "idle_ratio",
    "maintenance_time_ma7",
    "efficiency_ma7",
    "setup_time_ma7",
)

# The script model adds running time.
SCRIPT_FEATURES = SERVICE_FEATURES[:1] + ("running_time",) + SERVICE_FEATURES[1:]

# Moving-average columns and the values they average.
MOVING_AVERAGES = {
    "maintenance_time_ma7": "maintenance_time",
    "efficiency_ma7": "efficiency",
    "setup_time_ma7": "setup_time",
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ------------------------------------------------------------ per-job parts


def impute_features(job_records: DataFrame, keep=("id", "machine_id", "start_time")) -> DataFrame:
    """Measures as doubles with NULL as 0, and efficiency after that."""
    z = {m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in MEASURES}
    return job_records.select(
        *keep,
        *[z[m].alias(m) for m in MEASURES],
        efficiency(z["running_time"], z["job_duration"]).alias("efficiency"),
    )


def calendar_columns(ts="start_time") -> list[Column]:
    """Hour, weekday with Monday as 0, and month of a timestamp."""
    t = _c(ts)
    return [F.hour(t).alias("hour"), F.weekday(t).alias("day_of_week"), F.month(t).alias("month")]


def calendar_features(job_records: DataFrame) -> DataFrame:
    return job_records.select("id", *calendar_columns())


def smoothed_ratio(value, duration) -> Column:
    """``value / (duration + 1)``; a zero denominator gives 0."""
    return F.coalesce(F.try_divide(_c(value), _c(duration) + 1), F.lit(0.0))


def smoothed_ratios(job_records: DataFrame) -> DataFrame:
    f = impute_features(job_records)
    return f.select(
        "id",
        *[smoothed_ratio(c, "job_duration").alias(f"{c.split('_')[0]}_ratio") for c in
          ("setup_time", "idle_time", "maintenance_time")],
    )


# ------------------------------------------------------------ moving averages


def rolling_means(
    rows: DataFrame,
    values: dict[str, str],
    partition_col: str = "machine_id",
    preceding: int = 6,
    bucket: str = "hour",
) -> DataFrame:
    """Mean of each value over a row and up to ``preceding`` rows before it, NULLs left out.

    Rows of a machine are ordered by ``start_time``, then ``job_number``
    (NULL first), then ``id``.  The window is evaluated inside time buckets
    (``bucket`` = a ``date_trunc`` unit), so a busy machine spreads over
    many window partitions.  The first rows of a bucket take their missing
    predecessors from a halo: the last ``preceding`` rows of the previous
    non-empty buckets, gathered from one small row per bucket.

    Returns ``rows`` with one extra column per entry of ``values``.
    """
    order = [F.asc("start_time"), F.asc_nulls_first("job_number"), F.asc("id")]
    names = list(values)
    srcs = [values[n] for n in names]
    part = [partition_col, "_bk"]
    f = rows.withColumn("_bk", wall_clock_trunc(bucket, "start_time"))
    w_order = Window.partitionBy(*part).orderBy(*order)
    w_frame = w_order.rowsBetween(-preceding, 0)
    w_all = Window.partitionBy(*part)
    f = f.withColumn("_rn", F.row_number().over(w_order)).withColumn("_n", F.count(F.lit(1)).over(w_all))
    for n, src in zip(names, srcs):
        f = f.withColumn(f"_s_{n}", F.coalesce(F.sum(src).over(w_frame), F.lit(0)))
        f = f.withColumn(f"_c_{n}", F.count(src).over(w_frame))

    # halo: last `preceding` rows of each bucket, then of the buckets before
    tails = f.filter(F.col("_rn") > F.col("_n") - preceding).groupBy(*part).agg(
        F.sort_array(F.collect_list(F.struct("_rn", *[F.col(s).alias(f"v{i}") for i, s in enumerate(srcs)]))).alias(
            "_tail"
        )
    )
    w_prev = Window.partitionBy(partition_col).orderBy("_bk").rowsBetween(-preceding, -1)
    halo = tails.select(*part, F.flatten(F.collect_list("_tail").over(w_prev)).alias("_all")).select(
        *part,
        F.slice("_all", F.greatest(F.size("_all") - preceding + 1, F.lit(1)), preceding).alias("_halo"),
    )

    take = F.lit(preceding + 1) - F.col("_rn")
    h = F.coalesce(F.col("_halo"), F.array())
    need = F.slice(h, F.greatest(F.size(h) - take + 1, F.lit(1)), take)

    def h_count(i):
        return F.when(take > 0, F.size(F.filter(need, lambda x: x[f"v{i}"].isNotNull()))).otherwise(F.lit(0))

    def h_sum(i):
        return F.when(
            take > 0,
            F.aggregate(need, F.lit(0.0), lambda acc, x: acc + F.coalesce(x[f"v{i}"].cast("double"), F.lit(0.0))),
        ).otherwise(F.lit(0.0))

    means = [F.try_divide(F.col(f"_s_{n}") + h_sum(i), F.col(f"_c_{n}") + h_count(i)).alias(n) for i, n in enumerate(names)]
    helper = ["_bk", "_rn", "_n"] + [f"_{kind}_{n}" for n in names for kind in "sc"]
    return f.join(halo, part, "left").select(*f.columns, *means).drop(*helper)


def service_frame(job_records: DataFrame, bucket: str = "hour") -> DataFrame:
    """The service feature frame: one row per fact row, keyed by ``id``."""
    f = impute_features(job_records, keep=("id", "machine_id", "job_number", "start_time"))
    f = f.select(
        "*",
        *calendar_columns(),
        smoothed_ratio("setup_time", "job_duration").alias("setup_ratio"),
        smoothed_ratio("idle_time", "job_duration").alias("idle_ratio"),
        smoothed_ratio("maintenance_time", "job_duration").alias("maintenance_ratio"),
    )
    return rolling_means(f, MOVING_AVERAGES, bucket=bucket)


def moving_averages(job_records: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per fact row: the 7-job moving means of maintenance, efficiency, setup."""
    f = impute_features(job_records, keep=("id", "machine_id", "job_number", "start_time"))
    return rolling_means(f, MOVING_AVERAGES, bucket=bucket).select("id", "machine_id", *MOVING_AVERAGES)


# --------------------------------------------------------- newest rows per machine

def newest_first() -> list[Column]:
    """Newest job first: latest start, then job number and id descending
    (NULL job numbers last)."""
    return [F.desc("start_time"), F.desc_nulls_last("job_number"), F.desc("id")]


def newest_rows(job_records: DataFrame, n: int, partition_col: str = "machine_id", order=None) -> DataFrame:
    """Each machine's ``n`` newest rows with ``_rank`` 1..n (1 = newest)."""
    w = Window.partitionBy(partition_col).orderBy(*(order or newest_first()))
    return job_records.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)


def latest_per_machine(job_records: DataFrame) -> DataFrame:
    """Each machine's newest fact row (latest start, then job number and id
    descending, NULL job numbers last)."""
    return newest_rows(job_records, 1).select(
        "machine_id", "id", "job_number", "start_time", "maintenance_time", "running_time", "job_duration"
    )


def maintenance_history(job_records: DataFrame, n: int = 100) -> DataFrame:
    """Per machine over its ``n`` newest rows: mean, max and frequency of
    maintenance (NULL as 0)."""
    m = F.coalesce(F.col("maintenance_time"), F.lit(0))
    return newest_rows(job_records, n).groupBy("machine_id").agg(
        F.avg(m).alias("mean_seconds"),
        F.max(m).cast("double").alias("max_seconds"),
        (100.0 * F.count_if(m > 0) / F.count(F.lit(1))).alias("frequency_percent"),
        F.count(F.lit(1)).alias("jobs_used"),
    )


# ------------------------------------------------------------ script family


def script_frame(joblog: DataFrame) -> DataFrame:
    """One row per ``log_id`` with the script's guarded ratios and calendar parts."""
    rows = joblog.dropDuplicates(["log_id"])
    d = F.col("job_duration")

    def guarded(c):
        return F.when(d > 0, F.col(c) / d).otherwise(F.lit(0.0))

    end = repair_end_time("end_time")
    return rows.select(
        "*",
        guarded("running_time").alias("efficiency"),
        guarded("setup_time").alias("setup_ratio"),
        guarded("idle_time").alias("idle_ratio"),
        ((wall_micros(end) - wall_micros("start_time")) / 1_000_000).alias("actual_duration"),
        *calendar_columns(),
    )


def guarded_ratios(joblog: DataFrame) -> DataFrame:
    return script_frame(joblog).select("log_id", "efficiency", "setup_ratio", "idle_ratio", "actual_duration")


def maintenance_flags(joblog: DataFrame, p: float = 0.8) -> DataFrame:
    """Any-maintenance and above-the-fleet-80th-percentile flags per row."""
    rows = joblog.select("log_id", "maintenance_time").dropDuplicates(["log_id"])
    cut = exact_percentile(rows, "maintenance_time", p).select(F.col("value").alias("p80"))
    m = F.col("maintenance_time")
    return rows.crossJoin(F.broadcast(cut)).select(
        "log_id",
        F.coalesce((m > 0).cast("int"), F.lit(0)).alias("has_maintenance"),
        F.coalesce((m > F.col("p80")).cast("int"), F.lit(0)).alias("high_maintenance"),
        "p80",
    )
