"""Cleaning and conforming source rows into typed fact rows.

The per-value helpers of the source system become jobs over whole tables
built from native column expressions (see ``millwright.functions``).  A
conformed row keeps its ``log_id`` so it can be traced back; rows that
cannot be loaded are kept aside with a reason instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.cleaning import (
    clean_machine_id,
    normalize_state,
    parse_duration,
    parse_timestamp,
    repair_end_time,
    seconds_between,
    text_flag,
    truncated_number,
)
from millwright.schemas import (
    DOWNTIME_CATEGORIES,
    PLANNED_CATEGORIES,
    TIME_COLUMNS,
)

# Export column of each conformed time column: the name without underscores,
# except running time which the collector calls run_time.
EXPORT_TIME_COLUMNS = {"running_time": "run_time"} | {
    c: c.replace("_", "") for c in DOWNTIME_CATEGORIES
}

# Export column name of each duration text, as the collector writes it.
EXPORT_DURATION_COLUMNS = ("jobduration", "run_time") + tuple(
    c.replace("_", "") for c in DOWNTIME_CATEGORIES
)


# Columns of a conformed job-log row: its log id, then the fact columns.
CONFORMED_COLUMNS = (
    "log_id",
    "machine_id",
    "job_number",
    "start_time",
    "end_time",
    "state",
    "part_number",
    "emp_id",
    "operator_name",
    "op_number",
    "parts_produced",
    "job_duration",
) + TIME_COLUMNS


def distinct_log(joblog: DataFrame) -> DataFrame:
    """One row per ``log_id`` (a re-delivered row is an exact copy)."""
    return joblog.dropDuplicates(["log_id"])


def distinct_lines(export: DataFrame) -> DataFrame:
    """One row per export ``line_id`` (a re-delivered file repeats its lines)."""
    return export.dropDuplicates(["line_id"])


def _reject_reason():
    return (
        F.when(F.col("machine_id").isNull(), F.lit("no_machine_id"))
        .when(F.col("start_time").isNull(), F.lit("no_start_time"))
        .when(F.col("state").isNull(), F.lit("no_state"))
    )


def conform_rows(rows: DataFrame, carry=()) -> DataFrame:
    """Raw job-log rows to fact columns plus ``log_id`` and ``reject_reason``.

    Machine ids are cleaned, states normalised, placeholder end times
    removed, the duration recomputed from the timestamps (the source's own
    duration is ignored) and missing counts and times set to 0.  Columns
    named in ``carry`` pass through unchanged.
    """
    end = repair_end_time("end_time")
    z = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("parts_produced",) + TIME_COLUMNS}
    out = rows.select(
        "log_id",
        clean_machine_id("machine").alias("machine_id"),
        "job_number",
        "part_number",
        normalize_state("state").alias("state"),
        "start_time",
        end.alias("end_time"),
        "emp_id",
        "operator_name",
        "op_number",
        z["parts_produced"],
        seconds_between("start_time", end).alias("job_duration"),
        *[z[c] for c in TIME_COLUMNS],
        F.col("machine").alias("_raw_machine"),
        F.col("state").alias("_raw_state"),
        *carry,
    )
    return out.withColumn("reject_reason", _reject_reason())


def conform_jobs(joblog: DataFrame) -> DataFrame:
    """Accepted distinct rows of the job log as typed fact columns."""
    c = conform_rows(distinct_log(joblog))
    return c.filter(F.col("reject_reason").isNull()).select(*CONFORMED_COLUMNS)


def reject_jobs(joblog: DataFrame) -> DataFrame:
    """Distinct rows that cannot be loaded, with the first reason that applies."""
    c = conform_rows(joblog).filter(F.col("reject_reason").isNotNull())
    return distinct_log(
        c.select(
            "log_id",
            "reject_reason",
            F.col("_raw_machine").alias("machine"),
            F.col("_raw_state").alias("state"),
        )
    )


def repair_end_times(joblog: DataFrame) -> DataFrame:
    return distinct_log(joblog.select("log_id", "end_time")).select(
        "log_id", repair_end_time("end_time").alias("end_time")
    )


def job_metrics(joblog: DataFrame) -> DataFrame:
    """Per distinct row: total downtime, duration from timestamps, efficiency %."""
    down = sum((F.coalesce(F.col(c), F.lit(0)) for c in DOWNTIME_CATEGORIES), F.lit(0))
    dur = seconds_between("start_time", repair_end_time("end_time"))
    run = F.coalesce(F.col("running_time"), F.lit(0))
    metrics = joblog.select(
        "log_id",
        F.greatest(down, F.lit(0)).cast("long").alias("total_downtime"),
        dur.alias("job_duration"),
        F.when(dur > 0, 100.0 * run / dur)
        .when(dur.isNotNull(), F.lit(0.0))
        .alias("efficiency_percentage"),
    )
    return distinct_log(metrics)


def clean_machine_ids(joblog: DataFrame) -> DataFrame:
    """Every distinct raw machine value with its cleaned id."""
    raw = joblog.select("machine").filter(F.col("machine").isNotNull()).distinct()
    return raw.select("machine", clean_machine_id("machine").alias("machine_id"))


def normalize_states(joblog: DataFrame, export: DataFrame) -> DataFrame:
    """Every distinct raw state of the log and the export, normalised."""
    raw = (
        joblog.select(F.col("state").alias("raw_state"))
        .unionByName(export.select(F.col("status").alias("raw_state")))
        .filter(F.col("raw_state").isNotNull())
        .distinct()
    )
    return raw.select("raw_state", normalize_state("raw_state").alias("state"))


def downtime_rows(
    jobs: DataFrame, id_col: str, duration_col: str = "job_duration", carry=()
) -> DataFrame:
    """One row per job and downtime category with a positive duration.

    ``percentage_of_job`` is 100 x duration / job duration (0 when the job
    duration is not positive), unrounded; setup and break/shift change are
    planned.  Running time never yields a row.
    """
    stacked = jobs.select(
        id_col,
        duration_col,
        *carry,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("downtime_type"), F.col(c).cast("long").alias("duration"))
                    for c in DOWNTIME_CATEGORIES
                ]
            )
        ),
    )
    d = F.col(duration_col)
    return stacked.filter(F.col("duration") > 0).select(
        id_col,
        "downtime_type",
        "duration",
        F.when(d > 0, 100.0 * F.col("duration") / d).otherwise(F.lit(0.0)).alias("percentage_of_job"),
        F.col("downtime_type").isin(*PLANNED_CATEGORIES).alias("is_planned"),
        *carry,
    )


def downtime_unpivot(joblog: DataFrame) -> DataFrame:
    return downtime_rows(conform_jobs(joblog), "log_id")


def latest_job_versions(joblog: DataFrame) -> DataFrame:
    """One current version per logical job key: the greatest ``log_id`` wins.

    Grouping treats a NULL ``job_number`` as one value, which is the
    null-safe key.  Copies of a row are identical, so no separate
    de-duplication pass is needed: ``versions`` counts the key's distinct
    ids (a handful per key), and ``max_by`` is a partial aggregate, so a
    busy machine's keys combine on each executor before the one shuffle.
    """
    c = conform_rows(joblog).filter(F.col("reject_reason").isNull())
    return c.groupBy("job_number", "machine_id", "start_time").agg(
        F.max("log_id").alias("log_id"),
        F.max_by("state", "log_id").alias("state"),
        F.size(F.collect_set("log_id")).cast("long").alias("versions"),
    )


def late_arrivals(joblog: DataFrame, lookback: int = 0, bucket_width: int = 1 << 20) -> DataFrame:
    """Rows that a start-time high-water mark would skip.

    ``mark`` is the greatest start time among rows logged before (smaller
    ``log_id``).  Computed as a distributed prefix maximum: rows are cut
    into ``log_id`` ranges of ``bucket_width``; a running maximum inside each
    range (one window partition per range) is combined with the maximum of
    all earlier ranges (one small row per range), so no task ever orders the
    whole log.
    """
    rows = distinct_log(joblog.select("log_id", "start_time")).filter(
        F.col("start_time").isNotNull()
    )
    rows = rows.withColumn("_b", F.floor(F.col("log_id") / bucket_width))
    within = Window.partitionBy("_b").orderBy("log_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.max("start_time").over(within))
    per_bucket = rows.groupBy("_b").agg(F.max("start_time").alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_b", F.max("_bmax").over(before).alias("_prev"))
    marked = rows.join(prefix, "_b").withColumn("mark", F.greatest("_in", "_prev"))
    late = marked.filter(
        F.col("start_time") < F.col("mark") - F.make_dt_interval(secs=F.lit(lookback))
    )
    return late.select(
        "log_id",
        "start_time",
        "mark",
        seconds_between("start_time", "mark").alias("lag_seconds"),
    )


# ----------------------------------------------------------------- export text


def coerce_numeric(export: DataFrame) -> DataFrame:
    """Export counts as integers: decimal text truncated toward zero, else NULL."""
    return distinct_lines(export).select(
        "line_id",
        truncated_number("partsproduced").alias("parts_produced"),
        truncated_number("opnumber").alias("op_number"),
    )


def coerce_temporal(export: DataFrame) -> DataFrame:
    """Export begin and finish texts as timestamps in the accepted formats only."""
    return distinct_lines(export).select(
        "line_id",
        parse_timestamp("begin_time").alias("start_time"),
        parse_timestamp("finish_time").alias("end_time"),
    )


def parse_durations(export: DataFrame) -> DataFrame:
    """Every duration text of the export in seconds (NULL when unparseable)."""
    return distinct_lines(export).select(
        "line_id", *[parse_duration(c).alias(c) for c in EXPORT_DURATION_COLUMNS]
    )


def time_categories(export: DataFrame) -> DataFrame:
    """Running time and the eleven categories in seconds; missing or bad gives 0."""
    return distinct_lines(export).select(
        "line_id",
        *[
            F.coalesce(parse_duration(src), F.lit(0)).alias(dst)
            for dst, src in EXPORT_TIME_COLUMNS.items()
        ],
    )


def coerce_boolean(equipment: DataFrame, employees: DataFrame) -> DataFrame:
    """Text active flags of the machine and employee masters as booleans."""
    return equipment.select(
        F.lit("equipment").alias("source"),
        F.col("machine_number").alias("source_key"),
        text_flag("in_service").alias("flag"),
    ).unionByName(
        employees.select(
            F.lit("employees").alias("source"),
            F.col("employee_id").alias("source_key"),
            text_flag("active").alias("flag"),
        )
    )


def conform_export_lines(export: DataFrame) -> DataFrame:
    """Export lines as conformed job rows, before key reduction.

    Keeps ``line_id``, ``batch_no`` and ``sent_at`` for ordering; durations
    that cannot be parsed count as 0, counts as NULL (op number) or 0.
    """
    start = parse_timestamp("begin_time")
    end = repair_end_time(parse_timestamp("finish_time"))
    out = export.select(
        "line_id",
        "batch_no",
        "sent_at",
        clean_machine_id("machineid").alias("machine_id"),
        F.col("jobnumber").alias("job_number"),
        F.col("partnumber").alias("part_number"),
        normalize_state("status").alias("state"),
        start.alias("start_time"),
        end.alias("end_time"),
        F.col("empid").alias("emp_id"),
        F.col("operatorname").alias("operator_name"),
        truncated_number("opnumber").alias("op_number"),
        F.coalesce(truncated_number("partsproduced"), F.lit(0)).alias("parts_produced"),
        seconds_between(start, end).alias("job_duration"),
        *[
            F.coalesce(parse_duration(src), F.lit(0)).alias(dst)
            for dst, src in EXPORT_TIME_COLUMNS.items()
        ],
    )
    return out.filter(
        F.col("machine_id").isNotNull() & F.col("start_time").isNotNull() & F.col("state").isNotNull()
    )
