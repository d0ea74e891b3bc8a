"""Reports that set jobs against the shift calendar.

A job belongs to a machine and a span of time, and so does a shift.  Both
are cut at midnight, so that Spark can join them on machine and day; no pair
of rows from different days is ever compared, and a machine with a large
share of all jobs is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.metrics import DAY_MICROS, efficiency, ts_literal, wall_micros
from millwright.schemas import DOWNTIME_CATEGORIES, PLANNED_CATEGORIES


def _zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0))


def _day(micros: str) -> str:
    return f"({micros} - pmod({micros}, {DAY_MICROS})) div {DAY_MICROS}"


def covered_parts(spans: DataFrame) -> DataFrame:
    """What the spans of each machine cover together, as parts that don't overlap.

    ``spans`` has ``machine_id`` and the microseconds ``since`` and ``until``
    (later than ``since``); the result adds ``day`` and no part crosses
    midnight.  A span of many days costs two rows, not one per day: whole
    days are counted where they begin and end, and only then written out
    once for all spans of a machine.
    """
    days = spans.select("machine_id", "since", "until", F.expr(_day("since")).alias("first"), F.expr(_day("(until - 1)")).alias("last"))
    ends = days.select(
        "machine_id",
        F.expr(f"""inline(filter(array(
            struct(first as day, since as since, least(until, (first + 1) * {DAY_MICROS}) as until),
            if(last > first, struct(last as day, last * {DAY_MICROS} as since, until as until), null)), part -> part is not null))"""),
    )
    changes = days.where("last - first > 1").select("machine_id", F.expr("inline(array(struct(first + 1 as day, 1L as change), struct(last as day, -1L as change)))"))
    machine = Window.partitionBy("machine_id").orderBy("day")
    whole = (
        changes.groupBy("machine_id", "day")
        .agg(F.sum("change").alias("change"))
        .select("machine_id", "day", F.sum("change").over(machine).alias("open"), F.lead("day").over(machine).alias("next"))
        .where("open > 0")
        .select("machine_id", F.explode(F.expr("sequence(day, next - 1)")).alias("day"))
        .selectExpr("machine_id", "day", f"day * {DAY_MICROS} as since", f"(day + 1) * {DAY_MICROS} as until")
    )
    earlier = Window.partitionBy("machine_id", "day").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.greatest("since", F.max("until").over(earlier)), "since")
    return ends.union(whole).distinct().withColumn("since", reached).where("until > since")


def unlogged_shift_time(job_records: DataFrame, shift_calendar: DataFrame, as_of) -> DataFrame:
    """Per shift that ended by ``as_of``: its length and how much of it no job covers, in whole seconds.

    A job without an end covers the time up to ``as_of``, one that ends
    before it starts covers none.  Time under several jobs counts once.
    """
    now = ts_literal(as_of)
    jobs = job_records.select("machine_id", wall_micros("start_time").alias("since"), wall_micros(F.least(F.coalesce("end_time", now), now)).alias("until"))
    shifts = shift_calendar.where((F.col("start_time") < F.col("end_time")) & (F.col("end_time") <= now)).select(
        "shift_id", "machine_id", "shift_name", "start_time", wall_micros("start_time").alias("begin"), wall_micros("end_time").alias("end")
    )
    by_day = shifts.withColumn("day", F.explode(F.expr(f"sequence({_day('begin')}, {_day('(end - 1)')})")))
    shared = F.greatest(F.lit(0), F.least("until", "end") - F.greatest("since", "begin"))
    return (
        by_day.join(covered_parts(jobs.where("until > since")), ["machine_id", "day"], "left")
        .groupBy("shift_id", "machine_id", "shift_name", "start_time", "begin", "end")
        .agg(F.coalesce(F.sum(F.when(F.col("since").isNotNull(), shared)), F.lit(0)).alias("logged"))
        .selectExpr(
            "shift_id", "machine_id", "shift_name", "start_time",
            "(end - begin) div 1000000 as shift_seconds",
            "logged div 1000000 as logged_seconds",
            "(end - begin) div 1000000 - logged div 1000000 as unlogged_seconds",
        )
    )


def with_shift(job_records: DataFrame, shift_calendar: DataFrame) -> DataFrame:
    """Every job with the ``shift_name`` of the shift in which it started, else NULL.

    Of overlapping shifts the one that started last counts, then the one
    with the greatest ``shift_id``.  The few shifts of a machine and day
    travel as one array, so no job is ever doubled.
    """
    shifts = shift_calendar.where("start_time < end_time").select(
        F.col("machine_id").alias("_machine"),
        F.explode(F.expr("sequence(to_date(start_time), to_date(end_time))")).alias("_day"),
        F.struct("start_time", "shift_id", "end_time", "shift_name").alias("_shift"),
    )
    latest_first = F.sort_array(F.collect_list("_shift"), asc=False).alias("_shifts")
    days = shifts.groupBy("_machine", "_day").agg(latest_first)
    same = (F.col("machine_id") == F.col("_machine")) & (F.to_date("start_time") == F.col("_day"))
    running = F.expr("filter(_shifts, shift -> shift.start_time <= start_time and start_time < shift.end_time)")
    return job_records.join(days, same, "left").withColumn("shift_name", F.get(running, 0)["shift_name"]).drop("_machine", "_day", "_shifts")


def shift_efficiency(job_records: DataFrame, shift_calendar: DataFrame) -> DataFrame:
    """Per machine and shift name, all days together: jobs, running time, downtime and mean efficiency.

    Jobs outside every shift have the shift name NULL, so the jobs of all
    rows add up to the table.  NULL measures count as 0.
    """
    unplanned = [c for c in DOWNTIME_CATEGORIES if c not in PLANNED_CATEGORIES]
    jobs = job_records.select(
        "machine_id",
        "start_time",
        _zero("running_time").alias("running"),
        sum((_zero(c) for c in PLANNED_CATEGORIES), F.lit(0)).alias("planned"),
        sum((_zero(c) for c in unplanned), F.lit(0)).alias("unplanned"),
        efficiency(_zero("running_time")).alias("eff"),
    )
    return with_shift(jobs, shift_calendar).groupBy("machine_id", "shift_name").agg(
        F.count("*").alias("jobs"),
        F.sum("running").cast("long").alias("running_seconds"),
        F.sum("planned").cast("long").alias("planned_downtime_seconds"),
        F.sum("unplanned").cast("long").alias("unplanned_downtime_seconds"),
        (100 * F.avg("eff")).alias("efficiency_percent"),
    )


def oee_by_machine(job_records: DataFrame, shift_calendar: DataFrame, cycle_times: DataFrame, scrap_reports: DataFrame) -> DataFrame:
    """Availability, performance, quality and their product per machine and date.

    Jobs, shifts and rejects are each summed to machine and date before they
    meet, so none multiplies another.  Shifts that start after the newest job
    are left out; dates with rejects alone have no row.  A factor whose
    divisor isn't above 0 is NULL.
    """
    date = F.to_date("start_time").alias("date")
    jobs = job_records.groupBy("machine_id", date, "part_number").agg(
        F.sum(_zero("running_time")).alias("running"), F.sum(_zero("parts_produced")).alias("parts")
    )
    ideal = cycle_times.groupBy("machine_id", "part_number").agg(F.max_by("ideal_cycle_seconds", "cycle_id").alias("ideal"))
    timed = F.col("ideal").isNotNull()
    made = jobs.join(ideal, ["machine_id", "part_number"], "left").select(
        "machine_id", "date", "running", "parts",
        F.when(timed, F.col("parts") * F.col("ideal")).alias("ideal_seconds"),
        F.when(timed, F.col("running")).alias("timed_running"),
        F.lit(True).alias("shown"),
    )
    newest = job_records.agg(F.max("start_time").alias("newest"))
    planned = shift_calendar.join(F.broadcast(newest), F.col("start_time") <= F.col("newest")).select(
        "machine_id", date, _zero("planned_seconds").alias("planned"), F.lit(True).alias("shown")
    )
    rejected = scrap_reports.select("machine_id", date, _zero("parts_rejected").alias("rejected"), F.lit(False).alias("shown"))
    facts = made.unionByName(planned, allowMissingColumns=True).unionByName(rejected, allowMissingColumns=True)
    total = facts.groupBy("machine_id", "date").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("planned", "running", "parts", "ideal_seconds", "timed_running", "rejected")),
        F.max("shown").alias("shown"),
    )

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    factors = total.where("shown").select(
        "machine_id",
        "date",
        F.col("planned").cast("long").alias("planned_seconds"),
        ratio("running", "planned").alias("availability"),
        ratio("ideal_seconds", "timed_running").alias("performance"),
        F.when(F.col("parts") > 0, F.greatest(F.lit(0.0), 1 - F.col("rejected") / F.col("parts"))).alias("quality"),
    )
    return factors.withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))
