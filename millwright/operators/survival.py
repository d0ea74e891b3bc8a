"""When machines will next need long maintenance, judged by the fleet's past intervals.

The Kaplan-Meier estimate counts machines that have not been maintained yet
as far as they have come.  It needs running sums over all distinct interval
lengths; these are formed within ranges of lengths, and only one row per
range is summed in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.metrics import DAY_MICROS, ts_literal, wall_micros
from millwright.operators.reports import HIGH_MAINTENANCE_SECONDS

RANGE_MICROS = DAY_MICROS // 24
# Ranges of the survival estimate, which lies between 0 and 1.
LEVELS = 4096
# ln(0) for sums: e to this power is 0.
GONE = -1e6


def service_intervals(job_records: DataFrame, as_of) -> DataFrame:
    """Per machine the spans between services: ``begin``, ``service`` (whether it began with one), ``length`` and ``finished``.

    A service is a start time with a long maintenance.  The first interval
    begins with the machine's first job; the last one lasts until ``as_of``.
    """
    jobs = job_records.where(F.col("start_time") <= ts_literal(as_of)).select("machine_id", "start_time", (F.col("maintenance_time") > HIGH_MAINTENANCE_SECONDS).alias("long"))
    first = jobs.groupBy("machine_id").agg(F.min("start_time").alias("start_time")).withColumn("service", F.lit(False))
    services = jobs.where("long").select("machine_id", "start_time", F.lit(True).alias("service"))
    begins = first.union(services).groupBy("machine_id", F.col("start_time").alias("begin")).agg(F.max("service").alias("service"))
    begins = begins.select("*", F.to_date("begin").alias("_day"))
    # The next interval begins on the same day, or first on the machine's next day that has one.
    days = begins.groupBy("machine_id", "_day").agg(F.min("begin").alias("_first"))
    days = days.select("machine_id", "_day", F.lead("_first").over(Window.partitionBy("machine_id").orderBy("_day")).alias("_later"))
    same_day = F.lead("begin").over(Window.partitionBy("machine_id", "_day").orderBy("begin"))
    end = begins.join(days, ["machine_id", "_day"]).withColumn("_end", F.coalesce(same_day, "_later"))
    length = wall_micros(F.coalesce("_end", ts_literal(as_of))) - wall_micros("begin")
    return end.select("machine_id", "begin", "service", length.alias("length"), F.col("_end").isNotNull().alias("finished"))


def _running(points: DataFrame, value: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all lengths up to a row's, its own included."""
    ranged = points.withColumn("_range", F.expr(f"length div {RANGE_MICROS}"))
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy("length"))
    return ranged.withColumn("_within", within).join(sums, "_range").withColumn("total", F.col("_before") + F.col("_within")).drop("_range", "_within", "_before")


def survival_curve(intervals: DataFrame, asked: DataFrame) -> DataFrame:
    """The estimate at every distinct length of ``intervals`` and ``asked``.

    Columns: ``length``, ``reached`` (intervals at least that long),
    ``drops`` (whether the estimate falls there) and ``survival``.
    """
    points = intervals.select("length", F.col("finished").cast("long").alias("ended"), F.lit(1).cast("long").alias("n"))
    points = points.union(asked.select("length", F.lit(0), F.lit(0))).groupBy("length").agg(F.sum("ended").alias("ended"), F.sum("n").alias("n"))
    everything = intervals.agg(F.count("*").alias("_all"))
    points = _running(points, "n").crossJoin(F.broadcast(everything)).withColumn("reached", F.col("_all") - F.col("total") + F.col("n"))
    factor = F.when(F.col("ended") == 0, 0.0).when(F.col("ended") == F.col("reached"), GONE).otherwise(F.log1p(-F.col("ended") / F.col("reached")))
    curve = _running(points.select("length", "reached", "ended", factor.alias("factor")), "factor")
    return curve.select("length", "reached", (F.col("ended") > 0).alias("drops"), F.exp("total").alias("survival"))


def _first_below(targets: DataFrame, curve: DataFrame) -> DataFrame:
    """For every (machine, target) the smallest length at which the estimate is no higher than the target."""
    steps = curve.where("drops").select(F.col("survival").alias("at"), F.lit(1).alias("_step"), "length", F.lit(None).cast("string").alias("machine_id"))
    rows = steps.union(targets.select("target", F.lit(0), F.lit(None).cast("long"), "machine_id")).withColumn("_level", F.floor(F.col("at") * LEVELS))
    down = Window.partitionBy("_level").orderBy(F.desc("at"), "_step", "length").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = rows.groupBy("_level").agg(F.min("length").alias("_least"))
    lower = Window.orderBy(F.desc("_level")).rowsBetween(1, Window.unboundedFollowing)
    levels = levels.select("_level", F.first("_least", ignorenulls=True).over(lower).alias("_next"))
    found = rows.withColumn("_here", F.first("length", ignorenulls=True).over(down)).where("_step = 0").join(levels, "_level")
    return found.select("machine_id", F.coalesce("_here", "_next").alias("median"))


def time_to_maintenance(job_records: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per machine: last service, time since then, the chance of a service within ``days`` and its median date.

    A chance is NULL where no interval is long enough to tell, a median date
    where the estimate never falls to half.
    """
    intervals = service_intervals(job_records, as_of)
    ahead = F.col("length") + days * DAY_MICROS
    now = intervals.where("not finished").withColumn("ahead", ahead)
    curve = survival_curve(intervals, now.select(F.col("ahead").alias("length")))
    here = now.join(curve.select("length", F.col("survival").alias("s")), "length")
    both = here.join(curve.select(F.col("length").alias("ahead"), F.col("survival").alias("later"), "reached"), "ahead")
    medians = _first_below(here.select("machine_id", (F.col("s") / 2 + 1e-9).alias("target")), curve)
    until = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("median") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return both.join(medians, both["machine_id"].eqNullSafe(medians["machine_id"])).select(
        both["machine_id"],
        F.when(F.col("service"), F.col("begin")).alias("last_service"),
        F.expr("length div 1000000").alias("elapsed_seconds"),
        F.when((F.col("reached") > 0) & (F.col("s") > 0), 1 - F.col("later") / F.col("s")).alias("chance_7_days" if days == 7 else f"chance_{days}_days"),
        (F.col("begin") + until).alias("median_service"),
    )
