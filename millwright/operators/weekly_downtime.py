"""Forecast of each machine's downtime in the coming week, from its past weeks.

Jobs are summed to one row per machine and week first, so training works on
machines times weeks, however many jobs there are.  Weeks count back from
``as_of``: week 1 is the newest, week 0 the coming one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.metrics import DAY_MICROS, ts_literal, wall_micros
from millwright.schemas import DOWNTIME_CATEGORIES

WEEK_FEATURES = ("last_week", "last_month", "ever")


def weekly_downtime(job_records: DataFrame, as_of) -> DataFrame:
    """Downtime of every machine and week from its first job to week 0, with what was known before that week.

    ``last_week``, ``last_month`` and ``ever`` are the machine's mean weekly
    downtime over the one, the four and all weeks before; they are NULL in its
    first week.  A week without jobs has no downtime, and NULL categories count
    as 0.  ``downtime`` is NULL in week 0.
    """
    rows = job_records.filter(F.col("start_time") < ts_literal(as_of))
    age = wall_micros(ts_literal(as_of)) - wall_micros("start_time")
    week = F.ceil(age / (7 * DAY_MICROS)).cast("int")
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in DOWNTIME_CATEGORIES), F.lit(0))
    sums = rows.groupBy("machine_id", week.alias("week")).agg(F.sum(total).cast("long").alias("downtime"))
    weeks = sums.groupBy("machine_id").agg(F.max("week").alias("first")).select("machine_id", F.explode(F.sequence(F.lit(0), "first")).alias("week"))
    filled = weeks.join(sums, ["machine_id", "week"], "left").withColumn(
        "downtime", F.when(F.col("week") > 0, F.coalesce("downtime", F.lit(0)))
    )

    def before(rows: int) -> Column:
        return F.avg("downtime").over(Window.partitionBy("machine_id").orderBy(F.desc("week")).rowsBetween(rows, -1))

    return filled.select("*", before(-1).alias("last_week"), before(-4).alias("last_month"), before(Window.unboundedPreceding).alias("ever"))


def fit_weeks(weeks: DataFrame) -> PipelineModel | None:
    """A linear model of a week's downtime from the weeks before it; None if no machine has two weeks."""
    train = weeks.dropna(subset=["downtime", *WEEK_FEATURES])
    if train.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(WEEK_FEATURES), outputCol="_features")
    return Pipeline(stages=[assembler, LinearRegression(featuresCol="_features", labelCol="downtime", regParam=0.01)]).fit(train)


def predict_weeks(weeks: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_seconds``, never negative.

    A machine's first week is predicted as if it had had no downtime before.
    Without a model, the week before is repeated.
    """
    known = weeks.fillna(0.0, subset=list(WEEK_FEATURES))
    scored = known.withColumn("prediction", F.col("last_week")) if model is None else model.transform(known).drop("_features")
    return scored.withColumn("predicted_seconds", F.greatest("prediction", F.lit(0.0))).drop("prediction")
