"""Maintenance-time regression: split, scaling statistics, forest, scoring.

The regression is MLlib's random forest.  Risk bands and schedules take a
prediction column, so any predictor can feed them: a fitted forest, or the
moving-average baseline (the mean maintenance of a machine's newest seven
jobs), which needs no training and is what the jobs use by default.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.metrics import as_datetime, efficiency, ts_literal
from millwright.operators.features import newest_rows

# Prediction thresholds (seconds) and the service interval of each band.
HIGH_RISK_SECONDS = 3600
MEDIUM_RISK_SECONDS = 1800
SERVICE_DAYS = {"HIGH": 7, "MEDIUM": 14, "LOW": 30}

# Rows of one training partition, whose samples are kept in memory between levels.
PARTITION_ROWS = 1_000_000


class InsufficientData(ValueError):
    """Too few complete rows to train or evaluate."""


def complete_rows(frame: DataFrame, features, label: str) -> DataFrame:
    return frame.dropna(subset=[*features, label])


def split_column(key_col: str = "id", test_fraction: float = 0.2, seed: int = 42) -> Column:
    """'train' or 'test' from a hash of the key: independent of partitioning."""
    u = F.pmod(F.xxhash64(F.col(key_col).cast("string"), F.lit(seed)), F.lit(1 << 52)).cast("double") / float(
        1 << 52
    )
    return F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(
    frame: DataFrame,
    features,
    label: str,
    key_col: str = "id",
    test_fraction: float = 0.2,
    seed: int = 42,
    min_rows: int = 100,
) -> DataFrame:
    """Complete rows with a ``split`` column; fewer than ``min_rows`` fails."""
    rows = complete_rows(frame, features, label)
    n = rows.count()
    if n < min_rows:
        raise InsufficientData(f"{n} complete rows; at least {min_rows} are needed")
    return rows.withColumn("split", split_column(key_col, test_fraction, seed))


def scaling_statistics(frame: DataFrame, features) -> DataFrame:
    """Per feature: mean, population deviation and scale (1 for a constant)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = frame.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std"))
          for f in features]
    )
    return wide.select(F.inline(entries)).select(
        "feature", "mean", "std", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale")
    )


def random_forest(
    features, label: str, num_trees: int = 100, max_depth: int = 10, seed: int = 42
) -> Pipeline:
    """Assembler plus forest.  Trees split on thresholds, so standardizing
    the features would not change a prediction and is left out."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="skip")
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=label,
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        seed=seed,
        # keep each row's node id between levels instead of re-walking the
        # trees: same trees, far fewer passes for deep forests; the cache is
        # checkpointed every 10 levels when a checkpoint folder is set
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, forest])


def training_partitions(train: DataFrame, rows_each: int = PARTITION_ROWS) -> DataFrame:
    """``train`` in about one partition per core, or more to hold at most some ``rows_each`` rows in each.

    Every partition sends a histogram of each tree node at every level, so
    many small partitions shuffle far more than the rows they hold.
    """
    wanted = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // rows_each))
    return train.coalesce(wanted)


def grouped_by_leaf(rows: DataFrame, features, label: str) -> DataFrame:
    """Features and label of ``rows``, with the rows of a partition that fall into one leaf of a single tree side by side.

    A deep forest has far more histograms than a processor's cache holds.
    Rows that are alike add to the same few of them, so training is much
    faster if they follow each other.
    """
    tree = random_forest(features, label, num_trees=1).fit(rows)
    tree.stages[-1].setLeafCol("_leaf")
    placed = tree.transform(rows.select(*features, label))
    leaf = vector_to_array("_leaf")[0]
    return placed.select(*features, label, leaf.alias("_leaf")).sortWithinPartitions("_leaf").drop("_leaf")


def fit_forest(train: DataFrame, features, label: str, **params) -> PipelineModel:
    return random_forest(features, label, **params).fit(grouped_by_leaf(training_partitions(train), features, label))


def regression_metrics(scored: DataFrame, label: str, prediction: str, n_train: int | Column = 0) -> DataFrame:
    """Mean absolute error, R^2 and row counts in one aggregate pass.

    R^2 = 1 - SSE / SST, NULL when SST is 0.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    n_train_col = n_train if isinstance(n_train, Column) else F.lit(int(n_train))
    return stats.select(
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.nullif(F.col("_sst"), F.lit(0.0)))).alias("r2"),
        n_train_col.cast("long").alias("n_train"),
        "n_test",
    )


def feature_importance(model: PipelineModel, features, top: int = 5, spark=None) -> DataFrame:
    """The ``top`` features by impurity importance (importances sum to 1)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    ranked = sorted(zip(features, values), key=lambda fv: (-fv[1], fv[0]))[:top]
    rows = [(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def risk_level(prediction, high=HIGH_RISK_SECONDS, medium=MEDIUM_RISK_SECONDS) -> Column:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p > high, F.lit("HIGH")).when(p > medium, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def service_days(level_col) -> Column:
    c = F.col(level_col) if isinstance(level_col, str) else level_col
    out = F.lit(SERVICE_DAYS["LOW"])
    for level in ("MEDIUM", "HIGH"):
        out = F.when(c == level, F.lit(SERVICE_DAYS[level])).otherwise(out)
    return out


# --------------------------------------------------------------- baseline


def baseline_latest(job_records: DataFrame, window: int = 7, history: int = 100) -> DataFrame:
    """Per machine from its newest ``history`` rows (NULL measures as 0):

    ``predicted`` = mean maintenance of the newest ``window`` rows (the
    moving-average baseline, equal to the newest row's 7-job mean),
    ``newest_eff`` = efficiency of the newest row, and the maintenance
    mean, maximum and frequency over all ``history`` rows.
    """
    m = F.coalesce(F.col("maintenance_time"), F.lit(0))
    eff = efficiency(F.coalesce(F.col("running_time"), F.lit(0)), F.coalesce(F.col("job_duration"), F.lit(0)))
    rows = newest_rows(job_records, max(history, window))
    return rows.groupBy("machine_id").agg(
        F.avg(F.when(F.col("_rank") <= window, m)).alias("predicted"),
        F.max(F.when(F.col("_rank") == 1, eff)).alias("newest_eff"),
        F.avg(F.when(F.col("_rank") <= history, m)).alias("mean_seconds"),
        F.max(F.when(F.col("_rank") <= history, m)).cast("double").alias("max_seconds"),
        (100.0 * F.count_if((F.col("_rank") <= history) & (m > 0)) / F.count_if(F.col("_rank") <= history)).alias(
            "frequency_percent"
        ),
    )


def predict_risk(latest: DataFrame, machine_ids=None) -> DataFrame:
    """Risk band of each machine's predicted maintenance (``predicted``)."""
    out = latest
    if machine_ids is not None:
        out = out.filter(F.col("machine_id").isin(list(machine_ids)))
    return out.select(
        "machine_id",
        F.col("predicted").cast("double").alias("predicted_maintenance_time"),
        risk_level("predicted").alias("risk_level"),
        (100.0 * F.col("newest_eff")).alias("recent_efficiency"),
    )


def maintenance_schedule(latest: DataFrame, as_of, days_ahead: int = 30) -> DataFrame:
    """Next service date per machine from its predicted maintenance."""
    if not 1 <= days_ahead <= 90:
        raise ValueError("days_ahead must be between 1 and 90")
    level = risk_level("predicted")
    days = F.least(service_days(level), F.lit(days_ahead))
    start = as_datetime(as_of)
    return latest.select(
        "machine_id",
        F.col("predicted").cast("double").alias("predicted_maintenance_seconds"),
        level.alias("priority"),
        days.cast("int").alias("days_until_maintenance"),
        F.timestamp_add("DAY", days, ts_literal(start)).alias("next_maintenance_date"),
        (100.0 * F.col("newest_eff")).alias("current_efficiency_percent"),
        "mean_seconds",
        "max_seconds",
        "frequency_percent",
    )


def relative_risk(joblog: DataFrame, window: int = 7, recent: int = 10, predictions: DataFrame | None = None) -> DataFrame:
    """Script variant over raw machines: the baseline prediction (mean
    maintenance of the newest ``window`` distinct rows) against the fleet
    mean, and the mean efficiency of the newest ``recent`` rows.

    ``predictions`` (``machine``, ``prediction``), such as those of a fitted
    forest, take the place of the baseline for the machines that they hold.
    """
    rows = joblog.dropDuplicates(["log_id"]).filter(
        F.col("machine").isNotNull() & F.col("start_time").isNotNull()
    )
    m = F.coalesce(F.col("maintenance_time"), F.lit(0))
    fleet = rows.agg(F.avg(m).alias("fleet_mean"))
    newest = newest_rows(
        rows, max(window, recent), partition_col="machine", order=[F.desc("start_time"), F.desc("log_id")]
    )
    per = newest.groupBy("machine").agg(
        F.avg(F.when(F.col("_rank") <= window, m)).alias("predicted_maintenance"),
        F.avg(F.when(F.col("_rank") <= recent, efficiency())).alias("recent_efficiency"),
    )
    if predictions is not None:
        per = per.join(predictions, "machine", "left").withColumn(
            "predicted_maintenance", F.coalesce("prediction", "predicted_maintenance")
        )
    p, f = F.col("predicted_maintenance"), F.col("fleet_mean")
    level = F.when(p > 2 * f, F.lit("HIGH")).when(p > f, F.lit("MEDIUM")).otherwise(F.lit("LOW"))
    return per.crossJoin(F.broadcast(fleet)).select(
        "machine", "predicted_maintenance", level.alias("risk_level"), "fleet_mean", "recent_efficiency"
    )


def model_latest(job_records: DataFrame, fitted: PipelineModel, frame: DataFrame, history: int = 100) -> DataFrame:
    """``baseline_latest`` with ``predicted`` replaced by a fitted model's
    prediction for each machine's newest feature row (``frame`` is the
    service feature frame of ``job_records``)."""
    newest = newest_rows(frame, 1).drop("_rank")
    scored = fitted.transform(newest).select("machine_id", F.col("prediction").alias("_model"))
    stats = baseline_latest(job_records, history=history)
    return stats.join(scored, "machine_id", "left").select(
        "machine_id",
        F.coalesce(F.col("_model"), F.col("predicted")).alias("predicted"),
        "newest_eff",
        "mean_seconds",
        "max_seconds",
        "frequency_percent",
    )
