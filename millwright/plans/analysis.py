"""Feature, model and anomaly jobs over a table store, each ``(spark, root)``.

The service analysis reads the warehouse fact table (``job_records``); the
script analysis reads the raw job log.  Predictions default to the
moving-average baseline (a machine's mean maintenance over its newest seven
jobs); pass a fitted model to use the forest instead.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import anomaly as A
from millwright.operators import features as FE
from millwright.operators import model as ML
from millwright.operators import patterns as P
from millwright.operators import rawlog as RL
from millwright.operators import reports as R
from millwright.operators import weekly_downtime as W
from millwright.operators.deep_forest import forest_predictions
from millwright.operators.quantiles import exact_percentile
from millwright.sources.tables import read_table, scratch_dir, store_rows

LABEL = "maintenance_time"

# Anomaly features of the service variant (unscaled).
SERVICE_ANOMALY_FEATURES = (
    "maintenance_time",
    "setup_time",
    "idle_time",
    "efficiency",
    "setup_ratio",
    "idle_ratio",
    "maintenance_ratio",
)

# Anomaly features of the script variant.
SCRIPT_ANOMALY_FEATURES = ("efficiency", "setup_ratio", "idle_ratio", "maintenance_time")


def _facts(spark, root):
    return read_table(spark, root, "job_records")


def _log(spark, root):
    return read_table(spark, root, "joblog")


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        scratch_dir(spark, "checkpoints")


# ------------------------------------------------------------------ features


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.impute_features(_facts(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.calendar_features(_facts(spark, root))


def smoothed_ratios(spark: SparkSession, root: str) -> DataFrame:
    return FE.smoothed_ratios(_facts(spark, root))


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    return FE.moving_averages(_facts(spark, root))


def latest_per_machine(spark: SparkSession, root: str) -> DataFrame:
    return FE.latest_per_machine(_facts(spark, root))


def maintenance_history(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return FE.maintenance_history(_facts(spark, root), n)


def guarded_ratios(spark: SparkSession, root: str) -> DataFrame:
    return FE.guarded_ratios(_log(spark, root))


def maintenance_flags(spark: SparkSession, root: str) -> DataFrame:
    return FE.maintenance_flags(_log(spark, root))


def analysis_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.analysis_summary(_facts(spark, root))


def maintenance_patterns(spark: SparkSession, root: str) -> DataFrame:
    return P.maintenance_patterns(_facts(spark, root))


# --------------------------------------------------------------------- model


def service_frame(spark: SparkSession, root: str) -> DataFrame:
    return FE.service_frame(_facts(spark, root))


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Complete service-frame rows with their 'train' or 'test' split."""
    frame = service_frame(spark, root)
    return ML.train_test_split(frame, FE.SERVICE_FEATURES, LABEL, seed=seed).select("id", "split")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Centring and scaling statistics of the thirteen service features."""
    return ML.scaling_statistics(service_frame(spark, root), FE.SERVICE_FEATURES)


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Error of the moving-average baseline (each job's 7-job mean) against
    its maintenance time over the whole frame."""
    frame = service_frame(spark, root)
    return ML.regression_metrics(frame, LABEL, "maintenance_time_ma7", n_train=0)


def _fit_service_model(spark, root, num_trees=100, max_depth=10, seed=42):
    _ensure_checkpoint_dir(spark)
    split = ML.train_test_split(store_rows(service_frame(spark, root)), FE.SERVICE_FEATURES, LABEL, seed=seed)
    train = split.filter(F.col("split") == "train")
    model = ML.fit_forest(train, FE.SERVICE_FEATURES, LABEL, num_trees=num_trees, max_depth=max_depth, seed=seed)
    return model, split


def train_maintenance_model(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Fit the service forest (13 features) on the training split and report
    its test error: one row of metrics and model size."""
    model, split = _fit_service_model(spark, root, num_trees, max_depth)
    test = model.transform(split.filter(F.col("split") == "test"))
    n_train = split.filter(F.col("split") == "train").count()
    forest = model.stages[-1]
    return ML.regression_metrics(test, LABEL, "prediction", n_train).select(
        "*",
        F.lit(forest.getNumTrees).alias("num_trees"),
        F.lit(forest.totalNumNodes).alias("total_nodes"),
    )


def fit_maintenance_model(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 10):
    """The fitted service forest, for ``model=`` of the prediction jobs."""
    return _fit_service_model(spark, root, num_trees, max_depth)[0]


def feature_importance(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    model, _ = _fit_service_model(spark, root)
    return ML.feature_importance(model, FE.SERVICE_FEATURES, top, spark)


def script_frame(spark: SparkSession, root: str) -> DataFrame:
    """Script features of the raw log, with per-machine moving means."""
    f = FE.script_frame(_log(spark, root)).filter(
        F.col("machine").isNotNull() & F.col("start_time").isNotNull()
    )
    # Rows of a machine are ordered by start time and log_id alone.
    f = f.withColumn("id", F.lpad(F.col("log_id").cast("string"), 20, "0")).withColumn("job_number", F.lit(None).cast("string"))
    f = f.withColumn("machine_id", F.col("machine"))
    f = f.withColumn("maintenance_time", F.col("maintenance_time").cast("double"))
    return FE.rolling_means(f, FE.MOVING_AVERAGES)


def _script_forecasts(frame: DataFrame, newest: DataFrame | None = None, num_trees=100, max_depth=None):
    """Train the script forest on a stored ``frame``; return the training rows, the test rows and
    each machine's ``newest`` row (by default of the complete rows) with a
    ``prediction``, and the model's report."""
    _ensure_checkpoint_dir(frame.sparkSession)
    split = ML.train_test_split(frame, FE.SCRIPT_FEATURES, LABEL, key_col="id")
    if newest is None:
        newest = FE.newest_rows(split, 1, order=[F.desc("start_time"), F.desc("log_id")])
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    n_train = train.count()
    asked = [rows.select("log_id", *FE.SCRIPT_FEATURES) for rows in (test, newest)]
    found, nodes = forest_predictions(
        train, asked[0].unionByName(asked[1]).dropDuplicates(["log_id"]), FE.SCRIPT_FEATURES, LABEL, "log_id", n_train, num_trees, max_depth
    )
    found = found.withColumnRenamed("log_id", "_log_id")

    def predicted(rows: DataFrame) -> DataFrame:
        return rows.join(found, F.col("log_id").eqNullSafe(F.col("_log_id"))).drop("_log_id")

    tested = predicted(test)
    report = ML.regression_metrics(tested, LABEL, "prediction", n_train).select(
        "*", F.lit(num_trees).alias("num_trees"), F.lit(nodes).alias("total_nodes")
    )
    return train, tested, predicted(newest), report


def train_script_model(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int | None = None) -> DataFrame:
    """Script preset: fourteen raw-log features, incomplete rows dropped, no
    depth limit."""
    return _script_forecasts(store_rows(script_frame(spark, root)), None, num_trees, max_depth)[-1]


def _with_errors(forecasts: DataFrame, train: DataFrame, tested: DataFrame) -> DataFrame:
    """Add ``test_mae``, the forest's mean absolute error on the test rows, and
    ``baseline_mae``, that of always predicting the training mean."""
    mean = train.agg(F.avg(LABEL).alias("_mean"))
    errors = tested.crossJoin(F.broadcast(mean)).agg(F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("test_mae"), F.avg(F.abs(F.col(LABEL) - F.col("_mean"))).alias("baseline_mae"))
    return forecasts.crossJoin(F.broadcast(errors))


def trained_forecast(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Train the service forest and forecast each machine's maintenance time from its newest job."""
    model, split = _fit_service_model(spark, root, num_trees, max_depth)
    newest = model.transform(FE.newest_rows(split, 1))
    forecasts = newest.select(
        "machine_id",
        F.col("prediction").alias("predicted_maintenance_time"),
        ML.risk_level("prediction").alias("risk_level"),
        (100.0 * F.col("efficiency")).alias("recent_efficiency"),
    )
    tested = model.transform(split.filter(F.col("split") == "test"))
    return _with_errors(forecasts, split.filter(F.col("split") == "train"), tested)


def script_trained_forecast(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int | None = None) -> DataFrame:
    """Train the script's forest on the raw log and forecast each raw machine's maintenance time, busiest first.

    A machine whose newest row lacks a feature has no forecast.
    """
    _ensure_checkpoint_dir(spark)
    frame = store_rows(script_frame(spark, root))
    newest = FE.newest_rows(frame, 10, partition_col="machine", order=[F.desc("start_time"), F.desc("log_id")])
    train, tested, latest, _ = _script_forecasts(frame, newest.filter("_rank = 1"), num_trees, max_depth)
    forecasts = latest.select("machine", F.col("prediction").alias("predicted_maintenance"))
    recent = newest.groupBy("machine").agg(F.avg("efficiency").alias("recent_efficiency"))
    jobs = frame.groupBy("machine").agg(F.count("*").alias("jobs"))
    fleet = frame.agg(F.avg(LABEL).alias("average_maintenance"))
    out = forecasts.join(jobs, "machine").join(recent, "machine").crossJoin(F.broadcast(fleet))
    level = ML.risk_level("predicted_maintenance", 2 * F.col("average_maintenance"), F.col("average_maintenance"))
    return _with_errors(
        out.select("machine", "jobs", "predicted_maintenance", level.alias("risk_level"), "average_maintenance", "recent_efficiency"), train, tested
    ).orderBy(F.desc("jobs"), "machine")


def store_downtime_model(weeks: DataFrame, folder: str) -> str | None:
    """Train the weekly downtime model on all past ``weeks`` and return its new path in ``folder`` (None without two weeks of any machine)."""
    model = W.fit_weeks(weeks)
    if model is None:
        return None
    path = f"{folder}/downtime-model-{uuid.uuid4().hex[:12]}"
    model.save(path)
    return path


def downtime_forecast(spark: SparkSession, root: str, as_of, model_path: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Forecast every machine's downtime in the seven days from ``as_of``.

    Uses the model stored at ``model_path``, or trains one and stores it under
    ``warehouse`` (by default a new scratch folder).  ``test_mae`` is the mean
    absolute error of a model that did not see the newest week in forecasting
    it, ``baseline_mae`` that of repeating the week before.
    """
    _ensure_checkpoint_dir(spark)
    weeks = W.weekly_downtime(_facts(spark, root), as_of).checkpoint()
    path = model_path or store_downtime_model(weeks, warehouse or scratch_dir(spark, "models"))
    coming = W.predict_weeks(weeks.filter("week = 0"), path and PipelineModel.load(path))
    tested = W.predict_weeks(weeks.filter("week = 1"), W.fit_weeks(weeks.filter("week > 1")))
    errors = tested.agg(
        F.avg(F.abs(F.col("downtime") - F.col("predicted_seconds"))).alias("test_mae"),
        F.avg(F.abs(F.col("downtime") - F.col("last_week"))).alias("baseline_mae"),
    )
    forecasts = coming.select("machine_id", F.col("last_week").cast("long").alias("last_week_seconds"), "predicted_seconds")
    return forecasts.crossJoin(F.broadcast(errors))


def _latest(spark, root, model):
    """Per-machine prediction inputs: the baseline, or ``model``'s prediction
    for the newest feature row when a fitted model is given."""
    facts = _facts(spark, root)
    if model is None:
        return ML.baseline_latest(facts)
    return ML.model_latest(facts, model, FE.service_frame(facts))


def predict_risk(spark: SparkSession, root: str, machine_ids=None, model=None) -> DataFrame:
    """Risk band of every machine's predicted maintenance (baseline, or the
    given fitted model)."""
    return ML.predict_risk(_latest(spark, root, model), machine_ids)


def predict_relative_risk(spark: SparkSession, root: str) -> DataFrame:
    return ML.relative_risk(_log(spark, root))


def maintenance_schedule(
    spark: SparkSession, root: str, as_of, days_ahead: int = 30, model=None
) -> DataFrame:
    """Next service date of every machine, with efficiency and history."""
    return ML.maintenance_schedule(_latest(spark, root, model), as_of, days_ahead)


def alert_schedule(spark: SparkSession, root: str, as_of, model=None) -> DataFrame:
    """Alerted machines joined with their proposed service dates."""
    alerts = R.maintenance_alerts(_facts(spark, root), as_of).select("machine_id", "alert_level")
    plan = ML.maintenance_schedule(_latest(spark, root, model), as_of)
    return alerts.join(plan, "machine_id").select(
        "machine_id", "alert_level", "priority", "days_until_maintenance", "next_maintenance_date"
    )


# ----------------------------------------------------------------- anomalies


def detect_anomalies(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Isolation forest over the seven service features of every fact row."""
    f = FE.impute_features(_facts(spark, root)).select(
        "id",
        "machine_id",
        "maintenance_time",
        "setup_time",
        "idle_time",
        "efficiency",
        FE.smoothed_ratio("setup_time", "job_duration").alias("setup_ratio"),
        FE.smoothed_ratio("idle_time", "job_duration").alias("idle_ratio"),
        FE.smoothed_ratio("maintenance_time", "job_duration").alias("maintenance_ratio"),
    )
    return _frame_anomalies(f, seed)


def _frame_anomalies(frame: DataFrame, seed: int = 42) -> DataFrame:
    _ensure_checkpoint_dir(frame.sparkSession)
    rows = frame.select("id", "machine_id", *SERVICE_ANOMALY_FEATURES)
    return A.isolation_forest(rows, SERVICE_ANOMALY_FEATURES, "id", extra_cols=("machine_id",), seed=seed).select(
        "id", "machine_id", "anomaly_score", "is_anomaly"
    )


def detect_anomalies_script(spark: SparkSession, root: str, seed: int = 42, min_rows: int = 50) -> DataFrame:
    """Script preset: isolation forest on efficiency, setup ratio, idle ratio
    and maintenance time of distinct raw rows (incomplete rows dropped)."""
    _ensure_checkpoint_dir(spark)
    f = FE.script_frame(_log(spark, root)).select(
        "log_id", "machine", F.col("maintenance_time").cast("double").alias("maintenance_time"),
        "efficiency", "setup_ratio", "idle_ratio",
    ).dropna(subset=list(SCRIPT_ANOMALY_FEATURES))
    f = f.checkpoint()
    n = f.count()
    if n < min_rows:
        raise ML.InsufficientData(f"{n} complete rows; the detector needs at least {min_rows}")
    return A.isolation_forest(f, SCRIPT_ANOMALY_FEATURES, "log_id", extra_cols=("machine",), seed=seed).select(
        "log_id", "machine", "anomaly_score", "is_anomaly"
    )


def percentile_flags(job_records: DataFrame, p: float = 0.9) -> DataFrame:
    """Threshold detector: maintenance (NULL as 0) strictly above the fleet's
    ``p`` percentile."""
    m = job_records.select("id", "machine_id", F.coalesce(F.col("maintenance_time"), F.lit(0)).alias("m"))
    cut = exact_percentile(m, "m", p).select(F.col("value").alias("_cut"))
    return m.crossJoin(F.broadcast(cut)).select("id", "machine_id", (F.col("m") > F.col("_cut")).alias("is_anomaly"))


def anomaly_summary(spark: SparkSession, root: str, detector: str = "percentile") -> DataFrame:
    """Anomaly totals and the ten machines with most anomalous jobs.

    ``detector`` is 'percentile' (above the fleet's 90th percentile of
    maintenance) or 'forest' (the isolation forest).
    """
    if detector == "forest":
        flags = detect_anomalies(spark, root)
    else:
        flags = percentile_flags(_facts(spark, root))
    return P.anomaly_summary(flags)


# ------------------------------------------------------------ full analyses


def full_analysis(
    spark: SparkSession, root: str, train_model: bool = True, num_trees: int = 100
) -> dict[str, DataFrame]:
    """Service analysis: one stored feature frame feeds the model, its
    evaluation, the anomalies and the predictions, which come from the
    trained forest (without one, from the moving-average baseline)."""
    _ensure_checkpoint_dir(spark)
    facts = _facts(spark, root)
    frame = store_rows(FE.service_frame(facts))
    latest = ML.baseline_latest(facts)
    trained = {}
    if train_model:
        split = ML.train_test_split(frame, FE.SERVICE_FEATURES, LABEL)
        train = split.filter(F.col("split") == "train")
        model = ML.fit_forest(train, FE.SERVICE_FEATURES, LABEL, num_trees=num_trees)
        test = model.transform(split.filter(F.col("split") == "test"))
        latest = ML.model_latest(facts, model, frame)
        trained["model"] = ML.regression_metrics(test, LABEL, "prediction", train.count())
        trained["feature_importance"] = ML.feature_importance(model, FE.SERVICE_FEATURES, 5, spark)
    return {
        "summary": P.analysis_summary(facts),
        "patterns": P.maintenance_patterns(facts),
        "predictions": ML.predict_risk(latest),
        "anomalies": P.anomaly_summary(_frame_anomalies(frame)),
    } | trained


def full_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """The service analysis as one table: section, metric, value."""
    parts = full_analysis(spark, root)
    return _long_form(parts)


def script_full_analysis(
    spark: SparkSession, root: str, train_model: bool = True, num_trees: int = 100
) -> dict[str, DataFrame]:
    """Script analysis over the raw log: profile, report, model, anomalies
    and the model's forecasts for the busiest raw machines."""
    log = _log(spark, root)
    busiest = RL.busiest_machines(log)
    forecasts, trained = None, {}
    if train_model:
        _, _, newest, trained["model"] = _script_forecasts(store_rows(script_frame(spark, root)), num_trees=num_trees)
        forecasts = newest.select("machine", "prediction")
    return {
        "profile": RL.maintenance_profile(log),
        "report": RL.maintenance_report(log),
        "priority": RL.priority_machines(log),
        "forecasts": ML.relative_risk(log, predictions=forecasts).join(busiest.select("machine", "rank"), "machine"),
        "anomalies": P.anomaly_summary(
            detect_anomalies_script(spark, root).withColumnRenamed("machine", "machine_id")
        ),
    } | trained


def script_full_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return _long_form(script_full_analysis(spark, root))


def _long_form(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack named results (each a summary of bounded size) as
    (section, row, column, value) text rows."""
    out = None
    for name, df in parts.items():
        cols = df.columns
        entries = F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
        )
        part = df.select(F.lit(name).alias("section"), F.monotonically_increasing_id().alias("row"), entries.alias("e"))
        part = part.select("section", "row", F.inline("e"))
        out = part if out is None else out.unionByName(part)
    return out
