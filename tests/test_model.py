"""Model and anomaly detector on planted signal and planted outliers
(all rows made up for the tests)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.operators import model
from millwright.plans import analysis
from millwright.sources.tables import read_table
from tests.conftest import AS_OF, data_root


def test_forest_beats_the_mean_on_planted_signal(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(1500):
        x, z = rnd.random(), rnd.random()
        rows.append((str(i), x, z, 3000.0 * x + 50.0 * rnd.random()))
    frame = spark.createDataFrame(rows, "id string, x double, z double, y double")
    split = model.train_test_split(frame, ["x", "z"], "y")
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    fitted = model.fit_forest(train, ["x", "z"], "y", num_trees=20, max_depth=5)
    scored = fitted.transform(test)
    forest = model.regression_metrics(scored, "y", "prediction").collect()[0]
    mean_y = train.agg(F.avg("y")).collect()[0][0]
    baseline = model.regression_metrics(test.withColumn("p", F.lit(mean_y)), "y", "p").collect()[0]
    assert forest["mae"] < 0.2 * baseline["mae"]
    assert forest["r2"] > 0.9
    top = model.feature_importance(fitted, ["x", "z"], top=2, spark=spark).collect()
    assert top[0]["feature"] == "x" and top[0]["importance"] >= top[1]["importance"]


def test_training_uses_no_more_partitions_than_needed(spark):
    rows = spark.range(0, 1000, 1, 64)
    cores = spark.sparkContext.defaultParallelism
    assert model.training_partitions(rows).rdd.getNumPartitions() == cores
    assert model.training_partitions(rows, rows_each=25).rdd.getNumPartitions() == 40
    assert model.training_partitions(rows).count() == 1000


def test_alike_training_rows_follow_each_other(spark):
    # The label has four values, dealt over the rows in turn.
    rows = spark.range(0, 2000, 1, 2).selectExpr("double(id % 4) as x", "double(id) as z", "100D * (id % 4) as y", "id")
    parts = model.grouped_by_leaf(rows, ["x", "z"], "y").rdd.glom().collect()
    assert [len(part) for part in parts] == [1000, 1000]
    assert sorted(row["z"] for part in parts for row in part) == list(range(2000))
    for part in parts:
        assert sum(a["y"] != b["y"] for a, b in zip(part, part[1:])) == 3


def test_prediction_jobs_accept_a_fitted_forest(spark):
    root = data_root("sf0.001")
    fitted = analysis.fit_maintenance_model(spark, root, num_trees=5, max_depth=4)
    risk = analysis.predict_risk(spark, root, model=fitted).collect()
    base = analysis.predict_risk(spark, root).collect()
    assert {r["machine_id"] for r in risk} == {r["machine_id"] for r in base}
    assert all(r["risk_level"] in ("HIGH", "MEDIUM", "LOW") for r in risk)
    plan = analysis.maintenance_schedule(spark, root, AS_OF, model=fitted).collect()
    assert all(1 <= r["days_until_maintenance"] <= 30 for r in plan)


def test_forecasts_cover_every_machine_and_beat_the_mean(spark):
    root = data_root("sf0.01")
    facts = read_table(spark, root, "job_records")
    got = analysis.trained_forecast(spark, root, num_trees=10, max_depth=6).toPandas()
    assert sorted(got["machine_id"]) == sorted(r[0] for r in facts.select("machine_id").distinct().collect())
    low, high = facts.agg(F.min(F.coalesce("maintenance_time", F.lit(0))), F.max("maintenance_time")).collect()[0]
    assert got["predicted_maintenance_time"].between(low, high).all()
    assert (got["test_mae"] < got["baseline_mae"]).all() and got["test_mae"].nunique() == got["baseline_mae"].nunique() == 1
    newest = {r["machine_id"]: r for r in analysis.latest_per_machine(spark, root).collect()}
    for row in got.itertuples():
        job, predicted = newest[row.machine_id], row.predicted_maintenance_time
        assert np.isclose(row.recent_efficiency, 100 * (job["running_time"] or 0) / job["job_duration"] if job["job_duration"] and job["job_duration"] > 0 else 0)
        assert row.risk_level == ("HIGH" if predicted > 3600 else "MEDIUM" if predicted > 1800 else "LOW")


def test_script_forecasts_rank_raw_machines(spark):
    root = data_root("sf0.01")
    got = analysis.script_trained_forecast(spark, root, num_trees=10, max_depth=6).toPandas()
    log = read_table(spark, root, "joblog").dropDuplicates(["log_id"]).where("machine is not null and start_time is not null").toPandas()
    assert got["jobs"].is_monotonic_decreasing and got["jobs"].tolist() == log["machine"].value_counts()[got["machine"]].tolist()
    assert np.allclose(got["average_maintenance"], log["maintenance_time"].mean())
    assert (got["test_mae"] < got["baseline_mae"]).all()
    average, predicted = got["average_maintenance"], got["predicted_maintenance"]
    assert (got["risk_level"] == np.select([predicted > 2 * average, predicted > average], ["HIGH", "MEDIUM"], "LOW")).all()
    for machine in got["machine"][:5]:
        last = log[log["machine"] == machine].sort_values(["start_time", "log_id"]).tail(10)
        eff = (last["running_time"] / last["job_duration"]).where(last["job_duration"] > 0, 0.0)
        assert np.isclose(got.set_index("machine")["recent_efficiency"][machine], eff.mean())


def test_too_few_rows_train_nothing(spark, tmp_path):
    read_table(spark, data_root("sf0.001"), "job_records").limit(99).write.parquet(str(tmp_path / "job_records"))
    with pytest.raises(model.InsufficientData):
        analysis.trained_forecast(spark, str(tmp_path))
