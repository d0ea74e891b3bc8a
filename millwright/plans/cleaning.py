"""Cleaning and conforming jobs over a table store, each ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import conform as C
from millwright.operators import dimensions as D
from millwright.sources import discovery
from millwright.sources.tables import read_stored, read_table, table_path


def _log(spark, root):
    return read_table(spark, root, "joblog")


def _export(spark, root):
    return read_table(spark, root, "joblog_export")


def conform_jobs(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_jobs(_log(spark, root))


def reject_jobs(spark: SparkSession, root: str) -> DataFrame:
    return C.reject_jobs(_log(spark, root))


def clean_machine_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_machine_ids(_log(spark, root))


def normalize_states(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_states(_log(spark, root), _export(spark, root))


def repair_end_times(spark: SparkSession, root: str) -> DataFrame:
    return C.repair_end_times(_log(spark, root))


def job_metrics(spark: SparkSession, root: str) -> DataFrame:
    return C.job_metrics(_log(spark, root))


def downtime_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return C.downtime_unpivot(_log(spark, root))


def latest_job_versions(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_job_versions(_log(spark, root))


def late_arrivals(spark: SparkSession, root: str, lookback: int = 0) -> DataFrame:
    return C.late_arrivals(_log(spark, root), lookback)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    return C.coerce_numeric(_export(spark, root))


def coerce_temporal(spark: SparkSession, root: str) -> DataFrame:
    return C.coerce_temporal(_export(spark, root))


def parse_durations(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_durations(_export(spark, root))


def time_categories(spark: SparkSession, root: str) -> DataFrame:
    return C.time_categories(_export(spark, root))


def coerce_boolean(spark: SparkSession, root: str) -> DataFrame:
    return C.coerce_boolean(read_table(spark, root, "equipment"), read_table(spark, root, "employees"))


def schema_mapping(
    spark: SparkSession, root: str, names=("joblog", "joblog_export", "equipment", "employees")
) -> DataFrame:
    """Discovered mapping over the stored columns of those source tables that exist."""
    found = {name: path for name in names if (path := table_path(spark, root, name))}
    return discovery.schema_mapping(spark, {name: read_stored(spark, path) for name, path in found.items()})


def conform_export_table(spark: SparkSession, root: str) -> DataFrame:
    return discovery.conform_export_table(_export(spark, root))


def infer_machines(spark: SparkSession, root: str) -> DataFrame:
    return D.infer_machines_from_log(_log(spark, root), read_table(spark, root, "equipment"))


def infer_operators(spark: SparkSession, root: str) -> DataFrame:
    return D.infer_operators(_log(spark, root), read_table(spark, root, "employees"))
