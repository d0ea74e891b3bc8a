"""Report jobs over a table store: each takes ``(spark, root)`` plus options.

``root`` is the folder holding the tables (``job_records``, ``joblog``, ...).
``as_of`` is the time that a report takes as "now".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import audit as AU
from millwright.operators import daily_profiles as DP
from millwright.operators import rawlog as RL
from millwright.operators import reports as R
from millwright.operators import shifts as S
from millwright.operators import survival
from millwright.sources.tables import read_table, scratch_dir


def _facts(spark, root):
    return read_table(spark, root, "job_records")


def _log(spark, root):
    return read_table(spark, root, "joblog")


# ------------------------------------------------------------ warehouse reports


def maintenance_summary(spark: SparkSession, root: str, as_of, days: int = 30) -> DataFrame:
    return R.maintenance_summary(_facts(spark, root), as_of, days)


def maintenance_by_machine(
    spark: SparkSession, root: str, as_of, days: int = 30, limit: int = 20
) -> DataFrame:
    return R.maintenance_by_machine(_facts(spark, root), as_of, days, limit)


def maintenance_trends(
    spark: SparkSession, root: str, as_of, days: int = 30, machine_id: str | None = None
) -> DataFrame:
    return R.maintenance_trends(_facts(spark, root), as_of, days, machine_id)


def maintenance_alerts(
    spark: SparkSession, root: str, as_of, days: int = 7, min_jobs: int = 3
) -> DataFrame:
    return R.maintenance_alerts(_facts(spark, root), as_of, days, min_jobs)


def machine_detail(
    spark: SparkSession, root: str, as_of, days: int = 30, machine_id: str | None = None
) -> DataFrame:
    return R.machine_detail(_facts(spark, root), as_of, days, machine_id)


def recent_maintenance_events(
    spark: SparkSession, root: str, as_of, days: int = 30, n: int = 10
) -> DataFrame:
    return R.recent_maintenance_events(_facts(spark, root), as_of, days, n)


def downtime_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.downtime_breakdown(_facts(spark, root))


def machine_daily_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the machine metrics table, partitioned by month, and return what was stored.

    The table is ``machine_daily_metrics`` under ``warehouse``, by default a
    new scratch folder, and is replaced as a whole.
    """
    rollup = R.machine_daily_rollup(_facts(spark, root))
    target = f"{warehouse or scratch_dir(spark, 'rollup')}/machine_daily_metrics"
    months = rollup.withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")
    months.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(target)
    return spark.read.schema(rollup.schema).parquet(target).select(*rollup.columns)


def alert_backtest(spark: SparkSession, root: str, days: int = 7, min_jobs: int = 3) -> DataFrame:
    return R.alert_backtest(_facts(spark, root), days, min_jobs)


# --------------------------------------------------------------- shift reports


def unlogged_shift_time(spark: SparkSession, root: str, as_of) -> DataFrame:
    return S.unlogged_shift_time(_facts(spark, root), read_table(spark, root, "shift_calendar"), as_of)


def shift_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return S.shift_efficiency(_facts(spark, root), read_table(spark, root, "shift_calendar"))


def oee_by_machine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store availability, performance, quality and OEE per machine and day, and return what was stored.

    The table is ``machine_metrics`` under ``warehouse``, by default a new
    scratch folder.  It holds periods of several types; only those of type
    ``day`` are replaced.
    """
    calendar, cycles, scrap = (read_table(spark, root, name) for name in ("shift_calendar", "cycle_times", "scrap_reports"))
    oee = S.oee_by_machine(_facts(spark, root), calendar, cycles, scrap)
    target = f"{warehouse or scratch_dir(spark, 'metrics')}/machine_metrics/period_type=day"
    months = oee.withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")
    months.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(target)
    return spark.read.schema(oee.schema).parquet(target).select(*oee.columns)


def daily_active_machines_approx(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_active_machines_approx(_facts(spark, root))


def store_daily_profiles(job_records: DataFrame, path: str) -> DataFrame:
    """Store the summaries of the dates in ``job_records``, replacing those of the same dates, and return all stored ones."""
    profiles = DP.daily_profiles(job_records)
    one_file = profiles.repartition("date")
    one_file.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return job_records.sparkSession.read.schema(profiles.schema).parquet(path)


def rolling_fleet_profile(spark: SparkSession, root: str, days: int = 30, warehouse: str | None = None) -> DataFrame:
    """Jobs, active machines and maintenance quantiles of the ``days`` dates up to each date.

    The summaries are stored as ``daily_profiles`` under ``warehouse``, by
    default a new scratch folder, and the answer comes from them alone.
    """
    path = f"{warehouse or scratch_dir(spark, 'profiles')}/daily_profiles"
    return DP.rolling_profiles(store_daily_profiles(_facts(spark, root), path), days)


def time_to_maintenance(spark: SparkSession, root: str, as_of) -> DataFrame:
    return survival.time_to_maintenance(_facts(spark, root), as_of)


def maintenance_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return R.maintenance_quantiles_approx(_facts(spark, root))


# ------------------------------------------------------------- raw-log reports


def joblog_summary(spark: SparkSession, root: str, machine: str | None = None) -> DataFrame:
    return RL.joblog_summary(_log(spark, root), machine)


def state_counts(spark: SparkSession, root: str) -> DataFrame:
    return RL.state_counts(_log(spark, root))


def hourly_patterns(spark: SparkSession, root: str) -> DataFrame:
    return RL.hourly_patterns(_log(spark, root))


def machine_utilization(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return RL.machine_utilization(_log(spark, root), limit)


def machine_list(spark: SparkSession, root: str) -> DataFrame:
    return RL.machine_list(_log(spark, root))


def priority_machines(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return RL.priority_machines(_log(spark, root), n)


def busiest_machines(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return RL.busiest_machines(_log(spark, root), n)


def maintenance_profile(spark: SparkSession, root: str) -> DataFrame:
    return RL.maintenance_profile(_log(spark, root))


def maintenance_report(spark: SparkSession, root: str) -> DataFrame:
    return RL.maintenance_report(_log(spark, root))


def recent_efficiency(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return RL.recent_efficiency(_log(spark, root), n)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return RL.duplicate_deliveries(_log(spark, root), read_table(spark, root, "joblog_export"))


# ----------------------------------------------------------------- audit trail


def recent_syncs(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return AU.recent_syncs(read_table(spark, root, "sync_logs"), n)


def sync_totals(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return AU.sync_totals(read_table(spark, root, "sync_logs"), n)


def sync_log_checks(spark: SparkSession, root: str, as_of) -> DataFrame:
    return AU.sync_log_checks(read_table(spark, root, "sync_logs"), as_of)


def warehouse_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return AU.warehouse_reconcile(_log(spark, root), _facts(spark, root))


def machine_period_rollup(spark: SparkSession, root: str, period: str = "week") -> DataFrame:
    return R.machine_period_rollup(_facts(spark, root), period)


def downtime_period_breakdown(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    return R.downtime_period_breakdown(_facts(spark, root), period)


def operator_performance(spark: SparkSession, root: str, as_of, days: int = 30) -> DataFrame:
    return R.operator_performance(_facts(spark, root), as_of, days)


def order_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return R.order_lead_times(_facts(spark, root))
