"""Machine and operator dimension rows built from masters and job rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.cleaning import clean_machine_id
from millwright.sources.discovery import apply_mapping


def _machine_rows(df: DataFrame, name, type_, location) -> DataFrame:
    return df.select(
        "machine_id",
        name.alias("name"),
        type_.alias("type"),
        location.alias("location"),
        F.lit(True).alias("is_active"),
    )


def machines_from_master(master: DataFrame) -> DataFrame:
    """Machine rows from a machine master, mapped by column names.

    Ids are cleaned; rows whose id cleans to NULL are left out (the sync
    counts them as failed).  Several rows with one cleaned id: the greatest
    raw id wins.
    """
    m = apply_mapping(master, "machines").withColumn("_raw", F.col("machine_id"))
    m = m.withColumn("machine_id", clean_machine_id("_raw")).filter(F.col("machine_id").isNotNull())
    g = m.groupBy("machine_id").agg(
        F.max_by(F.struct("name", "type", "location"), "_raw").alias("_w")
    )
    return _machine_rows(g, F.col("_w.name"), F.col("_w.type"), F.col("_w.location"))


def machines_from_jobs(joblog: DataFrame) -> DataFrame:
    """Machine rows from distinct raw ids of the job log, named by the
    smallest raw value that cleans to each id."""
    raw = joblog.select("machine").filter(F.col("machine").isNotNull() & (F.col("machine") != ""))
    g = (
        raw.distinct()
        .withColumn("machine_id", clean_machine_id("machine"))
        .filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.min("machine").alias("name"))
    )
    null = F.lit(None).cast("string")
    return _machine_rows(g, F.col("name"), null, null)


def _job_employees(joblog: DataFrame) -> DataFrame:
    return joblog.filter(F.col("emp_id").isNotNull() & (F.col("emp_id") != ""))


def operators_from_jobs(joblog: DataFrame) -> DataFrame:
    """One operator per employee id seen in the log; the newest job wins,
    then the greatest name, then the greatest op number."""
    g = _job_employees(joblog).groupBy("emp_id").agg(
        F.max(F.struct("start_time", "operator_name", "op_number")).alias("_w")
    )
    return g.select(
        "emp_id",
        F.col("_w.operator_name").alias("operator_name"),
        F.col("_w.op_number").alias("op_number"),
        F.lit(True).alias("is_active"),
    )


def infer_machines(jobs_machine_ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Placeholder rows for machine ids of jobs that the master lacks."""
    ids = jobs_machine_ids.select("machine_id").filter(F.col("machine_id").isNotNull()).distinct()
    new = ids.join(known_ids.select("machine_id").distinct(), "machine_id", "left_anti")
    null = F.lit(None).cast("string")
    return _machine_rows(new, F.col("machine_id"), null, null)


def infer_machines_from_log(joblog: DataFrame, equipment: DataFrame) -> DataFrame:
    """Placeholder machines for accepted job-log rows missing from the master."""
    jobs = joblog.filter(F.col("start_time").isNotNull() & F.col("state").isNotNull()).select(
        clean_machine_id("machine").alias("machine_id")
    )
    known = equipment.select(clean_machine_id("machine_number").alias("machine_id"))
    return infer_machines(jobs, known)


def infer_operators(joblog: DataFrame, employees: DataFrame, known_col: str = "employee_id") -> DataFrame:
    """Placeholder operators for employee ids of jobs that the master lacks.

    Name and op number come from the employee's newest row: latest start
    (NULL last), then greatest ``log_id``.
    """
    g = _job_employees(joblog).groupBy("emp_id").agg(
        F.max(F.struct("start_time", "log_id", "operator_name", "op_number")).alias("_w")
    )
    known = employees.select(F.col(known_col).alias("emp_id")).distinct()
    return g.join(known, "emp_id", "left_anti").select(
        "emp_id",
        F.col("_w.operator_name").alias("operator_name"),
        F.col("_w.op_number").alias("op_number"),
        F.lit(True).alias("is_active"),
    )
