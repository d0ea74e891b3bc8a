"""Fixed schemas of the source job log and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven downtime categories of a job, in the order the shop reports them.
DOWNTIME_CATEGORIES = (
    "setup_time",
    "waiting_setup_time",
    "not_feeding_time",
    "adjustment_time",
    "dressing_time",
    "tooling_time",
    "engineering_time",
    "maintenance_time",
    "buy_in_time",
    "break_shift_change_time",
    "idle_time",
)

# Planned downtime: setup and break/shift change.
PLANNED_CATEGORIES = ("setup_time", "break_shift_change_time")

TIME_COLUMNS = ("running_time",) + DOWNTIME_CATEGORIES

# Business columns of a job, in fact-table order.
JOB_BUSINESS_COLUMNS = (
    "machine_id",
    "job_number",
    "part_number",
    "state",
    "start_time",
    "end_time",
    "emp_id",
    "operator_name",
    "op_number",
    "parts_produced",
    "job_duration",
) + TIME_COLUMNS

JOB_KEY = ("job_number", "machine_id", "start_time")

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


JOBLOG_SCHEMA = _struct(
    [
        ("log_id", _L),
        ("machine", _S),
        ("job_number", _S),
        ("start_time", _TS),
        ("end_time", _TS),
        ("state", _S),
        ("part_number", _S),
        ("emp_id", _S),
        ("operator_name", _S),
        ("op_number", _L),
        ("parts_produced", _L),
        ("job_duration", _L),
    ]
    + [(c, _L) for c in TIME_COLUMNS]
)

EXPORT_SCHEMA = _struct(
    [("line_id", _L), ("batch_no", _L), ("sent_at", _TS)]
    + [
        (c, _S)
        for c in (
            "machineid",
            "jobnumber",
            "status",
            "partnumber",
            "empid",
            "operatorname",
            "opnumber",
            "partsproduced",
            "begin_time",
            "finish_time",
            "jobduration",
            "run_time",
            "setuptime",
            "waitingsetuptime",
            "notfeedingtime",
            "adjustmenttime",
            "dressingtime",
            "toolingtime",
            "engineeringtime",
            "maintenancetime",
            "buyintime",
            "breakshiftchangetime",
            "idletime",
        )
    ]
)

JOB_RECORDS_SCHEMA = _struct(
    [
        ("id", _S),
        ("machine_id", _S),
        ("job_number", _S),
        ("part_number", _S),
        ("state", _S),
        ("start_time", _TS),
        ("end_time", _TS),
        ("emp_id", _S),
        ("operator_name", _S),
        ("op_number", _L),
        ("parts_produced", _L),
        ("job_duration", _L),
    ]
    + [(c, _L) for c in TIME_COLUMNS]
    + [("created_at", _TS), ("updated_at", _TS), ("synced_at", _TS)]
)

FACT_COLUMNS = tuple(f.name for f in JOB_RECORDS_SCHEMA.fields)

MACHINES_SCHEMA = _struct(
    [
        ("id", _S),
        ("machine_id", _S),
        ("name", _S),
        ("type", _S),
        ("location", _S),
        ("is_active", _B),
        ("created_at", _TS),
        ("updated_at", _TS),
    ]
)

OPERATORS_SCHEMA = _struct(
    [
        ("id", _S),
        ("emp_id", _S),
        ("operator_name", _S),
        ("op_number", _L),
        ("is_active", _B),
        ("created_at", _TS),
        ("updated_at", _TS),
    ]
)

DOWNTIME_SCHEMA = _struct(
    [
        ("id", _S),
        ("job_id", _S),
        ("downtime_type", _S),
        ("duration", _L),
        ("percentage_of_job", _D),
        ("is_planned", _B),
        ("created_at", _TS),
        ("start_month", T.DateType()),
        ("start_day", T.DateType()),
    ]
)

SYNC_LOGS_SCHEMA = _struct(
    [
        ("id", _S),
        ("sync_id", _S),
        ("sync_type", _S),
        ("source_table", _S),
        ("status", _S),
        ("records_processed", _L),
        ("records_inserted", _L),
        ("records_updated", _L),
        ("records_failed", _L),
        ("start_time", _TS),
        ("end_time", _TS),
        ("duration", _D),
        ("error_message", _S),
        ("created_at", _TS),
    ]
)

REJECTS_SCHEMA = _struct(
    [("log_id", _L), ("reject_reason", _S), ("machine", _S), ("state", _S), ("run_id", _S)]
)

WAREHOUSE_SCHEMAS = {
    "job_records": JOB_RECORDS_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "operators": OPERATORS_SCHEMA,
    "downtime_records": DOWNTIME_SCHEMA,
    "sync_logs": SYNC_LOGS_SCHEMA,
}
