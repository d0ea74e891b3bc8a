"""Schema discovery: which source table and column feeds each target field.

Matching is by ordered name candidates, ignoring case; the first candidate
present wins.  Discovery reads only table schemas, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions.cleaning import parse_duration, parse_timestamp

# Candidate source table names per target entity, in order of preference.
TABLE_CANDIDATES = {
    "machines": ("machines", "machine", "equipment"),
    "operators": ("operators", "operator", "employees", "users"),
    "jobs": ("joblog_ob", "joblog", "jobs", "job", "job_log"),
}

# Candidate source column names per target field, in order of preference.
COLUMN_CANDIDATES = {
    "machines": {
        "machine_id": ("machineid", "machine_id", "id", "machine_number"),
        "name": ("name", "machine_name", "description"),
        "type": ("type", "machine_type", "category"),
        "location": ("location", "area", "department"),
    },
    "operators": {
        "emp_id": ("empid", "emp_id", "employee_id", "id"),
        "operator_name": ("operatorname", "operator_name", "name", "full_name"),
        "op_number": ("opnumber", "op_number", "operator_number"),
    },
    "jobs": {
        "job_number": ("jobnumber", "job_number", "id", "job_id"),
        "machine_id": ("machineid", "machine_id", "machine"),
        "part_number": ("partnumber", "part_number", "part"),
        "state": ("state", "status", "job_state"),
        "start_time": ("starttime", "start_time", "begin_time"),
        "end_time": ("endtime", "end_time", "finish_time"),
        "operator_name": ("operatorname", "operator_name", "operator"),
        "running_time": ("runningtime", "running_time", "run_time"),
        "setup_time": ("setuptime", "setup_time"),
        "idle_time": ("idletime", "idle_time"),
    },
}

# Target type of each mapped job field; other fields are text.
JOB_FIELD_KINDS = {
    "start_time": "timestamp",
    "end_time": "timestamp",
    "running_time": "duration",
    "setup_time": "duration",
    "idle_time": "duration",
}

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("target_field", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("source_column", T.StringType()),
    ]
)


def first_match(candidates, names) -> str | None:
    """The actual name of the first candidate present in ``names``, ignoring case."""
    by_lower = {}
    for n in names:
        by_lower.setdefault(n.lower(), n)
    for c in candidates:
        if c.lower() in by_lower:
            return by_lower[c.lower()]
    return None


def column_mapping(entity: str, columns) -> dict[str, str | None]:
    """Target field -> source column for one entity over one table's columns."""
    return {f: first_match(c, columns) for f, c in COLUMN_CANDIDATES[entity].items()}


def discover_mapping(tables: dict[str, DataFrame]) -> list[tuple]:
    """(entity, field, table, column) for every target field."""
    rows = []
    for entity, candidates in TABLE_CANDIDATES.items():
        table = first_match(candidates, tables.keys())
        cols = tables[table].columns if table else []
        for field, column in column_mapping(entity, cols).items():
            rows.append((entity, field, table, column))
    return rows


def schema_mapping(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The discovered mapping as a DataFrame, one row per entity and field."""
    return spark.createDataFrame(discover_mapping(tables), MAPPING_SCHEMA)


def apply_mapping(df: DataFrame, entity: str, kinds: dict[str, str] | None = None, keep=()) -> DataFrame:
    """Rename mapped columns to target fields and convert their types.

    Fields without a source column come out as NULL.  ``kinds`` names
    fields that are timestamps or durations in text form.
    """
    kinds = kinds or {}
    mapping = column_mapping(entity, df.columns)
    out = [F.col(k) for k in keep]
    for field, column in mapping.items():
        if column is None:
            out.append(F.lit(None).cast("string").alias(field))
            continue
        c = F.col(column)
        kind = kinds.get(field)
        src_type = df.schema[column].dataType
        if kind == "timestamp" and isinstance(src_type, T.StringType):
            c = parse_timestamp(c)
        elif kind == "duration" and isinstance(src_type, T.StringType):
            c = parse_duration(c)
        out.append(c.alias(field))
    return df.select(*out)


def conform_export_table(export: DataFrame) -> DataFrame:
    """The text export with the discovered job mapping applied, one row per line."""
    lines = export.dropDuplicates(["line_id"])
    return apply_mapping(lines, "jobs", JOB_FIELD_KINDS, keep=("line_id",))
