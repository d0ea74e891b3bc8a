"""Reading tables from a folder of Parquet tables, on any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millwright.schemas import EXPORT_SCHEMA, JOB_RECORDS_SCHEMA, JOBLOG_SCHEMA

# Declared schemas of the source tables; reads never infer them.
SOURCE_SCHEMAS = {
    "joblog": JOBLOG_SCHEMA,
    "joblog_export": EXPORT_SCHEMA,
    "job_records": JOB_RECORDS_SCHEMA,
}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Location of table ``name`` under ``root``: ``name.parquet`` or ``name``."""
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``root``, with its declared schema when known."""
    path = table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} not found under {root}")
    schema = schema or SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table with the columns that its files hold; a folder without data
    files (an empty table) reads as no rows and no columns."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], T.StructType([]))


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder
    set on the context).  Only a local session without either gets a
    temporary folder of its own.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        base = tempfile.mkdtemp(prefix="millwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def store_rows(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """``rows`` written once to a new scratch folder, for jobs that read them many times."""
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files below ``path``."""
    fs, p = _jvm_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def stored_files(spark: SparkSession, path: str) -> int:
    """Number of data files below ``path`` (0 if it does not exist)."""
    fs, p = _jvm_path(spark, path)
    return int(fs.getContentSummary(p).getFileCount()) if fs.exists(p) else 0
