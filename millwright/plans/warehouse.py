"""The analytics warehouse: typed Parquet tables under one folder.

``job_records`` and ``downtime_records`` are partitioned by ``start_month``
and ``start_day``, so time-bounded reports prune whole months and days and a
sync rewrites only the days its batch touches.  Writes go to a staging folder first and are then
published with dynamic partition overwrite, so a job never overwrites the
files it is reading.  Publishing is not atomic across months or tables;
the audit row is written last, and one writer is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.operators.merge import PARTITION_COLS, by_day, with_partitions
from millwright.schemas import FACT_COLUMNS, REJECTS_SCHEMA, SYNC_LOGS_SCHEMA, WAREHOUSE_SCHEMAS
from millwright.sources.tables import path_exists

# Where running and finished job syncs began to read.
SYNC_MARKS = "sync_id string, mark timestamp_ntz, whole boolean, started timestamp_ntz"

PARTITIONED = {"job_records": PARTITION_COLS, "downtime_records": PARTITION_COLS}


def _with_partitions(schema: T.StructType) -> T.StructType:
    extra = [T.StructField(c, T.DateType(), True) for c in PARTITION_COLS if c not in schema.fieldNames()]
    return T.StructType(schema.fields + extra)


def run_together(*steps) -> list:
    """Run independent Spark actions as concurrent jobs; results in order.

    Each step writes its own table, so they share no files; the scheduler
    interleaves their tasks instead of leaving cores idle between small jobs.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(8, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class Warehouse:
    """Typed warehouse tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        s = WAREHOUSE_SCHEMAS[name]
        return _with_partitions(s) if name in PARTITIONED else s

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create_tables(self) -> list[str]:
        """Create every warehouse table that is absent, empty and typed."""
        made = [name for name in WAREHOUSE_SCHEMAS if not self.exists(name)]

        def create(name):
            def step():
                w = self.spark.createDataFrame([], self.schema(name)).write.mode("errorifexists")
                if name in PARTITIONED:
                    w = w.partitionBy(*PARTITIONED[name])
                w.parquet(self.path(name))

            return step

        run_together(*[create(name) for name in made])
        return made

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def latest_day(self, name: str = "job_records"):
        """The newest ``start_day`` partition, found by listing folders only."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None

        def values(folder, column):
            found = []
            for status in fs.listStatus(folder):
                name_ = status.getPath().getName()
                if status.isDirectory() and name_.startswith(column + "="):
                    found.append((name_.split("=", 1)[1], status.getPath()))
            return sorted(found)

        for _, month_path in reversed(values(path, "start_month")):
            days = [d for d in values(month_path, "start_day") if d[0] != "__HIVE_DEFAULT_PARTITION__"]
            for day, day_path in reversed(days):
                if any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(day_path)):
                    return dt.date.fromisoformat(day)
        return None

    def facts(self) -> DataFrame:
        """``job_records`` without its partition columns."""
        return self.read("job_records").select(*FACT_COLUMNS)

    # ----------------------------------------------------------------- writes

    def _staging(self, name: str) -> str:
        staged = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        self._staged.append(staged)
        return staged

    def drop_staged(self) -> None:
        """Remove the staging folders that this object wrote; call it once nothing reads them."""
        while self._staged:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._staged.pop())
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def publish_partitions(
        self,
        name: str,
        rows: DataFrame,
        staged_input: bool = False,
        days: list[dt.date] | None = None,
        grouped: bool = False,
    ) -> None:
        """Replace the days present in ``rows``; other days stay untouched,
        except that those of ``days`` without any row left become empty.

        Rows are first written to staging so the publish never reads the
        table it overwrites; ``staged_input`` says ``rows`` do not read it,
        and they are then published directly.  ``grouped`` says that they are
        already grouped by day (see ``by_day``).
        """
        columns = self.schema(name).fieldNames()
        rows = rows.select(*columns) if grouped else by_day(rows.select(*columns))
        if not staged_input:
            rows = self._staged_days(name, rows, self.schema(name))
        self._overwrite_days(name, rows)
        if days:
            filled = {r[0] for r in rows.select("start_day").distinct().collect()}
            self._empty_days(name, [day for day in days if day is not None and day not in filled])

    def _staged_days(self, name: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
        """A staged copy of ``rows``, stored by day: its files can be published without another shuffle."""
        staged = self._staging(name)
        rows.write.mode("errorifexists").option("compression", "zstd").partitionBy(*PARTITION_COLS).parquet(staged)
        return self.spark.read.schema(schema).parquet(staged)

    def _overwrite_days(self, name: str, rows: DataFrame) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*PARTITION_COLS)
            .parquet(self.path(name))
        )

    def _empty_days(self, name: str, days: list[dt.date]) -> None:
        """Overwrite stored days with no rows."""
        columns = T.StructType([f for f in self.schema(name) if f.name not in PARTITION_COLS])
        none = self.spark.createDataFrame([], columns)
        folders = [f"{name}/start_month={day.replace(day=1)}/start_day={day}" for day in days]
        run_together(
            *[lambda f=f: none.write.mode("overwrite").parquet(self.path(f)) for f in folders if self.exists(f)]
        )

    def replace_months(self, name: str, rows: DataFrame) -> None:
        """Replace every month present in ``rows`` as a whole; other months stay untouched."""
        staged = self.spark.read.schema(self.schema(name)).parquet(self.stage(name, rows))
        months = [r[0] for r in staged.select("start_month").distinct().collect()]

        def write(month):
            value = "__HIVE_DEFAULT_PARTITION__" if month is None else month
            return lambda: (
                by_day(staged.filter(F.col("start_month").eqNullSafe(F.lit(month))))
                .drop("start_month")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("start_day")
                .parquet(self.path(f"{name}/start_month={value}"))
            )

        run_together(*[write(month) for month in months])

    def publish_state(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the days of a day-partitioned table of any schema; returns the staged copy of ``rows``."""
        staged = self._staged_days(name, by_day(rows), rows.schema)
        self._overwrite_days(name, staged)
        return staged

    def read_state(self, name: str, schema: T.StructType) -> DataFrame:
        """A day-partitioned table of any schema; empty when absent."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Rewrite a small unpartitioned table (a dimension) through staging."""
        staged = self._staging(name)
        rows.select(*self.schema(name).fieldNames()).write.mode("errorifexists").parquet(staged)
        self.spark.read.schema(self.schema(name)).parquet(staged).write.mode("overwrite").parquet(
            self.path(name)
        )

    def append(self, name: str, rows: DataFrame) -> None:
        rows.select(*self.schema(name).fieldNames()).write.mode("append").parquet(self.path(name))

    def store_facts(self, rows: DataFrame, staged_input: bool = False, grouped: bool = False) -> None:
        """Store fact rows partitioned by start month and day, replacing only their days (see ``publish_partitions``)."""
        self.publish_partitions(
            "job_records",
            with_partitions(rows.select(*FACT_COLUMNS)),
            staged_input=staged_input,
            grouped=grouped,
        )

    def stage(self, name: str, rows: DataFrame) -> str:
        """Write ``rows`` to a new staging folder and return its path.

        Reading the staged copy cuts the lineage: later steps never recompute
        the merge, even after an executor is lost.
        """
        staged = self._staging(name)
        rows.write.mode("errorifexists").option("compression", "zstd").parquet(staged)
        return staged

    def read_rejects(self, run_id: str) -> DataFrame:
        return (
            self.spark.read.schema(REJECTS_SCHEMA)
            .parquet(self.path("rejected_jobs"))
            .filter(F.col("run_id") == run_id)
        )

    def quarantine(self, rejects: DataFrame, run_id: str | None = None) -> None:
        """Store the rejected rows of a run, or of the runs in their ``run_id``; a repeated run replaces its own."""
        out = rejects if run_id is None else rejects.withColumn("run_id", F.lit(run_id))
        (
            out.select(*REJECTS_SCHEMA.fieldNames())
            .hint("rebalance", "run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.path("rejected_jobs"))
        )

    def begin_sync(self, sync_id: str, mark, whole: bool) -> None:
        """Note from which start time a sync reads, before it publishes anything.

        ``whole`` is False for a sync of some machines only: the rows of
        other machines after ``mark`` are still to come.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(sync_id, mark, whole, now)], SYNC_MARKS)
        row.write.mode("append").parquet(self.path("_sync_marks"))

    def unfinished_marks(self) -> list:
        """Start times from which later syncs have to read again (None: all rows), oldest sync first."""
        if not self.exists("_sync_marks"):
            return []
        marks = self.spark.read.schema(SYNC_MARKS).parquet(self.path("_sync_marks"))
        completed = self.read("sync_logs").filter("status = 'completed'").select("sync_id").distinct().withColumn("done", F.lit(True))
        # A later complete sync makes an earlier one good if it began to read at or before it.
        begin = F.coalesce("mark", F.lit(dt.datetime.min).cast("timestamp_ntz"))
        whole = F.col("whole") & F.col("done").isNotNull()
        until_now = Window.orderBy("started").rowsBetween(Window.currentRow, Window.unboundedFollowing)
        covered = marks.join(completed, "sync_id", "left").withColumn("begin", begin)
        covered = covered.withColumn("reread", F.min(F.when(whole, F.col("begin"))).over(until_now))
        since = covered.filter("reread is null or reread > begin")
        # One row is enough: the earliest mark covers the others.
        first = since.agg(F.count("*").alias("n"), F.count_if(F.col("mark").isNull()).alias("all"), F.min("mark").alias("mark")).collect()[0]
        return [] if not first["n"] else [None if first["all"] else first["mark"]]

    def log_sync(self, *audits: "SyncAudit") -> DataFrame:
        """Append one row per audit, a sync's last step, remove what the sync staged, and return the rows."""
        rows = self.spark.createDataFrame([audit.as_row() for audit in audits], SYNC_LOGS_SCHEMA).coalesce(1)
        self.append("sync_logs", rows)
        self.drop_staged()
        return rows


class SyncAudit:
    """Counters and timing of one sync run, written as one ``sync_logs`` row."""

    def __init__(self, sync_type: str, source_table: str, sync_id: str | None = None, started=None):
        self.sync_type = sync_type
        self.source_table = source_table
        self.sync_id = sync_id or str(uuid.uuid4())
        self.start_time = started or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.end_time = None
        self.processed = self.inserted = self.updated = self.failed = 0
        self.error_message = None

    @property
    def status(self) -> str:
        if self.end_time is None:
            return "running"
        return "failed" if self.error_message else "completed"

    def finish(self, error: str | None = None) -> "SyncAudit":
        self.error_message = error
        self.end_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return self

    def as_row(self) -> tuple:
        duration = None
        if self.end_time is not None:
            duration = (self.end_time - self.start_time).total_seconds()
        return (
            str(uuid.uuid5(uuid.NAMESPACE_URL, f"{self.sync_id}/{self.sync_type}")),
            self.sync_id,
            self.sync_type,
            self.source_table,
            self.status,
            int(self.processed),
            int(self.inserted),
            int(self.updated),
            int(self.failed),
            self.start_time,
            self.end_time,
            duration,
            self.error_message,
            self.start_time,
        )
