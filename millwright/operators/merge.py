"""Set-based upserts of job and dimension rows.

Plain Parquet has no ``MERGE INTO``, so an upsert is expressed with joins
and one window: the batch is reduced to one row per key (a partial
aggregate), unioned with the affected part of the target, and each key's
group decides what happens.  Keys are fine-grained (job number, machine,
start time), so the window's partitions stay small even when one machine
owns a large share of the log.

An incoming NULL overwrites: the batch row replaces the business columns
as a whole, never column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.cleaning import repair_end_time, seconds_between
from millwright.operators.conform import downtime_rows
from millwright.schemas import DOWNTIME_CATEGORIES, FACT_COLUMNS, JOB_BUSINESS_COLUMNS, JOB_KEY

INSERT, UPDATE, FAIL = "insert", "update", "fail"

# Rows that one task sorts or aggregates at once.
TASK_ROWS = 250_000
# Rows of a day that stay together.
DAY_PART_ROWS = 100_000


def key_id(*cols) -> Column:
    """Stable surrogate id from key columns: a retry produces the same id."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256).substr(1, 32)


def by_day(rows: DataFrame) -> DataFrame:
    """Group rows of a day before a partitioned write.  The rebalance hint
    lets adaptive execution coalesce small days into few files and split a
    large day over several tasks, instead of one file per task and day."""
    return rows.hint("rebalance", *PARTITION_COLS)


def spread(rows: DataFrame, *key: str, rows_each: int = TASK_ROWS) -> DataFrame:
    """``rows`` by ``key`` in tasks of some ``rows_each`` rows at most.

    A task that reads compressed files of few columns may get many millions
    of rows, too many to sort or aggregate in its memory.  Few rows stay as
    they are.
    """
    count = rows.count()
    if count <= rows_each:
        return rows
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // rows_each)), *key)


def day_parts(rows: DataFrame, counted: DataFrame, *key: str, rows_each: int = DAY_PART_ROWS) -> DataFrame:
    """``rows`` grouped by ``start_day`` and ``_part``, where a day's rows with one ``key`` share their part.

    What a window over these columns and ``key`` gives is still grouped by
    day, so it can be stored without another shuffle.  A day with more than
    ``rows_each`` rows in ``counted`` has several parts.
    """
    days = counted.groupBy("start_day").agg(F.ceil(F.count("*") / rows_each).alias("_parts")).filter("_parts > 1")
    placed = rows.join(F.broadcast(days), "start_day", "left")
    part = F.pmod(F.xxhash64(*key), F.coalesce("_parts", F.lit(1)))
    return placed.withColumn("_part", part).drop("_parts").repartition("start_day", "_part")


def start_month(col="start_time") -> Column:
    return F.trunc(F.col(col), "month")


def start_day(col="start_time") -> Column:
    return F.to_date(F.col(col))


# Partition columns of the month- and day-partitioned warehouse tables.
PARTITION_COLS = ("start_month", "start_day")


def with_partitions(df: DataFrame, col: str = "start_time") -> DataFrame:
    """Add the partition columns (first day of the month, and the day)."""
    return df.withColumn("start_month", start_month(col)).withColumn("start_day", start_day(col))


def latest_per_key(
    rows: DataFrame, order_col: str = "log_id", weight_col: str | None = None, batch_col: str | None = None
) -> DataFrame:
    """One row per job key: the row with the greatest ``order_col`` wins.

    ``_versions`` counts the rows of the key (or sums ``weight_col``), and
    ``_first_batch`` is its smallest ``batch_col``.  A NULL job number is one
    key value.
    """
    weight = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    g = rows.groupBy(*JOB_KEY).agg(
        F.max_by(F.struct(*JOB_BUSINESS_COLUMNS), order_col).alias("_w"),
        F.max(order_col).alias(order_col),
        weight.alias("_versions"),
        (F.min(batch_col) if batch_col else F.lit(None).cast("long")).alias("_first_batch"),
    )
    return g.select(*[F.col(f"_w.{c}").alias(c) for c in JOB_BUSINESS_COLUMNS], order_col, "_versions", "_first_batch")


def resolve_jobs(target: DataFrame, batch: DataFrame, load_time: Column, arrived: DataFrame | None = None) -> DataFrame:
    """Upsert ``batch`` (one row per key, with ``_versions``) into ``target``.

    ``target`` holds the fact rows that can match (the days the batch
    touches).  The result has one row per resulting fact row (``_kind`` =
    'row', ``_touched`` when inserted or overwritten), and every batch key's
    row carries its ``_action``, ``_versions`` and ``_first_batch`` (if the
    batch has it), so a caller can stage it once and derive both; see
    ``merged_rows`` and ``batch_actions``.

    A key matching exactly one target row overwrites its business columns
    and ``updated_at`` (``id``, ``created_at`` and ``synced_at`` are kept);
    a key matching none is inserted; a key matching several fails and
    leaves them unchanged.

    The result is grouped by day.  ``arrived`` are the rows that ``batch``
    was made from, if they are quicker to count.
    """
    t = target.select(*FACT_COLUMNS).withColumn("_src", F.lit("t"))
    none = F.lit(None).cast("long")
    u = t.withColumns({"_versions": none, "_first_batch": none}).unionByName(
        batch.select(
            F.lit(None).cast("string").alias("id"),
            *JOB_BUSINESS_COLUMNS,
            *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("created_at", "updated_at", "synced_at")],
            F.lit("b").alias("_src"),
            F.col("_versions").cast("long").alias("_versions"),
            (F.col("_first_batch").cast("long") if "_first_batch" in batch.columns else none).alias("_first_batch"),
        )
    )
    arrived = batch if arrived is None else arrived
    counted = target.select(start_day().alias("start_day")).unionAll(arrived.select(start_day()))
    u = day_parts(u.withColumn("start_day", start_day()), counted, *JOB_KEY)
    w = Window.partitionBy("start_day", "_part", *JOB_KEY)
    is_t = F.col("_src") == "t"
    u = u.withColumn("_nt", F.count_if(is_t).over(w)).withColumn(
        "_bv", F.max(F.when(~is_t, F.struct(*JOB_BUSINESS_COLUMNS))).over(w)
    )
    action = (
        F.when(is_t, F.lit(None).cast("string"))
        .when(F.col("_nt") == 0, F.lit(INSERT))
        .when(F.col("_nt") == 1, F.lit(UPDATE))
        .otherwise(F.lit(FAIL))
    )
    overwrite = is_t & (F.col("_nt") == 1) & F.col("_bv").isNotNull()
    insert = (~is_t) & (F.col("_nt") == 0)

    def pick(c):
        return F.when(overwrite, F.col(f"_bv.{c}")).otherwise(F.col(c)).alias(c)

    return u.select(
        F.when(insert, key_id(*JOB_KEY)).otherwise(F.col("id")).alias("id"),
        *[pick(c) for c in JOB_BUSINESS_COLUMNS],
        F.when(insert, load_time).otherwise(F.col("created_at")).alias("created_at"),
        F.when(insert | overwrite, load_time).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(insert, load_time).otherwise(F.col("synced_at")).alias("synced_at"),
        (insert | overwrite).alias("_touched"),
        F.when(is_t | insert, F.lit("row")).otherwise(F.lit("action")).alias("_kind"),
        action.alias("_action"),
        "_versions",
        "_first_batch",
    )


def merged_rows(resolved: DataFrame) -> DataFrame:
    """Fact rows after the upsert, with ``_touched``."""
    return resolved.filter(F.col("_kind") == "row").select(*FACT_COLUMNS, "_touched")


def batch_actions(resolved: DataFrame) -> DataFrame:
    """Per batch key: ``_action``, ``_versions`` and ``_first_batch``."""
    return resolved.filter(F.col("_action").isNotNull()).select("_action", "_versions", "_first_batch")


def action_counts(actions: DataFrame, *by: str) -> DataFrame:
    """One row (per value of ``by``): keys inserted and rows per action (weighted by versions)."""
    return actions.groupBy(*by).agg(
        F.count_if(F.col("_action") == INSERT).alias("inserted_keys"),
        F.coalesce(F.sum("_versions"), F.lit(0)).alias("accepted_rows"),
        F.coalesce(F.sum(F.when(F.col("_action") == FAIL, F.col("_versions"))), F.lit(0)).alias(
            "failed_rows"
        ),
    )


def job_downtime(rows: DataFrame, load_time: Column) -> DataFrame:
    """Downtime rows of fact rows, keyed by job id and category; grouped by day if ``rows`` are."""
    jobs = with_partitions(rows.withColumn("job_id", F.col("id")))
    d = downtime_rows(jobs, "job_id", carry=PARTITION_COLS)
    return d.select(
        key_id("job_id", "downtime_type").alias("id"),
        "job_id",
        "downtime_type",
        "duration",
        "percentage_of_job",
        "is_planned",
        load_time.alias("created_at"),
        *PARTITION_COLS,
    )


def replace_downtime(existing: DataFrame, touched_rows: DataFrame, load_time: Column) -> DataFrame:
    """Downtime of the affected days with every touched job's rows replaced, grouped by day if ``touched_rows`` are.

    A category corrected to 0 loses its row, because all old rows of a
    touched job are dropped before its new rows are added.  A job and its
    downtime have the same day.
    """
    touched = touched_rows.filter("id is not null").select(F.col("id").alias("job_id"), start_day().alias("start_day"), F.lit(True).alias("_touched"))
    both = existing.withColumn("_touched", F.lit(False)).unionByName(touched, allowMissingColumns=True)
    job = Window.partitionBy("start_day", "_part", "job_id")
    both = day_parts(both, existing, "job_id").withColumn("_replaced", F.max("_touched").over(job))
    return both.filter("not _replaced").select(*existing.columns).unionByName(job_downtime(touched_rows, load_time))


def merge_dimension(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    overwrite_cols,
    load_time: Column,
    insert_defaults: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert a dimension batch (one row per ``key``) into ``target``.

    A match overwrites ``overwrite_cols``; other rows are inserted with a
    stable id.  Returns ``(rows, actions)``; ``actions`` has ``_action`` per
    batch key.  Dimensions are small (one row per machine or employee), so
    a full outer join over the whole table is cheap.
    """
    insert_defaults = insert_defaults or {}
    t = target.alias("t")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    j = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer")
    in_t = F.col(f"t.{key}").isNotNull()
    in_b = F.col("b._in_batch").isNotNull()
    out = []
    for field in target.schema.fieldNames():
        if field == key:
            out.append(F.coalesce(F.col(f"t.{key}"), F.col(f"b.{key}")).alias(key))
        elif field == "id":
            out.append(F.when(in_t, F.col("t.id")).otherwise(key_id(f"b.{key}")).alias("id"))
        elif field in overwrite_cols:
            out.append(F.when(in_b, F.col(f"b.{field}")).otherwise(F.col(f"t.{field}")).alias(field))
        elif field == "created_at":
            out.append(F.when(in_t, F.col("t.created_at")).otherwise(load_time).alias(field))
        elif field == "updated_at":
            out.append(F.when(in_b, load_time).otherwise(F.col("t.updated_at")).alias(field))
        elif field in insert_defaults:
            dflt = insert_defaults[field]
            out.append(F.when(in_t, F.col(f"t.{field}")).otherwise(dflt).alias(field))
        else:
            out.append(F.col(f"t.{field}").alias(field))
    action = F.when(in_b & in_t, F.lit(UPDATE)).when(in_b, F.lit(INSERT))
    rows = j.select(*out, action.alias("_action"))
    return rows.drop("_action"), rows.filter(F.col("_action").isNotNull()).select(key, "_action")


def merge_latest(state: DataFrame, batch: DataFrame, key, version_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col`` among the
    stored state and the incoming batch.

    Replaying a batch, or receiving an older version late, never replaces a
    newer row.  ``max_by`` keeps one row per key, so no key's rows are
    gathered.
    """
    cols = [c for c in state.columns if c not in key]
    both = state.select(*key, *cols).unionByName(batch.select(*key, *cols))
    g = spread(both, *key).groupBy(*key).agg(F.max_by(F.struct(*cols), version_col).alias("_w"))
    return g.select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def repaired_facts(facts: DataFrame) -> DataFrame:
    """One row per job of a fact table that earlier loads left with repeated jobs and placeholders.

    The text 'None' and end times before 1970 become NULL, and the duration
    follows from the times.  Of a job's rows, the one created first gives
    ``id``, ``created_at`` and ``synced_at``, and the one updated last
    everything else; the smaller and the greater id break ties.
    """
    texts = {c: F.nullif(F.col(c), F.lit("None")) for c in ("job_number", "part_number", "emp_id", "operator_name")}
    clean = facts.withColumns(texts | {"end_time": repair_end_time("end_time")})
    clean = clean.withColumn("job_duration", seconds_between("start_time", "end_time"))
    origin = ("id", "created_at", "synced_at")
    content = [c for c in FACT_COLUMNS if c not in (*JOB_KEY, *origin)]
    merged = clean.groupBy(*JOB_KEY).agg(
        F.min_by(F.struct(*origin), F.struct(F.col("created_at").isNull(), "created_at", "id")).alias("_first"),
        F.max_by(F.struct(*content), F.struct("updated_at", "id")).alias("_last"),
    )
    return merged.select(*JOB_KEY, "_first.*", "_last.*").select(*FACT_COLUMNS)
