"""Catalog jobs: which tables a store holds, their sizes and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.sources.tables import read_stored, stored_bytes, table_path

SOURCE_AND_WAREHOUSE_TABLES = ("joblog", "joblog_export", "equipment", "employees", "job_records", "sync_logs")

# Tables a complete warehouse holds.
EXPECTED_WAREHOUSE_TABLES = ("job_records", "machines", "operators", "downtime_records", "sync_logs")


def _union(parts):
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_inventory(spark: SparkSession, root: str, names=SOURCE_AND_WAREHOUSE_TABLES) -> DataFrame:
    """Per table: exact stored row count, bytes of its files, comment ('')."""
    parts = []
    for name in names:
        path = table_path(spark, root, name)
        size = stored_bytes(spark, path)
        parts.append(
            read_stored(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(size).cast("long").alias("size_bytes"),
                F.lit("").alias("comment"),
            )
        )
    return _union(parts)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, type, NULL count, longest text (code points)."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(f.name)).alias(f"l_{f.name}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"l_{f.name}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n_{f.name}").cast("long").alias("null_count"),
                F.col(f"l_{f.name}").cast("int").alias("max_length"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.lit(name).alias("table_name"), F.inline(entries))


def column_profile(spark: SparkSession, root: str, names=SOURCE_AND_WAREHOUSE_TABLES) -> DataFrame:
    """Profile of every column that the stored tables hold, in stored order; absent tables have no rows."""
    found = [(name, path) for name in names if (path := table_path(spark, root, name))]
    if not found:
        raise FileNotFoundError(f"none of the tables {', '.join(names)} found under {root}")
    return _union([profile_table(name, read_stored(spark, path)) for name, path in found])


def table_audit(spark: SparkSession, root: str, expected=EXPECTED_WAREHOUSE_TABLES) -> DataFrame:
    """Whether each expected table exists in the store, and its row count."""
    parts = []
    for name in expected:
        path = table_path(spark, root, name)
        if path is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("long").alias("row_count"),
                )
            )
        else:
            parts.append(
                read_stored(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"
                )
            )
    everything = all(table_path(spark, root, n) is not None for n in expected)
    return _union(parts).withColumn("all_present", F.lit(everything))
