"""The stored visit table: Parquet partitioned by ``day``, files sorted by ``rowkey``.

A day is one partition folder ``<table>/day=<yyyyMMdd>``.  Writing days replaces
those folders only (a rerun without rows leaves them empty).  Spark moves new files
in place of the old ones when the whole write has succeeded, so a failed job leaves the
old rows.  Days that are complete are recorded in a small manifest table ``<table>/_days`` so
a stopped backfill can resume with the missing days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sitepulse.session import observed

VISIT_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("rowkey", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in
      ("ip", "country", "province", "city", "format_time", "method", "url", "protocol")],
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes_sent", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in
      ("referer", "browser_name", "browser_version", "os_name", "os_version")],
])

REJECT_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in ("day", "file", "line", "reason")
])

MANIFEST_SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("zone", T.StringType())])


def _data_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "day"])


def write_day(rows: DataFrame, table: str, day: str, sort_key: str | None = "rowkey") -> None:
    """Replace partition ``day`` of ``table`` with ``rows`` (rows of that day only)."""
    replace_days(rows, table, [day], sort_key)


def replace_days(rows: DataFrame, table: str, days: list[str], sort_key: str | None = "rowkey") -> None:
    """Replace exactly the partitions ``days`` with those rows of ``rows``; a day without rows becomes empty.

    If the write fails, the old partitions stay.  The same pass tells which days had rows.
    """
    found = Observation()
    has_rows = [F.max(F.col("day") == day).alias(day) for day in days]
    write_days(rows.where(F.col("day").isin(days)).observe(found, *has_rows), table, sort_key)
    written = observed(found)
    for day in days:
        if not written.get(day):
            write_empty_day(rows.sparkSession, table, day, rows.schema)


def write_days(rows: DataFrame, table: str, sort_key: str | None = "rowkey") -> None:
    """Replace every partition present in ``rows``; other partitions stay untouched.

    Rows are rebalanced by ``day`` first, so adaptive execution writes each day as a
    few files of the advisory size (splitting a day that holds most rows) instead
    of one small file per task and day.
    """
    rows = rows.hint("rebalance", "day")
    out = rows.sortWithinPartitions("day", sort_key) if sort_key else rows
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def write_empty_day(spark: SparkSession, table: str, day: str, schema: T.StructType) -> None:
    """Make partition ``day`` exist and hold no rows."""
    spark.createDataFrame([], _data_schema(schema)).write.mode("overwrite").parquet(f"{table}/day={day}")


def read(spark: SparkSession, table: str, schema: T.StructType = VISIT_SCHEMA) -> DataFrame:
    """The whole table with an explicit schema, so ``day`` stays a string, in schema column order."""
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def read_day(spark: SparkSession, table: str, day: str, columns: list[str] | None = None,
             schema: T.StructType = VISIT_SCHEMA) -> DataFrame:
    """Only partition ``day`` and only ``columns``: both pruned at the scan."""
    df = read(spark, table, schema).where(F.col("day") == day)
    return df.select(*columns) if columns else df


def completed_days(spark: SparkSession, table: str, zone: str = "UTC") -> set[str]:
    """Days that the current run recorded as complete with this ``zone``."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table}/_days").where(F.col("zone") == zone).distinct().collect()
    except AnalysisException:
        return set()
    return {r.day for r in rows}


def forget_completed(spark: SparkSession, table: str) -> None:
    """Start a new record of complete days."""
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{table}/_days")


def mark_completed(spark: SparkSession, table: str, days: list[str], zone: str = "UTC") -> None:
    """Record ``days`` as complete (one tiny append per finished chunk)."""
    spark.createDataFrame([(d, zone) for d in days], MANIFEST_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{table}/_days")
