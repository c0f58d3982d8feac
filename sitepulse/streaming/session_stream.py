"""Browsing sessions from log lines that keep arriving.

Day folders arrive in order; the lines of a folder may come in any order.  A line is on time if
the UTC date of its instant is at most one day from the day of its folder.  So once lines of a folder have
been seen, no on-time line can be older than the start of the day before.  The stream's watermark
trails the latest instant by three days, which never passes that point: no on-time line is dropped,
and a session is written once, when the watermark has passed its end, and then forgotten.
Lines off time go to an output of their own.

``close_all`` ends a stream for good: a mark in a side folder, with a far instant, moves the watermark
past every session, and a second one makes the batch that writes them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.operators.sessions import CLIENT, GAP_MICROS, utc_day
from sitepulse.sources import access_log

SESSION_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("ua", T.StringType()),
    T.StructField("started", T.TimestampType()), T.StructField("ended", T.TimestampType()),
    T.StructField("requests", T.LongType()), T.StructField("entry_url", T.StringType()), T.StructField("exit_url", T.StringType()),
])
AVAILABLE_NOW = {"availableNow": True}
PROCESSING_TIME = {"processingTime": "1 minute"}
LATEST_AFTER = "3 days"
#: An instant after all others, in microseconds: the year 9000.
END_OF_TIME = 221_845_392_000_000_000


def on_time(day: Column, micros: Column) -> Column:
    """Whether an instant lies at most one UTC date from ``day`` (``yyyyMMdd``); false if that is no real date."""
    date = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)).try_cast("date")
    real = day.rlike(r"^[0-9]{8}\z")
    return F.coalesce(real & (F.abs(utc_day(micros) - F.unix_date(date)) <= 1), F.lit(False))


def _files(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(access_log.RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):  # the source watches folders; a single local file is watched through its folder
        path, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def start_sessions(spark: SparkSession, lines: str, out_dir: str, trigger: dict | None = None,
                   max_files: int | None = None) -> StreamingQuery:
    """Write finished sessions of the lines arriving at ``lines`` to ``<out>/sessions``."""
    valid = access_log.valid_lines(_files(spark, lines, max_files), ["ip", "ua", "url"])
    requests = valid.where(on_time(F.col("day"), F.col("_ts"))).select(*CLIENT, "url", "_ts")
    marks = f"{out_dir}/_marks"
    spark.createDataFrame([], requests.schema).write.mode("ignore").parquet(marks)
    ends = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(marks)
    seen = requests.unionByName(ends)
    timed = seen.withColumn("_at", F.timestamp_micros("_ts")).withWatermark("_at", LATEST_AFTER)
    # A window ends the gap after its last request, and one that begins right then isn't joined to it.
    window = F.session_window("_at", f"{GAP_MICROS + 1} microseconds")
    moment = F.struct("_at", "url")
    found = timed.groupBy(*CLIENT, window).agg(
        F.min(moment).alias("_first"), F.max(moment).alias("_last"), F.count(F.lit(1)).alias("requests"))
    # Marks have no url.  A test of the client instead would run before the watermark is taken.
    rows = found.where("_first.url IS NOT NULL").select(
        *CLIENT, F.col("_first._at").alias("started"), F.col("_last._at").alias("ended"), "requests",
        F.col("_first.url").alias("entry_url"), F.col("_last.url").alias("exit_url"))
    return (rows.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/sessions")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/sessions").trigger(**(trigger or PROCESSING_TIME)).start())


def start_off_time(spark: SparkSession, lines: str, out_dir: str, trigger: dict | None = None,
                   max_files: int | None = None) -> StreamingQuery:
    """Write valid lines that are off time, and join no session, to ``<out>/off_time``."""
    valid = access_log.valid_lines(_files(spark, lines, max_files), [])
    late = valid.where(~on_time(F.col("day"), F.col("_ts"))).select("day", "file", "line")
    return (late.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/off_time")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/off_time").trigger(**(trigger or PROCESSING_TIME)).start())


def run_available(spark: SparkSession, lines: str, out_dir: str, max_files: int | None = None) -> None:
    """Take in what has arrived since the last run, then stop; open sessions stay in the checkpoint."""
    for start in (start_sessions, start_off_time):
        start(spark, lines, out_dir, AVAILABLE_NOW, max_files).awaitTermination()


def close_all(spark: SparkSession, lines: str, out_dir: str) -> None:
    """Write the sessions that are still open.  No later line is taken in after this."""
    mark = spark.createDataFrame([(None, None, None, END_OF_TIME)], "ip string, ua string, url string, _ts long")
    for _ in range(2):
        mark.coalesce(1).write.mode("append").parquet(f"{out_dir}/_marks")
    start_sessions(spark, lines, out_dir, AVAILABLE_NOW).awaitTermination()


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions written so far."""
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{out_dir}/sessions")
