"""Streaming payment totals: running measures per day, hour or minute, and a rejects feed.

Each job is a Structured Streaming query over the payment topic:

* decoding is the batch decoder (``sitepulse.functions.payment_json``); bad
  messages never stop the stream, they are filtered out and, in a separate
  query, appended to a rejects sink;
* totals are a stateful aggregation in ``update`` mode with no watermark, so a
  late message of any age updates its own bucket (state holds one row per
  day, hour or minute bucket: a few dozen rows a day);
* each micro-batch writes the absolute totals it touched to
  ``<sink>/batch_id=<n>`` with overwrite, so a replayed batch rewrites the
  same folder and readers take the latest write per key.  Counter rows for a
  key-value store are published the same way;
* state and source offsets live in the checkpoint, so a stop and restart
  neither skips nor double-counts;
* a checkpoint counts its batches from 0, so each start of a query numbers its folders from the
  next multiple of ``RUN`` on: totals of a query with a new checkpoint follow those of the old one;
* ``compact`` folds the folders of a sink into one set of totals, which readers use by themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from sitepulse.functions import payment_json
from sitepulse.operators import payments as P

PROCESSING_TIME = {"processingTime": "5 seconds"}
AVAILABLE_NOW = {"availableNow": True}
#: More batches than one run of a query can have.
RUN = 10**12

PAID_DAILY_SCHEMA = T.StructType([T.StructField("day", T.StringType()),
                                  T.StructField("paid_orders", T.LongType()),
                                  T.StructField("paid_fee", T.LongType())])
DAY_HOUR_SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("hour", T.StringType()),
                                T.StructField("total", T.LongType()), T.StructField("success", T.LongType()),
                                T.StructField("fee", T.LongType())])
MINUTE_SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("hour", T.StringType()),
                              T.StructField("minute", T.StringType()), T.StructField("total", T.LongType()),
                              T.StructField("success", T.LongType()), T.StructField("fee", T.LongType())])
FLAT_COUNTER_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])
HASH_COUNTER_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("field", T.StringType()),
                                    T.StructField("value", T.LongType())])
REJECT_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                              T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
                              T.StructField("reason", T.StringType())])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _latest(df: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.batch_id").alias("batch_id"))


def _batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batch folders of ``path`` with their ``batch_id``; none if there is no such path."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _last_batch(df: DataFrame) -> int | None:
    return df.agg(F.max("batch_id")).first()[0]


def _last_written(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """The highest batch number in ``path`` or in the totals that stand for its batches; -1 if there is none."""
    last = [_last_batch(_batches(spark, p, schema)) for p in (path, f"{path}_rebuilt")]
    return max((n for n in last if n is not None), default=-1)


def _first_of_run(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Where a query that starts now begins to number the batches it writes to ``path``."""
    return -(-(_last_written(spark, path, schema) + 1) // RUN) * RUN


def write_rebuilt(totals: DataFrame, path: str, schema: T.StructType) -> None:
    """Let ``totals``, recomputed from the whole topic, stand for every batch written to ``path`` so far.

    They go to ``<path>_rebuilt`` under the number of the last batch, so ``read_latest`` takes
    them in place of that batch and all before it, and later batches still win.  Stop the stream
    for the rebuild: a batch that it writes meanwhile may be older than the totals.
    """
    write_batch(totals, f"{path}_rebuilt", _last_written(totals.sparkSession, path, schema))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                snapshot: str | None = None) -> DataFrame:
    """The latest written row per ``keys`` across the batch folders of ``path``.

    With ``snapshot`` (written by ``compact``), only batches after the snapshot are read
    and merged with it, so readers of a long-running stream do not scan every batch.  Totals
    stored by ``write_rebuilt`` take the place of the batches, and of a snapshot, up to theirs.
    """
    df, rebuilt = _batches(spark, path, schema), _batches(spark, f"{path}_rebuilt", schema)
    upto = _last_batch(rebuilt)
    base = rebuilt.where(F.col("batch_id") == upto) if upto is not None else None
    if snapshot is not None:
        snap = _batches(spark, snapshot, schema)
        covered = _last_batch(snap)
        if covered is not None and (upto is None or covered > upto):
            base, upto = snap, covered
    if base is not None:
        df = base.unionByName(df.where(F.col("batch_id") > upto))
    return _latest(df, schema, keys).select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], snapshot: str | None = None) -> None:
    """Fold every batch folder of ``path`` into one row per key; folders it covers can then be expired.

    By default the rows go where readers look for them, and the stream may go on meanwhile.  With
    ``snapshot`` they go to that new folder, which ``read_latest`` takes as an argument.
    """
    df, rebuilt = _batches(spark, path, schema), _batches(spark, f"{path}_rebuilt", schema)
    upto = _last_batch(rebuilt)
    if snapshot is None:
        last = _last_batch(df)
        if last is not None and (upto is None or last > upto):
            base = df if upto is None else rebuilt.where(F.col("batch_id") == upto).unionByName(df.where(F.col("batch_id") > upto))
            totals = _latest(base.where(F.col("batch_id") <= last), schema, keys)
            write_batch(totals.select(*schema.fieldNames()), f"{path}_rebuilt", last)
        return
    if upto is not None:
        df = rebuilt.where(F.col("batch_id") == upto).unionByName(df.where(F.col("batch_id") > upto))
    _latest(df, schema, keys).write.mode("overwrite").parquet(snapshot)


def _start(agg: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or PROCESSING_TIME)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_paid_daily(messages: DataFrame, out_dir: str, prefix: str = "", trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Running paid orders and paid fees per day -> ``<out>/paid_daily`` and ``<out>/counters_flat``."""
    agg = P.paid_daily(payment_json.accepted(messages))
    first = _first_of_run(messages.sparkSession, f"{out_dir}/paid_daily", PAID_DAILY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{out_dir}/paid_daily", first + batch_id)
        write_batch(P.flat_counters(batch, prefix), f"{out_dir}/counters_flat", first + batch_id)
        batch.unpersist()

    return _start(agg, handle, f"{out_dir}/_checkpoints/paid_daily", trigger, name)


def start_day_hour(messages: DataFrame, out_dir: str, prefix: str = "", trigger: dict | None = None,
                   name: str | None = None) -> StreamingQuery:
    """Running measures per day and per day-hour -> ``<out>/day_hour`` and ``<out>/counters_hash``."""
    agg = P.day_and_hour(payment_json.accepted(messages))
    first = _first_of_run(messages.sparkSession, f"{out_dir}/day_hour", DAY_HOUR_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{out_dir}/day_hour", first + batch_id)
        write_batch(P.hash_counters(batch, prefix), f"{out_dir}/counters_hash", first + batch_id)
        batch.unpersist()

    return _start(agg, handle, f"{out_dir}/_checkpoints/day_hour", trigger, name)


def start_by_minute(messages: DataFrame, out_dir: str, trigger: dict | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Running measures per day, hour and minute -> ``<out>/by_minute``."""
    agg = P.by_grain(payment_json.accepted(messages), ["day", "hour", "minute"])
    first = _first_of_run(messages.sparkSession, f"{out_dir}/by_minute", MINUTE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/by_minute", first + batch_id)

    return _start(agg, handle, f"{out_dir}/_checkpoints/by_minute", trigger, name)


def start_rejects(messages: DataFrame, out_dir: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Append every undecodable message to ``<out>/rejects``; the file sink's commit log makes
    each micro-batch land exactly once, even when replayed after a restart."""
    writer = (payment_json.rejected(messages).writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/rejects").option("checkpointLocation", f"{out_dir}/_checkpoints/rejects")
              .trigger(**(trigger or PROCESSING_TIME)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


#: What each sink below the output folder holds: its columns and its key.
SINKS = {"paid_daily": (PAID_DAILY_SCHEMA, ["day"]), "day_hour": (DAY_HOUR_SCHEMA, ["day", "hour"]),
         "by_minute": (MINUTE_SCHEMA, ["day", "hour", "minute"]), "counters_flat": (FLAT_COUNTER_SCHEMA, ["key"]),
         "counters_hash": (HASH_COUNTER_SCHEMA, ["key", "field"])}


def compact_all(spark: SparkSession, out_dir: str) -> None:
    """Fold the batches of every sink below ``out_dir``; sinks that were never written stay absent."""
    for name, (schema, keys) in SINKS.items():
        compact(spark, f"{out_dir}/{name}", schema, keys)


def paid_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/paid_daily", PAID_DAILY_SCHEMA, ["day"])


def day_hour_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/day_hour", DAY_HOUR_SCHEMA, ["day", "hour"])


def minute_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/by_minute", MINUTE_SCHEMA, ["day", "hour", "minute"])


def flat_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/counters_flat", FLAT_COUNTER_SCHEMA, ["key"])


def hash_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/counters_hash", HASH_COUNTER_SCHEMA, ["key", "field"])


def rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema(REJECT_SCHEMA).parquet(f"{out_dir}/rejects")
    except AnalysisException:
        return spark.createDataFrame([], REJECT_SCHEMA)
