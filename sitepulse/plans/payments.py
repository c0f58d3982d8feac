"""Payment jobs: decoding, batch totals, audits, publishing and the streaming totals.

Every job takes the folder of input tables (``payment_msgs``) and, where it
writes, an output folder (a new folder below the session's shared checkpoint
folder when none is given).  ``topics`` is a comma-separated list; by default
every topic present is read.  Streaming jobs run with ``trigger`` (default:
process what is available, then stop; pass ``PROCESSING_TIME`` for the 5 s
micro-batch service) and return the published result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions import payment_json
from sitepulse.functions.payment_json import time_buckets
from sitepulse.operators import payments as P
from sitepulse.operators.ranking import with_position
from sitepulse.session import work_dir
from sitepulse.sources import payment_queue as Q
from sitepulse.sources.tables import table_path
from sitepulse.streaming import payment_stream as S


def _messages(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    return Q.read_messages(spark, table_path(data_dir, "payment_msgs"), topics)


def _accepted(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    return payment_json.accepted(_messages(spark, data_dir, topics))


def _stream(spark: SparkSession, data_dir: str, topics: str | None, brokers: str | None = None,
            starting_offsets: str = "earliest") -> DataFrame:
    """The payment topic as a stream: Kafka when ``brokers`` is given, else the Parquet topic
    log of ``data_dir`` (read from its start)."""
    if brokers:
        return Q.stream_kafka(spark, brokers, topics or "course_pay", starting_offsets)
    return Q.stream_messages(spark, table_path(data_dir, "payment_msgs"), topics)


# ---------------------------------------------------------------- decoding

def payment_decode(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Accepted messages with typed fields, paid flag, fee and time buckets."""
    return _accepted(spark, data_dir, topics)


def payment_decode_rejects(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Messages that cannot be decoded, with the first failed check."""
    return payment_json.rejected(_messages(spark, data_dir, topics))


def payment_time_buckets(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Each distinct accepted time with its day, hour and minute slices."""
    times = _accepted(spark, data_dir, topics).select("time").distinct()
    return times.withColumns(time_buckets(F.col("time")))


# ---------------------------------------------------------------- batch totals

def paid_orders_daily(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Paid orders per day; a day with only unpaid orders shows zero."""
    return P.paid_daily(_accepted(spark, data_dir, topics)).select("day", "paid_orders")


def paid_fee_daily(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Sum of paid fees per day; unpaid fees are ignored."""
    return P.paid_daily(_accepted(spark, data_dir, topics)).select("day", "paid_fee")


def payments_daily(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """All orders, paid orders and paid fees per day, in one aggregation."""
    return P.by_grain(_accepted(spark, data_dir, topics), ["day"])


def payments_hourly(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """All orders, paid orders and paid fees per day and hour."""
    return P.by_grain(_accepted(spark, data_dir, topics), ["day", "hour"])


def payments_by_minute(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """All orders, paid orders and paid fees per day, hour and minute."""
    return P.by_grain(_accepted(spark, data_dir, topics), ["day", "hour", "minute"])


def payments_day_hour_batch(spark: SparkSession, data_dir: str, topics: str | None = None,
                            out_dir: str | None = None, prefix: str = "") -> DataFrame:
    """Rebuild day and day-hour totals from the whole topic and publish them in place of what the
    streaming job wrote to ``out_dir``; its later micro-batches go on from there."""
    out = out_dir or work_dir(spark, "payments-rebuild")
    totals = P.day_and_hour(_accepted(spark, data_dir, topics))
    S.write_rebuilt(totals, f"{out}/day_hour", S.DAY_HOUR_SCHEMA)
    rebuilt = S.day_hour_totals(spark, out)
    S.write_rebuilt(P.hash_counters(rebuilt, prefix), f"{out}/counters_hash", S.HASH_COUNTER_SCHEMA)
    return rebuilt


# ---------------------------------------------------------------- audits and rankings

def duplicate_orders_audit(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Order ids in two or more accepted messages, with the fee they add beyond the largest one."""
    acc = _accepted(spark, data_dir, topics).where(F.col("orderid").isNotNull())
    paid_fee = F.when(F.col("paid"), F.col("fee"))
    agg = acc.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_msgs"), F.sum(F.col("paid").cast("long")).alias("paid_msgs"),
        F.sum(paid_fee).alias("_sum"), F.max(paid_fee).alias("_max"))
    return agg.where(F.col("n_msgs") >= 2).select(
        "orderid", "n_msgs", "paid_msgs",
        F.coalesce(F.col("_sum") - F.col("_max"), F.lit(0)).cast("long").alias("extra_fee"))


def course_revenue_ranking(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Courses ranked by paid revenue, then paid orders, then course id (nulls last)."""
    acc = _accepted(spark, data_dir, topics)
    per_course = acc.groupBy("courseid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("paid").cast("long")).alias("paid_orders"),
        F.sum("fee").alias("paid_fee"))
    order = [F.col("paid_fee").desc(), F.col("paid_orders").desc(), F.col("courseid").asc_nulls_last()]
    ranked = with_position(per_course, order, "rank")
    return ranked.select(F.col("rank").cast("int"), "courseid", "orders", "paid_orders", "paid_fee")


def late_payments_daily(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Per payment day: accepted messages, those that reached the queue after the day ended
    (UTC+8), and the largest queue delay in whole seconds."""
    acc = payment_json.accepted(_messages(spark, data_dir, topics), keep_flag=True)
    event = F.try_to_timestamp(F.concat("time", F.lit("+0800")), F.lit("yyyyMMddHHmmssZ"))
    day_start = F.try_to_timestamp(F.concat("day", F.lit("000000+0800")), F.lit("yyyyMMddHHmmssZ"))
    micros_late = F.unix_micros("timestamp") - F.unix_micros(day_start)
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros(event)) / F.lit(1_000_000))
    real = event.isNotNull()
    return acc.groupBy("day").agg(
        F.count(F.lit(1)).alias("msgs"),
        F.count(F.when(real & (micros_late >= F.lit(86_400_000_000)), F.lit(1))).alias("late"),
        F.max(F.when(real, delay)).cast("long").alias("max_delay_sec"),
    )


# ---------------------------------------------------------------- publishing

def payment_publish(spark: SparkSession, data_dir: str, topics: str | None = None,
                    out_path: str | None = None, brokers: str | None = None) -> DataFrame:
    """Accepted payments as six-text JSON messages keyed 1..n by (timestamp, topic, partition,
    offset), sent to the first topic of ``topics``; written offline as a topic log and read back."""
    msgs = _messages(spark, data_dir, topics)
    names = Q.split_topics(topics)
    first = names[0] if names else msgs.agg(F.min("topic")).first()[0]
    acc = payment_json.accepted(msgs, keep_flag=True)
    body = F.struct(*[F.col(c) for c in ("time", "userid", "courseid", "orderid", "flag")],
                    F.col("fee").cast("string").alias("fee"))
    value = F.to_json(body, {"ignoreNullFields": "false"})
    order = [F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset")]
    seq = with_position(acc.select("timestamp", "topic", "partition", "offset", value.alias("value")), order, "seq")
    out = seq.select(F.lit(first).alias("topic"), "seq", F.col("seq").cast("string").alias("key"), "value")
    if brokers:
        Q.publish_kafka(out, brokers, first)
        return out
    path = out_path or f"{work_dir(spark, 'payment-publish')}/{first}"
    Q.publish_files(out, path)
    return Q.read_published(spark, path)


# ---------------------------------------------------------------- streaming

def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def payment_stream_scan(spark: SparkSession, data_dir: str, topics: str | None = None,
                        out_dir: str | None = None, trigger: dict | None = None, brokers: str | None = None,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Every message of the topics read as a stream into a Parquet copy, then read back.

    The checkpoint records the offsets (or files) read, so a restart resumes where it stopped;
    ``starting_offsets`` (``earliest`` or ``latest``) applies to a Kafka subscription.
    """
    out = out_dir or work_dir(spark, "payment-scan")
    q = (_stream(spark, data_dir, topics, brokers, starting_offsets).writeStream.format("parquet").option("path", f"{out}/messages")
         .option("checkpointLocation", f"{out}/_checkpoints/scan").outputMode("append")
         .trigger(**(trigger or S.AVAILABLE_NOW)).start())
    _run(q)
    return spark.read.schema(Q.MESSAGE_SCHEMA).parquet(f"{out}/messages")


def stream_paid_daily(spark: SparkSession, data_dir: str, topics: str | None = None,
                      out_dir: str | None = None, trigger: dict | None = None, prefix: str = "",
        brokers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming daily paid orders and fees, with flat counters and the rejects feed."""
    out = out_dir or work_dir(spark, "paid-daily")
    t = trigger or S.AVAILABLE_NOW
    for q in (S.start_paid_daily(_stream(spark, data_dir, topics, brokers, starting_offsets), out, prefix, t),
              S.start_rejects(_stream(spark, data_dir, topics, brokers, starting_offsets), out, t)):
        _run(q)
    return S.paid_daily_totals(spark, out)


def counters_flat(spark: SparkSession, data_dir: str, topics: str | None = None,
                  out_dir: str | None = None, prefix: str = "",
        brokers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """The flat counters published by the streaming daily job (latest write per key)."""
    out = out_dir or work_dir(spark, "paid-daily")
    _run(S.start_paid_daily(_stream(spark, data_dir, topics, brokers, starting_offsets), out, prefix, S.AVAILABLE_NOW))
    return S.flat_counters(spark, out)


def stream_payments_day_hour(spark: SparkSession, data_dir: str, topics: str | None = None,
                             out_dir: str | None = None, trigger: dict | None = None,
                             prefix: str = "",
        brokers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming day and day-hour measures, with hash counters and the rejects feed."""
    out = out_dir or work_dir(spark, "day-hour")
    t = trigger or S.AVAILABLE_NOW
    for q in (S.start_day_hour(_stream(spark, data_dir, topics, brokers, starting_offsets), out, prefix, t),
              S.start_rejects(_stream(spark, data_dir, topics, brokers, starting_offsets), out, t)):
        _run(q)
    return S.day_hour_totals(spark, out)


def counters_hash(spark: SparkSession, data_dir: str, topics: str | None = None,
                  out_dir: str | None = None, prefix: str = "",
        brokers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """The per-day counter hashes published by the streaming day-hour job."""
    out = out_dir or work_dir(spark, "day-hour")
    _run(S.start_day_hour(_stream(spark, data_dir, topics, brokers, starting_offsets), out, prefix, S.AVAILABLE_NOW))
    return S.hash_counters(spark, out)


def stream_payments_by_minute(spark: SparkSession, data_dir: str, topics: str | None = None,
                              out_dir: str | None = None, trigger: dict | None = None,
        brokers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming measures at minute grain, read back from the per-batch sink."""
    out = out_dir or work_dir(spark, "by-minute")
    _run(S.start_by_minute(_stream(spark, data_dir, topics, brokers, starting_offsets), out, trigger or S.AVAILABLE_NOW))
    return S.minute_totals(spark, out)


def stream_payment_rejects(spark: SparkSession, data_dir: str, topics: str | None = None,
                           out_dir: str | None = None, trigger: dict | None = None,
        brokers: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming quarantine of undecodable messages, read back from the rejects sink."""
    out = out_dir or work_dir(spark, "rejects")
    _run(S.start_rejects(_stream(spark, data_dir, topics, brokers, starting_offsets), out, trigger or S.AVAILABLE_NOW))
    return S.rejects(spark, out)


def course_hourly_revenue(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    """Paid orders and paid revenue per course and hour of day (00-23, over all days)."""
    acc = _accepted(spark, data_dir, topics)
    return acc.groupBy("courseid", "hour").agg(
        F.sum(F.col("paid").cast("long")).alias("paid_orders"), F.sum("fee").alias("paid_fee"))
