"""The payment message queue: subscribe to topics, read messages, publish messages.

On a cluster the queue is Kafka (``format('kafka')``: the connector jar must be
on the classpath).  Offline, a folder of Parquet files with the same columns
stands in for the topic log and is read with Spark's file stream source.
Either way the rows are ``topic, partition, offset, key, value, timestamp``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.sources.tables import SCHEMAS, spread

MESSAGE_SCHEMA = SCHEMAS["payment_msgs"]
MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()


def split_topics(topics: str | list[str] | None) -> list[str] | None:
    """A comma-separated topic list (or a list) as names; ``None`` means every topic."""
    if topics is None:
        return None
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in names if t.strip()]


def _only(df: DataFrame, topics: list[str] | None) -> DataFrame:
    return df if topics is None else df.where(F.col("topic").isin(topics))


def read_messages(spark: SparkSession, path: str, topics: str | list[str] | None = None) -> DataFrame:
    """All messages of a Parquet topic log (batch)."""
    return _only(spread(spark.read.schema(MESSAGE_SCHEMA).parquet(path)), split_topics(topics))


def stream_messages(spark: SparkSession, path: str, topics: str | list[str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet topic log as a stream; the file source records the files it has read in
    the checkpoint, so a restart resumes after them."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # The file source watches folders; a single local file is watched through its folder.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return _only(reader.parquet(path), split_topics(topics))


def stream_kafka(spark: SparkSession, brokers: str, topics: str | list[str],
                 starting_offsets: str = "latest", group_id: str | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics; ``starting_offsets`` is ``earliest`` or ``latest``.

    Offsets are tracked in the streaming checkpoint, not committed to the broker.
    ``max_offsets_per_trigger`` bounds a micro-batch, so catching up after a long
    stop runs as several batches of a known size.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(split_topics(topics))).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def publish_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Send ``(key, value)`` rows to a Kafka topic."""
    (messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", brokers)
     .option("topic", topic).save())


PUBLISHED_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("seq", T.LongType()),
                                 T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def publish_files(messages: DataFrame, path: str) -> None:
    """Write ``(topic, seq, key, value)`` rows as JSON-lines text files, the offline stand-in
    for the topic (replaces ``path``, so a rerun publishes the same messages)."""
    messages.write.mode("overwrite").json(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The offline topic written by ``publish_files``."""
    return spark.read.schema(PUBLISHED_SCHEMA).json(path)
