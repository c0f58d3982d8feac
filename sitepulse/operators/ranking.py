"""Ordering, ranking, top-k and global positions.

* ``rank_small`` numbers a result whose size is bounded by a fixed rule set
  or by a ``limit`` (a window without partitions is fine on a few rows).
* ``top_k`` keeps the first ``k`` rows of a total order: ``TakeOrderedAndProject``.
* ``top_k_per_group`` keeps the first ``k`` rows per group in two stages:
  first within ``(group, shard)``, with the shard a hash of the row, then per
  group over at most ``k * shards`` candidates.  No task ever holds a whole
  group, so a group with a third of all rows is split across shards.
* ``with_position`` numbers every row of a total order 1..n without moving all
  rows to one task: rows are range-partitioned and sorted, the sorted data is
  checkpointed to the shared folder, per-partition counts give each partition
  its offset, and a tiny broadcast join adds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.session import checkpoint_root

DEFAULT_SHARDS = 64


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position under ``order`` for a result known to be small."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based position."""
    return rank_small(df.orderBy(*order).limit(k), order, name)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    shard_by: list[str], name: str = "rank", shards: int = DEFAULT_SHARDS) -> DataFrame:
    """The first ``k`` rows of ``order`` within each ``group``, ranked 1..k.

    ``order`` must be a total order within a group (end it with a unique
    column) and ``shard_by`` should identify a row within the group.
    """
    sharded = df.withColumn("_shard", F.pmod(F.xxhash64(*shard_by), F.lit(shards)))
    local = Window.partitionBy(*group, "_shard").orderBy(*order)
    candidates = sharded.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_shard")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k)


def with_position(df: DataFrame, order: list[Column], name: str = "pos", start: int = 1,
                  partitions: int | None = None, partition_by: list[Column] | None = None) -> DataFrame:
    """Every row numbered ``start..`` in ``order``, computed in parallel.

    ``order`` may contain ties; tied rows get consecutive positions in an
    arbitrary but fixed order.  Range partitioning samples full sort keys, so
    a hot leading key is split across partitions when later keys differ.  Rows
    equal on every key stay in one partition: the order stays deterministic, so
    a task retried after a lost executor routes every row as before.

    ``partition_by`` (a prefix of ``order``) range-partitions on fewer keys, so
    rows sharing that prefix stay in one partition; the result keeps the range
    partitioning and the order within partitions, so it can be written as
    key-ordered files directly.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *(partition_by or order)).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright("_mid", 33)
    local_ix = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    out = tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + local_ix + F.lit(start)).drop("_pid", "_off", "_mid")


def with_position_of_copies(df: DataFrame, order: list[Column], name: str = "pos", start: int = 1,
                            chunk: int = 1_000_000, partitions: int | None = None) -> DataFrame:
    """``with_position`` for inputs with many identical rows (repeated lines).

    Identical rows are counted first (combined map-side, so a row repeated a
    billion times is one row per map task), the distinct rows are numbered by
    their copy counts, and each row is expanded back to its copies in chunks of
    ``chunk`` positions spread over the tasks, so no task holds a hot row's copies.
    Copies of a row take consecutive positions; the result is exact and deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    sorted_df = counted.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright("_mid", 33)
    tagged = tagged.withColumn("_pid", pid)
    totals = tagged.groupBy("_pid").agg(F.sum("_n").alias("_t"))
    offsets = totals.withColumn(
        "_off", F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tagged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(
        F.broadcast(offsets), "_pid").withColumn("_first", F.col("_off") + F.col("_before") + F.lit(start))
    pieces = firsts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("long"))))
    spread_out = pieces.repartition(n, "_mid", "_chunk")
    lo = F.col("_chunk") * F.lit(chunk)
    hi = F.least(F.col("_n"), lo + F.lit(chunk)) - F.lit(1)
    out = spread_out.withColumn(name, F.explode(F.sequence(F.col("_first") + lo, F.col("_first") + hi)))
    return out.select(name, *cols)
