"""Cell-table jobs: current view, key scans, pivots, upserts and the sorted bulk export.

Scans read the ``profile_cells`` table of a folder.  Default arguments are
example values: family ``info``, column ``info:company``, the smallest key,
keys from ``g`` up to ``q``, prefix ``k``, prefixes ``l`` or
``y``, and the pattern ``^*dan`` (which means "contains dan").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators import cells as C
from sitepulse.operators import visits as V
from sitepulse.operators.ranking import with_position
from sitepulse.plans import traffic
from sitepulse.session import work_dir
from sitepulse.sources.tables import SCHEMAS, read_table

EXPORT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("rowkey", T.StringType()),
                              T.StructField("family", T.StringType()), T.StructField("qualifier", T.StringType()),
                              T.StructField("value", T.StringType())])


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.current_view(read_table(spark, data_dir, "profile_cells"))


def cells_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every cell."""
    return _view(spark, data_dir)


def cells_select(spark: SparkSession, data_dir: str, family: str = "info",
                 qualifier: str | None = "company") -> DataFrame:
    """All rows' cells of one family, or of one family and qualifier."""
    return C.select_column(_view(spark, data_dir), family, qualifier)


def cells_get(spark: SparkSession, data_dir: str, keys: list[str] | None = None,
              column: tuple[str, str] | None = None) -> DataFrame:
    """The current cells of the given row keys (by default the smallest), optionally of one ``(family, qualifier)``."""
    if not keys:
        keys = [read_table(spark, data_dir, "profile_cells").agg(F.min("rowkey")).first()[0]]
    return C.get_rows(_view(spark, data_dir), keys, column)


def cells_key_range(spark: SparkSession, data_dir: str, start: str = "g",
                    stop: str | None = "q") -> DataFrame:
    """Rows with ``start <= rowkey < stop`` (no upper bound when ``stop`` is None)."""
    return _view(spark, data_dir).where(C.key_range(start, stop))


def cells_key_prefix(spark: SparkSession, data_dir: str, prefix: str = "k") -> DataFrame:
    """Rows whose key starts with ``prefix`` (byte for byte; empty matches all)."""
    return _view(spark, data_dir).where(C.key_prefix(prefix))


def cells_key_regex(spark: SparkSession, data_dir: str, pattern: str = "^*dan") -> DataFrame:
    """Rows whose key contains a match of ``pattern`` (unanchored, case-sensitive)."""
    return _view(spark, data_dir).where(C.key_regex(pattern))


def cells_key_any(spark: SparkSession, data_dir: str, filters: list | None = None) -> DataFrame:
    """Rows passing at least one key filter; each cell appears once (an OR, not a union)."""
    chosen = filters if filters is not None else [C.key_prefix("l"), C.key_prefix("y")]
    return _view(spark, data_dir).where(C.any_of(chosen))


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key with the six known profile columns."""
    return C.to_rows(_view(spark, data_dir))


def cells_upsert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts the table cannot take: unknown family (case matters) or a null value."""
    puts = read_table(spark, data_dir, "profile_puts")
    return puts.withColumn("reason", C.put_reject_reason()).where(F.col("reason").isNotNull())


def cells_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the pending puts and write a new snapshot (never over the table read); rejected
    puts are written beside it.  The snapshot is read back."""
    out = out_dir or work_dir(spark, "cells-upsert")
    cells = read_table(spark, data_dir, "profile_cells")
    snapshot = C.upsert(cells, read_table(spark, data_dir, "profile_puts"))
    snapshot.repartitionByRange("rowkey").sortWithinPartitions(*C.CELL_KEY).write.mode(
        "overwrite").parquet(f"{out}/snapshot")
    cells_upsert_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{out}/rejected_puts")
    return spark.read.schema(SCHEMAS["profile_cells"]).parquet(f"{out}/snapshot")


def rows_to_cells(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Each stored visit row of ``day`` as one cell per non-null column in family ``o``."""
    d = day or traffic.first_day(spark, data_dir)
    rows = traffic.stored_day(spark, data_dir, d)
    return C.from_rows(rows, "o", V.STORED_COLUMNS)


def cells_sorted_export(spark: SparkSession, data_dir: str, day: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """A day's cells written as files totally ordered by (rowkey, family, qualifier).

    Range partitioning on ``rowkey`` alone keeps a row's cells in one file and
    gives files disjoint key ranges, numbered in key order; each file is sorted.
    The global position ``seq`` is computed in the same pass and stored with the
    cells; the files are read back.
    """
    out = out_dir or work_dir(spark, "cells-export")
    cells = rows_to_cells(spark, data_dir, day)
    order = [F.col("rowkey"), F.col("family"), F.col("qualifier")]
    numbered = with_position(cells, order, "seq", start=0, partition_by=[F.col("rowkey")])
    numbered.select("seq", "rowkey", "family", "qualifier", "value").write.mode("overwrite").parquet(f"{out}/cells")
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{out}/cells")


PROFILE_CELLS = {"age": "info", "birthday": "info", "company": "info",
                 "country": "address", "province": "address", "city": "address"}


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each profile with the versions from which and until which it held.

    Cells written at one version change a profile together; a version that repeats the values starts
    no new state.
    """
    wanted = F.struct("family", "qualifier").isin([F.struct(F.lit(f), F.lit(q)) for q, f in PROFILE_CELLS.items()])
    cells = read_table(spark, data_dir, "profile_cells").where(wanted)
    changes = cells.groupBy("rowkey", "version").agg(*[
        F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in PROFILE_CELLS])
    by_version = Window.partitionBy("rowkey").orderBy("version")
    states = changes.select("rowkey", "version", *[F.last(q, ignorenulls=True).over(by_version).alias(q) for q in PROFILE_CELLS])
    state = F.struct(*PROFILE_CELLS)
    before = F.lag(state).over(by_version)
    new = states.withColumn("_new", before.isNull() | ~state.eqNullSafe(before)).where("_new")
    return new.select("rowkey", F.col("version").alias("valid_from"), F.lead("version").over(by_version).alias("valid_to"),
                      *PROFILE_CELLS)
