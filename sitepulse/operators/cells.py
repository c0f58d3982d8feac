"""Sparse keyed cell tables: ``(rowkey, family, qualifier, value, version)``.

A cell is one ``(rowkey, family, qualifier)``; a table may keep several
versions of it.  Keys, families and qualifiers compare byte for byte (Spark
compares strings in UTF-8 byte order).  Scans are ``where`` clauses over the
current view, so equality, range and prefix filters on ``rowkey`` reach the
Parquet reader; files sorted by key let it skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["rowkey", "family", "qualifier", "value", "version"]
CELL_KEY = ["rowkey", "family", "qualifier"]
FAMILIES = ["info", "address"]
# The known columns of a profile row, as (family, qualifier, output column).
PROFILE_COLUMNS = [("info", "age", "age"), ("info", "birthday", "birthday"), ("info", "company", "company"),
                   ("address", "country", "country"), ("address", "province", "province"),
                   ("address", "city", "city")]


def current_view(cells: DataFrame) -> DataFrame:
    """The newest version of each cell (versions are unique per cell)."""
    newest = F.max_by(F.struct("value", "version"), "version").alias("_v")
    return cells.groupBy(*CELL_KEY).agg(newest).select(*CELL_KEY, "_v.value", "_v.version")


# ---------------------------------------------------------------- key filters

def key_prefix(prefix: str) -> Column:
    """Keys starting with ``prefix``; an empty prefix passes every key."""
    return F.col("rowkey").startswith(prefix) if prefix else F.lit(True)


def key_range(start: str, stop: str | None = None) -> Column:
    """Keys from ``start`` (inclusive) up to ``stop`` (exclusive, if given), in byte order."""
    cond = F.col("rowkey") >= F.lit(start)
    return cond & (F.col("rowkey") < F.lit(stop)) if stop is not None else cond


def key_regex(pattern: str) -> Column:
    """Rows whose key contains a match of ``pattern`` anywhere (unanchored search)."""
    return F.col("rowkey").rlike(pattern)


def any_of(filters: list[Column]) -> Column:
    """Passes when at least one filter passes; an empty list passes nothing."""
    cond = F.lit(False)
    for f in filters:
        cond = cond | f
    return cond


def select_column(view: DataFrame, family: str, qualifier: str | None = None) -> DataFrame:
    """Cells of one family, or of one family and qualifier."""
    cond = F.col("family") == family
    if qualifier is not None:
        cond = cond & (F.col("qualifier") == qualifier)
    return view.where(cond)


def get_rows(view: DataFrame, keys: list[str] | DataFrame, column: tuple[str, str] | None = None) -> DataFrame:
    """Cells of the given keys (a list, or a DataFrame of ``rowkey`` for many keys)."""
    if isinstance(keys, DataFrame):
        out = view.join(keys.select("rowkey").distinct(), "rowkey", "left_semi")
    else:
        out = view.where(F.col("rowkey").isin(list(dict.fromkeys(keys))))
    if column is not None:
        out = out.where((F.col("family") == column[0]) & (F.col("qualifier") == column[1]))
    return out


# ---------------------------------------------------------------- reshaping

def to_rows(view: DataFrame, columns: list[tuple[str, str, str]] = PROFILE_COLUMNS) -> DataFrame:
    """One row per key with one column per known cell (null when absent); other cells ignored."""
    picks = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("value"))).alias(name)
             for fam, q, name in columns]
    return view.groupBy("rowkey").agg(*picks)


def from_rows(rows: DataFrame, family: str, columns: list[str], key: str = "rowkey") -> DataFrame:
    """One cell per non-null column value, ``(rowkey, family, qualifier, value)``, values as text."""
    pairs = [x for c in columns for x in (F.lit(c), F.col(c).cast("string"))]
    cells = rows.select(key, F.stack(F.lit(len(columns)), *pairs).alias("qualifier", "value"))
    return cells.where(F.col("value").isNotNull()).select(
        F.col(key).alias("rowkey"), F.lit(family).alias("family"), "qualifier", "value")


# ---------------------------------------------------------------- upserts

def put_reject_reason() -> Column:
    """``family`` when the family is not exactly a known one, else ``null_value``; null when accepted."""
    return (F.when(~F.col("family").isin(FAMILIES), F.lit("family"))
            .when(F.col("value").isNull(), F.lit("null_value")))


def upsert(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply accepted puts to a cell table: per cell the greatest version wins; on equal
    versions a put beats the stored cell, and among puts the greater value wins.

    All stored versions and the accepted puts are unioned and reduced by one
    aggregation (the newest stored version dominates the older ones, so no
    separate current-view pass is needed).  The aggregation combines map-side,
    so a row receiving a large share of the puts is reduced in every map task.
    """
    accepted = puts.where(put_reject_reason().isNull()).select(*CELL_COLUMNS)
    tagged = cells.select(*CELL_COLUMNS, F.lit(0).alias("_src")).unionByName(
        accepted.select(*CELL_COLUMNS, F.lit(1).alias("_src")))
    win = F.max(F.struct("version", "_src", "value")).alias("_w")
    return tagged.groupBy(*CELL_KEY).agg(win).select(*CELL_KEY, "_w.value", "_w.version")
