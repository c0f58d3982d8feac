"""Payment measures: all orders, paid orders and paid fees at day, hour or minute grain.

Every measure is a plain ``count``/``sum`` so aggregation combines map-side
(hot courses and users are reduced in every map task) and the same code runs
on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def measures() -> list:
    """``total``, ``success`` (paid orders) and ``fee`` (sum of paid fees)."""
    return [
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("paid").cast("long")).alias("success"),
        F.sum(F.col("fee")).alias("fee"),
    ]


def by_grain(decoded: DataFrame, grain: list[str]) -> DataFrame:
    """The three measures per ``grain`` (for example ``['day', 'hour']``)."""
    return decoded.groupBy(*grain).agg(*measures())


def day_and_hour(decoded: DataFrame) -> DataFrame:
    """Per day (``hour`` null) and per day and hour, from one grouping-sets aggregation."""
    g = decoded.groupingSets([["day"], ["day", "hour"]], "day", "hour")
    return g.agg(*measures()).select("day", "hour", "total", "success", "fee")


def paid_daily(decoded: DataFrame) -> DataFrame:
    """``paid_orders`` and ``paid_fee`` per day; a day of unpaid orders only shows zeros."""
    return decoded.groupBy("day").agg(
        F.sum(F.col("paid").cast("long")).alias("paid_orders"), F.sum("fee").alias("paid_fee"))


def flat_counters(paid: DataFrame, prefix: str = "") -> DataFrame:
    """``(key, value)``: ``<prefix>Count-<day>`` = paid orders, ``<prefix>Fee-<day>`` = paid fee."""
    rows = paid.select("day", F.stack(F.lit(2), F.lit("Count-"), "paid_orders", F.lit("Fee-"), "paid_fee")
                       .alias("metric", "value"))
    return rows.select(F.concat(F.lit(prefix), "metric", "day").alias("key"), F.col("value").cast("long"))


def hash_counters(day_hour: DataFrame, prefix: str = "") -> DataFrame:
    """``(key, field, value)``: hash ``<prefix>_<day>`` with ``total``, ``success``, ``fee`` for the
    whole day and ``total<HH>``, ``success<HH>``, ``fee<HH>`` for each hour."""
    rows = day_hour.select("day", "hour", F.stack(F.lit(3), F.lit("total"), "total", F.lit("success"), "success",
                                                  F.lit("fee"), "fee").alias("metric", "value"))
    field = F.concat("metric", F.coalesce("hour", F.lit("")))
    return rows.select(F.concat(F.lit(prefix), F.lit("_"), "day").alias("key"), field.alias("field"),
                       F.col("value").cast("long"))
