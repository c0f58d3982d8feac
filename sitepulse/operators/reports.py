"""Visit reports over stored visit rows: counts by region, browser and more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.operators.ranking import rank_small, top_k, top_k_per_group

__all__ = ["counts", "top_k_per_group", "top_regions", "browser_ranking", "browser_ranking_sql",
           "top_regions_per_day", "top_urls_per_day", "daily_report"]


def counts(rows: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Rows per distinct ``keys``; nulls form their own groups.  Partial counts combine map-side."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def region_order() -> list[Column]:
    """Count descending, then country and province ascending, nulls last."""
    return [F.col("cnt").desc(), F.col("country").asc_nulls_last(), F.col("province").asc_nulls_last()]


def browser_order() -> list[Column]:
    """Count descending, then browser name ascending, nulls last."""
    return [F.col("cnt").desc(), F.col("browser_name").asc_nulls_last()]


def top_regions(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` regions with most rows, ranked: count desc, then country, province (nulls last)."""
    ranked = top_k(counts(rows, ["country", "province"]), region_order(), k)
    return ranked.select(F.col("rank").cast("int"), "country", "province", "cnt")


def browser_ranking(rows: DataFrame) -> DataFrame:
    """All browsers ranked by count.  Browser names come from a fixed rule set (at most seven
    values), so a single ordered window over the counts is small."""
    ranked = rank_small(counts(rows, ["browser_name"]), browser_order())
    return ranked.select(F.col("rank").cast("int"), "browser_name", "cnt")


BROWSER_RANKING_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cnt DESC, browser_name ASC NULLS LAST) AS INT) AS rank,
       browser_name, cnt
FROM (SELECT browser_name, COUNT(*) AS cnt FROM {view} GROUP BY browser_name)
"""


def browser_ranking_sql(rows: DataFrame, view: str = "visits_of_day") -> DataFrame:
    """The browser ranking stated in SQL over a temporary view of the rows."""
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.sql(BROWSER_RANKING_SQL.format(view=view))


def top_regions_per_day(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` regions of every day.  Regions per day are bounded by the location table,
    so one window partition per day is small."""
    c = counts(rows, ["day", "country", "province"])
    w = Window.partitionBy("day").orderBy(*region_order())
    ranked = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "country", "province", "cnt")


def top_urls_per_day(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` urls of every day; urls are unbounded, so ranking runs in two sharded stages."""
    c = counts(rows, ["day", "url"])
    order = [F.col("cnt").desc(), F.col("url").asc()]
    ranked = top_k_per_group(c, ["day"], order, k, shard_by=["url"])
    return ranked.select("day", F.col("rank").cast("int"), "url", "cnt")


def daily_report(day_rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` regions and the full browser ranking of one day from a single scan.

    One grouping-sets aggregation computes both count tables in the same pass.
    """
    g = day_rows.groupingSets([["country", "province"], ["browser_name"]], "country", "province", "browser_name")
    both = g.agg(F.count(F.lit(1)).alias("cnt"), F.grouping_id().alias("_gid"))
    report = F.when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("browser"))
    both = both.withColumn("report", report)
    order = [F.col("cnt").desc(), F.col("country").asc_nulls_last(), F.col("province").asc_nulls_last(),
             F.col("browser_name").asc_nulls_last()]
    ranked = both.withColumn("rank", F.row_number().over(Window.partitionBy("report").orderBy(*order)))
    kept = ranked.where((F.col("report") == "browser") | (F.col("rank") <= k))
    return kept.select("report", F.col("rank").cast("int"), "country", "province", "browser_name", "cnt")
