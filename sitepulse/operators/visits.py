"""From raw access-log lines to stored visit rows.

The flow for any set of days:

1. parse and validate every line (pattern and time) and compute its row key;
2. collapse to one line per ``(day, rowkey)``: the latest instant wins, then
   the greater line - the one shuffle of the job, run before any enrichment so
   only winners are enriched;
3. parse the winning line into the stored columns, render ``format_time``,
   derive browser and OS columns inline, and attach the location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import logtime
from sitepulse.functions.rowkey import key_text, rowkey
from sitepulse.functions.useragent import user_agent_columns
from sitepulse.operators.collapse import latest_per_key
from sitepulse.operators.geo import geo_enrich
from sitepulse.sources import access_log

STORED_COLUMNS = ["ip", "country", "province", "city", "format_time", "method", "url", "protocol",
                  "status", "bytes_sent", "referer", "browser_name", "browser_version", "os_name",
                  "os_version"]
VISIT_COLUMNS = ["day", "rowkey"] + STORED_COLUMNS


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with ``rowkey`` and the instant ``_ts``; keeps ``line`` and the key parts."""
    valid = access_log.valid_lines(lines, ["ip", "url", "referer", "ua"])
    key = rowkey(F.col("day"), F.col("referer"), F.col("url"), F.col("ip"), F.col("ua"))
    return valid.withColumn("rowkey", key)


def collapse(keyed: DataFrame) -> DataFrame:
    """One winning line per ``(day, rowkey)`` with ``n_lines`` and its instant ``_ts``."""
    won = latest_per_key(keyed.select("day", "rowkey", "_ts", "line"),
                         ["day", "rowkey"], ["_ts", "line"], ["_ts", "line"])
    return won.withColumnRenamed("n_rows", "n_lines")


def enrich(rows: DataFrame, ranges: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stored columns from each row's ``line`` and ``_ts``; other columns are kept."""
    parsed = access_log.parse(rows, ["ip", "method", "url", "protocol", "status", "bytes", "referer", "ua"])
    parsed = parsed.drop("_ok").withColumn("format_time", logtime.format_minute(F.col("_ts"), zone))
    parsed = parsed.withColumns(user_agent_columns(F.col("ua")))
    return geo_enrich(parsed, ranges, "ip")


def visits(lines: DataFrame, ranges: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stored visit rows ``VISIT_COLUMNS`` for every day in ``lines``."""
    return enrich(collapse(keyed_lines(lines)), ranges, zone).select(*VISIT_COLUMNS)


def projected_lines(lines: DataFrame, ranges: DataFrame, zone: str = "UTC") -> DataFrame:
    """The fifteen stored columns (plus ``day``) of every valid line, before any collapse."""
    valid = access_log.valid_lines(lines, ["ip", "method", "url", "protocol", "status", "bytes", "referer", "ua"])
    rows = valid.withColumn("format_time", logtime.format_minute(F.col("_ts"), zone))
    rows = rows.withColumns(user_agent_columns(F.col("ua")))
    return geo_enrich(rows, ranges, "ip").select("day", *STORED_COLUMNS)


def key_parts(lines: DataFrame) -> DataFrame:
    """Lines matching the pattern with ``rowkey`` and the joined key text ``_key_text``."""
    parsed = access_log.parse(lines, ["ip", "url", "referer", "ua"]).where("_ok").drop("_ok")
    parts = [F.col(c) for c in ("referer", "url", "ip", "ua")]
    return parsed.withColumn("rowkey", rowkey(F.col("day"), *parts)).withColumn("_key_text", key_text(*parts))
