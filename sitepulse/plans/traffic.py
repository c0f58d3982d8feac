"""Access-log jobs: daily ETL, backfill, store maintenance and traffic reports.

Every job takes the folder of input tables (``access_lines``, ``ip_ranges``)
and, where it writes, an output folder (a new folder below the session's
shared checkpoint folder when none is given).  ``day`` defaults to the first
day present; ``zone`` (default UTC) is the zone ``format_time`` is written in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions import logtime
from sitepulse.functions.rowkey import key_text, rowkey
from sitepulse.functions.useragent import user_agent_columns
from sitepulse.operators import reports, visits as V
from sitepulse.operators.geo import geo_enrich
from sitepulse.session import work_dir
from sitepulse.sources import access_log, visit_store
from sitepulse.sources.report_sink import replace_report_day
from sitepulse.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def first_day(spark: SparkSession, data_dir: str) -> str:
    """The earliest folder day of the raw lines (a one-column min over the table)."""
    return _lines(spark, data_dir).agg(F.min("day")).first()[0]


def _day(spark: SparkSession, data_dir: str, day: str | None) -> str:
    return day or first_day(spark, data_dir)


def _day_lines(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Only the lines shipped in folder ``day`` (the filter reaches the Parquet scan)."""
    return _lines(spark, data_dir).where(F.col("day") == day)


# ---------------------------------------------------------------- parsing views

def access_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line matching the log pattern as typed request columns, repeats kept."""
    return access_log.scan(_lines(spark, data_dir))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail the pattern (``grammar``) or carry an invalid time (``time``)."""
    return access_log.rejects(_lines(spark, data_dir))


def log_time_normalize(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Each distinct bracketed time text with its minute ``yyyyMMddHHmm`` in ``zone``."""
    texts = access_log.parse(_lines(spark, data_dir), ["time"]).where("_ok").select(
        F.col("time").alias("time_text")).distinct()
    return texts.withColumn("format_time", logtime.format_minute(logtime.instant_micros(F.col("time_text")), zone))


def log_rowkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (day, referer, url, ip, ua) of matching lines with its row key."""
    parts = V.key_parts(_lines(spark, data_dir))
    return parts.select("day", "referer", "url", "ip", "ua", "rowkey").distinct()


def latest_per_rowkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning line per (day, rowkey) and how many valid lines shared the key."""
    return V.collapse(V.keyed_lines(_lines(spark, data_dir))).select("day", "rowkey", "line", "n_lines")


def geo_enrich_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct client address of matching lines with its number and location."""
    ips = access_log.parse(_lines(spark, data_dir), ["ip"]).where("_ok").select("ip").distinct()
    located = geo_enrich(ips, _ranges(spark, data_dir), "ip", keep_ip_num=True)
    return located.select("ip", F.col("_ip_num").alias("ip_num"), "country", "province", "city")


def user_agent_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct agent of matching lines with browser and OS name and version."""
    uas = access_log.parse(_lines(spark, data_dir), ["ua"]).where("_ok").select("ua").distinct()
    return uas.withColumns(user_agent_columns(F.col("ua")))


def log_project(spark: SparkSession, data_dir: str, day: str | None = None, zone: str = "UTC") -> DataFrame:
    """The fifteen stored columns of every valid line of ``day``, before any collapse."""
    d = _day(spark, data_dir, day)
    return V.projected_lines(_day_lines(spark, data_dir, d), _ranges(spark, data_dir), zone).drop("day")


# ---------------------------------------------------------------- ETL and store

def day_visits(spark: SparkSession, data_dir: str, day: str, zone: str = "UTC") -> DataFrame:
    """The stored rows of one day, computed from that day's raw lines."""
    return V.visits(_day_lines(spark, data_dir, day), _ranges(spark, data_dir), zone)


def run_daily_etl(spark: SparkSession, data_dir: str, day: str, out_dir: str, zone: str = "UTC",
                  logs: str | None = None) -> None:
    """Write partition ``day`` of ``<out_dir>/visits`` and of ``<out_dir>/visit_rejects``.

    With ``logs``, lines come from the text files in ``<logs>/<day>/`` instead of the line table.
    """
    lines = access_log.read_log_files(spark, logs, [day]) if logs else _day_lines(spark, data_dir, day)
    visit_store.write_day(V.visits(lines, _ranges(spark, data_dir), zone), f"{out_dir}/visits", day)
    visit_store.write_day(access_log.rejects(lines), f"{out_dir}/visit_rejects", day, sort_key=None)


def access_log_daily_etl(spark: SparkSession, data_dir: str, day: str | None = None, zone: str = "UTC",
                         out_dir: str | None = None) -> DataFrame:
    """Daily job: one day's raw lines to its keyed, collapsed, enriched partition, read back."""
    d = _day(spark, data_dir, day)
    out = out_dir or work_dir(spark, "daily-etl")
    run_daily_etl(spark, data_dir, d, out, zone)
    return visit_store.read_day(spark, f"{out}/visits", d)


def run_backfill(spark: SparkSession, data_dir: str, out_dir: str, zone: str = "UTC",
                 days_per_job: int | None = None, resume: bool = False, logs: str | None = None) -> list[str]:
    """Write every day present, replacing what is stored; returns the days written.

    Days are processed ``days_per_job`` at a time (all at once by default) and then recorded.  With
    ``resume``, days that a stopped run with the same ``zone`` has recorded are left as they are.
    A day without valid lines or without rejects gets an empty partition.  With ``logs``, lines come
    from the text files in ``<logs>/<day>/``, and each job opens the folders of its own days only.
    """
    table, rejects_table = f"{out_dir}/visits", f"{out_dir}/visit_rejects"
    ranges = _ranges(spark, data_dir)
    if logs:
        days = access_log.log_days(spark, logs)
    else:
        lines = _lines(spark, data_dir)
        days = sorted(r.day for r in lines.select("day").distinct().collect())
    if not resume:
        visit_store.forget_completed(spark, table)
    done = visit_store.completed_days(spark, table, zone)
    todo = [d for d in days if d not in done]
    step = days_per_job or max(len(todo), 1)
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        chunk_lines = access_log.read_log_files(spark, logs, chunk) if logs else lines.where(F.col("day").isin(chunk))
        visit_store.replace_days(V.visits(chunk_lines, ranges, zone), table, chunk)
        visit_store.replace_days(access_log.rejects(chunk_lines), rejects_table, chunk, sort_key=None)
        visit_store.mark_completed(spark, table, chunk, zone)
    return todo


def access_log_backfill(spark: SparkSession, data_dir: str, zone: str = "UTC",
                        out_dir: str | None = None, days_per_job: int | None = None) -> DataFrame:
    """Every day's daily job; the whole stored visit table read back."""
    out = out_dir or work_dir(spark, "backfill")
    run_backfill(spark, data_dir, out, zone, days_per_job)
    return visit_store.read(spark, f"{out}/visits")


def stored_visits(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The visit table at ``store``; without one, the same rows computed from the raw lines."""
    if store:
        return visit_store.read(spark, store)
    return V.visits(_lines(spark, data_dir), _ranges(spark, data_dir), "UTC").select(*visit_store.VISIT_SCHEMA.fieldNames())


def visited_urls(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """``day`` and ``url`` of every stored visit: from the visit table at ``store``, or from the raw lines."""
    if store:
        return visit_store.read(spark, store).select("day", "url")
    return access_log.parse(V.collapse(V.keyed_lines(_lines(spark, data_dir))), ["url"]).select("day", "url")


def day_table_write(spark: SparkSession, data_dir: str, day: str | None = None, zone: str = "UTC",
                    out_dir: str | None = None) -> DataFrame:
    """Store one day's keyed rows as partition ``day``; that partition read back."""
    d = _day(spark, data_dir, day)
    table = f"{out_dir or work_dir(spark, 'day-write')}/visits"
    visit_store.write_day(day_visits(spark, data_dir, d, zone), table, d)
    return visit_store.read_day(spark, table, d)


def day_table_replace(spark: SparkSession, data_dir: str, day: str | None = None, zone: str = "UTC",
                      out_dir: str | None = None) -> DataFrame:
    """Write every day, rerun ``day`` from the same input, and read the whole table back."""
    d = _day(spark, data_dir, day)
    out = out_dir or work_dir(spark, "day-replace")
    run_backfill(spark, data_dir, out, zone)
    visit_store.write_day(day_visits(spark, data_dir, d, zone), f"{out}/visits", d)
    return visit_store.read(spark, f"{out}/visits")


def day_table_scan(spark: SparkSession, data_dir: str, day: str | None = None, store: str | None = None) -> DataFrame:
    """Only the report columns of one day of the visit table at ``store`` (partition and columns pruned)."""
    d = _day(spark, data_dir, day)
    return stored_day(spark, data_dir, d, store).select("rowkey", "country", "province", "browser_name")


# ---------------------------------------------------------------- one-day reports

def stored_day(spark: SparkSession, data_dir: str, day: str, store: str | None = None) -> DataFrame:
    """One day of the visit table at ``store``; without one, computed from that day's lines."""
    return visit_store.read_day(spark, store, day) if store else day_visits(spark, data_dir, day)


def visits_by_region(spark: SparkSession, data_dir: str, day: str | None = None,
                     store: str | None = None) -> DataFrame:
    """Visits of one day per country and province."""
    d = _day(spark, data_dir, day)
    return reports.counts(stored_day(spark, data_dir, d, store), ["country", "province"])


def top_regions(spark: SparkSession, data_dir: str, day: str | None = None, store: str | None = None) -> DataFrame:
    """The ten regions with most visits on one day."""
    d = _day(spark, data_dir, day)
    return reports.top_regions(stored_day(spark, data_dir, d, store))


def top_regions_from_raw(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Flagship: one day's raw lines parsed, keyed, collapsed, located, ranked by region."""
    d = _day(spark, data_dir, day)
    lines = _day_lines(spark, data_dir, d)
    won = V.collapse(V.keyed_lines(lines))
    located = geo_enrich(access_log.parse(won, ["ip"]), _ranges(spark, data_dir), "ip")
    return reports.top_regions(located)


def visits_by_browser(spark: SparkSession, data_dir: str, day: str | None = None,
                      store: str | None = None) -> DataFrame:
    """Visits of one day per browser name."""
    d = _day(spark, data_dir, day)
    return reports.counts(stored_day(spark, data_dir, d, store), ["browser_name"])


def browser_ranking(spark: SparkSession, data_dir: str, day: str | None = None,
                    store: str | None = None) -> DataFrame:
    """All browsers of one day ranked by visits."""
    d = _day(spark, data_dir, day)
    return reports.browser_ranking(stored_day(spark, data_dir, d, store))


def visits_by_browser_sql(spark: SparkSession, data_dir: str, day: str | None = None,
                          store: str | None = None) -> DataFrame:
    """The browser ranking of one day through SQL over a temporary view."""
    d = _day(spark, data_dir, day)
    return reports.browser_ranking_sql(stored_day(spark, data_dir, d, store))


def report_replace_day(spark: SparkSession, data_dir: str, day: str | None = None,
                       report_table: str | None = None, store: str | None = None) -> DataFrame:
    """Replace day ``day`` of the browser report table with its counts; that day read back."""
    d = _day(spark, data_dir, day)
    table = report_table or f"{work_dir(spark, 'browser-report')}/browser_report"
    counts = reports.counts(stored_day(spark, data_dir, d, store), ["browser_name"])
    return replace_report_day(counts, table, d)


def traffic_report_daily(spark: SparkSession, data_dir: str, day: str | None = None,
                         table: str | None = None) -> DataFrame:
    """Top ten regions and the browser ranking of one day, from one read of its partition of
    the stored visit table ``table`` (computed from the day's lines when not given)."""
    d = _day(spark, data_dir, day)
    rows = stored_day(spark, data_dir, d, table).select("country", "province", "browser_name")
    return reports.daily_report(rows)


# ---------------------------------------------------------------- all-days reports

def request_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests (valid lines, repeats included) per day, country and province.

    Lines are counted per (day, address) first - combined map-side, so a crawler
    sending a tenth of all lines is one row per task - and only those counts are
    located and summed by region.
    """
    valid = access_log.valid_lines(_lines(spark, data_dir), ["ip"])
    per_ip = reports.counts(valid, ["day", "ip"], "requests")
    located = geo_enrich(per_ip, _ranges(spark, data_dir), "ip")
    return located.groupBy("day", "country", "province").agg(F.sum("requests").alias("requests"))


def visits_by_region_city(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Visits per day down to city; padded and null names are their own groups."""
    return reports.counts(stored_visits(spark, data_dir, store), ["day", "country", "province", "city"])


def visits_by_os(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Visits per day and operating system (name and version)."""
    return reports.counts(stored_visits(spark, data_dir, store), ["day", "os_name", "os_version"])


def visits_by_region_browser(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Visits per day, region and browser: the cross report of the two daily reports."""
    return reports.counts(stored_visits(spark, data_dir, store), ["day", "country", "province", "browser_name"])


def hourly_visits(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Visits per folder day and hour of ``format_time``."""
    rows = stored_visits(spark, data_dir, store).withColumn("hour", F.substring("format_time", 9, 2))
    return reports.counts(rows, ["day", "hour"])


def top_urls_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The ten most visited URLs of each day (byte-exact URLs, ties by URL)."""
    return reports.top_urls_per_day(stored_visits(spark, data_dir, store).select("day", "url"))


def top_regions_per_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The ten regions with most visits, for every day at once."""
    return reports.top_regions_per_day(stored_visits(spark, data_dir, store).select("day", "country", "province"))


def status_by_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Requests (valid lines) and visits (stored rows) per day and status."""
    valid = access_log.valid_lines(_lines(spark, data_dir), ["status"])
    requests = reports.counts(valid, ["day", "status"], "requests")
    visits = reports.counts(stored_visits(spark, data_dir, store), ["day", "status"], "visits")
    out = requests.join(visits, ["day", "status"], "left")
    return out.select("day", "status", "requests", F.coalesce("visits", F.lit(0)).alias("visits"))


def daily_traffic_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per day: lines, rejects, requests, visits, distinct client addresses, unlocated visits."""
    lines = _lines(spark, data_dir)
    parsed = access_log.parse(lines, ["ip", "time"], with_time=True)
    valid = F.col("_ok") & F.col("_ts").isNotNull()
    per_line = parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~valid, F.lit(1))).alias("rejects"),
        F.count_distinct(F.when(valid, F.col("ip"))).alias("distinct_ips"),
    )
    per_visit = stored_visits(spark, data_dir, store).groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("country").isNull(), F.lit(1))).alias("unlocated"))
    out = per_line.join(per_visit, "day", "left")
    return out.select("day", "lines", "rejects", (F.col("lines") - F.col("rejects")).alias("requests"),
                      F.coalesce("visits", F.lit(0)).alias("visits"), "distinct_ips",
                      F.coalesce("unlocated", F.lit(0)).alias("unlocated"))


def rowkey_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys whose valid lines carry more than one distinct key text (CRC-32 collisions)."""
    valid = access_log.valid_lines(_lines(spark, data_dir), ["ip", "url", "referer", "ua"])
    parts = [F.col(c) for c in ("referer", "url", "ip", "ua")]
    keyed = valid.select("day", rowkey(F.col("day"), *parts).alias("rowkey"), key_text(*parts).alias("_t"))
    agg = keyed.groupBy("day", "rowkey").agg(F.count_distinct("_t").alias("variants"),
                                             F.count(F.lit(1)).alias("lines"))
    return agg.where(F.col("variants") > 1)


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per folder day and the different day written in their time."""
    valid = access_log.valid_lines(_lines(spark, data_dir), [])
    dated = valid.select("day", logtime.written_day(F.col("time")).alias("line_day"))
    return reports.counts(dated.where(F.col("line_day") != F.col("day")), ["day", "line_day"])


# ---------------------------------------------------------------- further traffic reports

REFERER_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)"


def referer_hosts_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Visits per day and referring host (lower-cased); no host (``-``, empty, not a URL) is null."""
    host = F.lower(F.regexp_extract("referer", REFERER_HOST, 1))
    rows = stored_visits(spark, data_dir, store).select("day", F.when(host != "", host).alias("referer_host"))
    return reports.counts(rows, ["day", "referer_host"], "visits")


def top_clients_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` client addresses sending most valid lines each day, with their share of the day.

    Addresses are unbounded, so the per-day ranking runs in two sharded stages; a crawler
    sending a tenth of all lines is one row after the map-side count.
    """
    valid = access_log.valid_lines(_lines(spark, data_dir), ["ip"])
    per_ip = reports.counts(valid, ["day", "ip"], "requests")
    totals = per_ip.groupBy("day").agg(F.sum("requests").alias("_day_total"))
    order = [F.col("requests").desc(), F.col("ip").asc()]
    top = reports.top_k_per_group(per_ip, ["day"], order, k, shard_by=["ip"])
    out = top.join(totals, "day")
    return out.select("day", F.col("rank").cast("int"), "ip", "requests",
                      F.round(F.col("requests") / F.col("_day_total"), 6).alias("share"))
