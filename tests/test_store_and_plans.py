"""The day-partitioned store (reruns, empty days, resume) and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sitepulse.operators import visits as V
from sitepulse.operators.geo import geo_enrich
from sitepulse.plans import traffic
from sitepulse.sources import access_log, visit_store
from sitepulse.sources.tables import read_table
from tests.conftest import data_root


def _data():
    return os.path.join(data_root(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_replaces_only_its_day_and_empty_rerun_clears(spark, scratch):
    data = _data()
    traffic.run_backfill(spark, data, scratch)
    table = f"{scratch}/visits"
    before = _rows(visit_store.read(spark, table))
    day = traffic.first_day(spark, data)
    visit_store.write_day(traffic.day_visits(spark, data, day), table, day)
    assert _rows(visit_store.read(spark, table)) == before
    empty = traffic.day_visits(spark, data, day).where(F.lit(False))
    visit_store.write_day(empty, table, day)
    after = _rows(visit_store.read(spark, table))
    assert after == [r for r in before if r[0] != day]


def test_backfill_resumes_missing_days(spark, scratch):
    data = _data()
    full = f"{scratch}/full"
    traffic.run_backfill(spark, data, full)
    part = f"{scratch}/part"
    lines = read_table(spark, data, "access_lines")
    days = sorted(r.day for r in lines.select("day").distinct().collect())
    first = days[:3]
    visit_store.write_days(V.visits(lines.where(F.col("day").isin(first)), read_table(spark, data, "ip_ranges")),
                           f"{part}/visits")
    visit_store.mark_completed(spark, f"{part}/visits", first)
    written = traffic.run_backfill(spark, data, part, days_per_job=5, resume=True)
    assert written == days[3:]
    assert _rows(visit_store.read(spark, f"{part}/visits")) == _rows(visit_store.read(spark, f"{full}/visits"))
    assert traffic.run_backfill(spark, data, part, resume=True) == []


def test_day_scan_prunes_partition_and_columns(spark, scratch):
    data = _data()
    traffic.run_backfill(spark, data, scratch)
    day = traffic.first_day(spark, data)
    df = visit_store.read_day(spark, f"{scratch}/visits", day, ["rowkey", "country"])
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan and f"(day#" in plan
    assert "ReadSchema: struct<rowkey:string,country:string>" in plan


def test_day_filter_reaches_the_scan(spark):
    data = _data()
    lines = read_table(spark, data, "access_lines").where(F.col("day") == "20260301")
    plan = _plan(V.visits(lines, read_table(spark, data, "ip_ranges")))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,20260301)]" in plan


def test_no_python_udf_and_no_nested_loop(spark):
    data = _data()
    lines = read_table(spark, data, "access_lines")
    for df in (V.visits(lines, read_table(spark, data, "ip_ranges")),
               traffic.request_counts_by_region(spark, data), traffic.top_urls_daily(spark, data)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_geo_join_is_an_equi_join_on_the_block(spark):
    data = _data()
    ips = access_log.parse(read_table(spark, data, "access_lines"), ["ip"]).select("ip")
    plan = _plan(geo_enrich(ips, read_table(spark, data, "ip_ranges")))
    assert "BroadcastHashJoin" in plan and "_block" in plan


def test_collapse_keeps_latest_then_greatest_line(spark):
    rows = [("d", "k", 5, "b"), ("d", "k", 5, "a"), ("d", "k", 4, "z"), ("d", "j", 1, "q")]
    keyed = spark.createDataFrame(rows, "day string, rowkey string, _ts long, line string")
    got = {r.rowkey: (r.line, r.n_lines) for r in V.collapse(keyed).collect()}
    assert got == {"k": ("b", 3), "j": ("q", 1)}


def test_geo_join_gives_the_same_rows_when_shuffled(spark):
    data = _data()
    ips = access_log.parse(read_table(spark, data, "access_lines"), ["ip"]).select("ip")
    ranges = read_table(spark, data, "ip_ranges")
    cols = ["ip", "country", "province", "city"]
    broadcast = _rows(geo_enrich(ips, ranges).select(*cols))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = geo_enrich(ips, ranges).select(*cols)
        assert "SortMergeJoin" in _plan(shuffled)
        assert _rows(shuffled) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_collapse_and_counts_combine_map_side(spark):
    data = _data()
    keyed = V.keyed_lines(read_table(spark, data, "access_lines"))
    plan = _plan(V.collapse(keyed))
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(day") > 0
    plan = _plan(traffic.request_counts_by_region(spark, data))
    assert "partial_count" in plan and "partial_sum" in plan


def test_daily_report_reads_the_partition_once(spark, scratch):
    data = _data()
    traffic.run_backfill(spark, data, scratch)
    day = traffic.first_day(spark, data)
    plan = _plan(traffic.traffic_report_daily(spark, data, day, table=f"{scratch}/visits"))
    assert plan.count("Scan parquet") == 1
    assert "ReadSchema: struct<country:string,province:string,browser_name:string>" in plan


def test_zone_changes_only_format_time(spark):
    data = _data()
    day = traffic.first_day(spark, data)
    utc = {r.rowkey: r for r in traffic.day_visits(spark, data, day).collect()}
    sh = {r.rowkey: r for r in traffic.day_visits(spark, data, day, zone="Asia/Shanghai").collect()}
    assert utc.keys() == sh.keys()
    for k, r in utc.items():
        shifted = dt.datetime.strptime(r.format_time, "%Y%m%d%H%M") + dt.timedelta(hours=8)
        assert sh[k].format_time == shifted.strftime("%Y%m%d%H%M")
        assert sh[k].day == r.day and sh[k].url == r.url


def _largest_method(spark, df) -> int:
    """Bytes of the largest method that Spark generates for a plan made without adaptive execution."""
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def test_visit_reports_are_compiled(spark):
    """The JVM only interprets methods above 8000 bytes."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for report in (traffic.visits_by_region_browser, traffic.hourly_visits, traffic.visits_by_os):
            assert _largest_method(spark, report(spark, _data())) < 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_parse_of_odd_lines(spark):
    """Made-up lines: with the control character that joins groups, repeated, empty, null and not matching."""
    line = '1.2.3.4 - - [01/Jan/2024:10:00:00 +0800] "GET /a{} HTTP/1.1" 200 - "{}" "agent"'
    lines = [line.format("", ""), line.format("", ""), line.format("\x01b", "r\x01"), "x\x01y", "\x01" * 9, "", "no request", None]
    found = access_log.parse(spark.createDataFrame([(text,) for text in lines], "line string"), ["url", "status", "bytes", "referer"]).collect()
    good = [(True, "/a", 200, None, ""), (True, "/a", 200, None, ""), (True, "/a\x01b", 200, None, "r\x01")]
    assert [tuple(row)[1:] for row in found] == good + [(False, "", None, None, "")] * 4 + [(None, "", None, None, "")]
