"""Jobs that write: reruns give the same tables and touch only what they replace."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from sitepulse.plans import cells, text_tables, traffic
from sitepulse.sources import access_log, report_sink, visit_store
from tests.conftest import data_root


def _data():
    return os.path.join(data_root(), "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_report_day_replace_is_idempotent_and_local(spark, scratch):
    data = _data()
    table = os.path.join(scratch, "browser_report")
    days = sorted(r.day for r in traffic.stored_visits(spark, data).select("day").distinct().collect())[:2]
    for d in days:
        traffic.report_replace_day(spark, data, d, table)
    whole = _rows(visit_store.read(spark, table, report_sink.REPORT_SCHEMA))
    again = _rows(traffic.report_replace_day(spark, data, days[0], table))
    assert again == [r for r in whole if r[0] == days[0]]
    assert _rows(visit_store.read(spark, table, report_sink.REPORT_SCHEMA)) == whole
    assert all(r[1] is not None for r in whole)
    empty = spark.createDataFrame([], "browser_name string, cnt long")
    assert report_sink.replace_report_day(empty, table, days[0]).count() == 0
    assert _rows(visit_store.read(spark, table, report_sink.REPORT_SCHEMA)) == [r for r in whole if r[0] != days[0]]


def test_staff_load_rerun_replaces(spark, scratch):
    data = _data()
    first = text_tables.run_staff_load(spark, data, scratch)
    second = text_tables.run_staff_load(spark, data, scratch)
    assert first == second and first["accepted"] > 0
    assert spark.read.parquet(os.path.join(scratch, "employees")).count() == first["accepted"]


def test_cells_upsert_rerun_gives_the_same_snapshot(spark, scratch):
    data = _data()
    one = _rows(cells.cells_upsert(spark, data, os.path.join(scratch, "a")))
    two = _rows(cells.cells_upsert(spark, data, os.path.join(scratch, "b")))
    assert one == two
    current = _rows(cells.cells_current_view(spark, data))
    assert len(one) >= len(current)


def _lines_of(spark, folder, lines):
    """A folder of input tables whose access log holds these rows (made up for the test)."""
    spark.createDataFrame(lines, "day string, file string, line string").write.mode("overwrite").parquet(f"{folder}/access_lines.parquet")
    spark.createDataFrame([(0, 2**32 - 1, "X", "Y", "Z")], "lo long, hi long, country string, province string, city string").write.mode(
        "overwrite").parquet(f"{folder}/ip_ranges.parquet")


def _line(day, ip="1.2.3.4"):
    return f'{ip} - - [{day}/Mar/2026:10:00:00 +0800] "GET /a HTTP/1.1" 200 5 "-" "-"'


def test_backfill_rerun_replaces_days_and_rejects(spark, scratch):
    data, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _lines_of(spark, data, [("20260301", "f", _line("01")), ("20260302", "f", _line("02")), ("20260302", "f", "junk")])
    traffic.run_backfill(spark, data, out)
    assert visit_store.read(spark, f"{out}/visits").count() == 2
    _lines_of(spark, data, [("20260301", "f", "junk"), ("20260302", "f", _line("02"))])
    traffic.run_backfill(spark, data, out, zone="Asia/Shanghai")
    rows = visit_store.read(spark, f"{out}/visits").collect()
    assert [(r.day, r.format_time) for r in rows] == [("20260302", "202603021000")]
    rejects = visit_store.read(spark, f"{out}/visit_rejects", visit_store.REJECT_SCHEMA).collect()
    assert [r.day for r in rejects] == ["20260301"]


def test_failed_rerun_keeps_the_stored_day(spark, scratch):
    data, table = os.path.join(scratch, "in"), os.path.join(scratch, "visits")
    _lines_of(spark, data, [("20260301", "f", _line("01"))])
    rows = traffic.day_visits(spark, data, "20260301")
    visit_store.write_day(rows, table, "20260301")
    with pytest.raises(Exception, match="stopped on purpose"):
        visit_store.write_day(rows.withColumn("ip", F.raise_error(F.lit("stopped on purpose")).cast("string")), table, "20260301")
    assert visit_store.read(spark, table).count() == 1


def test_reports_follow_changed_input(spark, scratch):
    _lines_of(spark, scratch, [("20260301", "f", _line("01"))])
    assert traffic.visits_by_os(spark, scratch).count() == 1
    _lines_of(spark, scratch, [("20260301", "f", "junk")])
    assert traffic.visits_by_os(spark, scratch).count() == 0


def test_jobs_on_log_folders_open_only_their_days(spark, scratch):
    _lines_of(spark, scratch, [])
    logs, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    for day in ("01", "02"):
        os.makedirs(os.path.join(logs, f"202603{day}"))
        with open(os.path.join(logs, f"202603{day}", "a.log"), "w") as f:
            f.write(_line(day) + "\njunk\n")
    opened = access_log.read_log_files(spark, logs, ["20260302"]).inputFiles()
    assert [name.split("/")[-2] for name in opened] == ["20260302"]
    traffic.run_daily_etl(spark, scratch, "20260302", out, logs=logs)
    assert [r.day for r in visit_store.read(spark, f"{out}/visits").collect()] == ["20260302"]
    assert traffic.run_backfill(spark, scratch, out, days_per_job=1, logs=logs) == ["20260301", "20260302"]
    assert visit_store.read(spark, f"{out}/visits").count() == 2
    assert visit_store.read(spark, f"{out}/visit_rejects", visit_store.REJECT_SCHEMA).count() == 2


def _page(n):
    """A page name that is spread out: checksums of texts that differ in few places seldom meet."""
    return hashlib.md5(str(n).encode()).hexdigest()


def test_collision_audit_finds_two_requests_with_one_key(spark, scratch):
    seen, pair = {}, None
    for n in range(1 << 20):  # addresses made up for the test, until two give one checksum
        ip = f"10.{n >> 16}.{n >> 8 & 255}.{n & 255}"
        other = seen.setdefault(zlib.crc32(f"-/{_page(n)}{ip}-".encode()), (n, ip))
        if other[0] != n:
            pair = [other, (n, ip)]
            break
    lines = [("20260301", "f", f'{ip} - - [01/Mar/2026:10:00:00 +0800] "GET /{_page(n)} HTTP/1.1" 200 5 "-" "-"') for n, ip in pair]
    _lines_of(spark, scratch, [*lines, lines[0], ("20260301", "f", _line("01"))])
    assert [(r.variants, r.lines) for r in traffic.rowkey_collision_audit(spark, scratch).collect()] == [(2, 3)]
