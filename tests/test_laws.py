"""Laws over the sf0.01 tables: parsed + rejected = input, hours sum to days, and the layout of
the sorted cell export."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sitepulse.functions import payment_json
from sitepulse.operators import payments as P
from sitepulse.plans import cells, text_tables, traffic
from sitepulse.sources import access_log
from sitepulse.sources.tables import read_table
from tests.conftest import data_root


def _data():
    return os.path.join(data_root(), "sf0.01")


def test_log_lines_are_scanned_or_rejected_for_grammar(spark):
    lines = read_table(spark, _data(), "access_lines")
    grammar = access_log.rejects(lines).where(F.col("reason") == "grammar").count()
    assert access_log.scan(lines).count() + grammar == lines.count()


def test_payments_are_accepted_or_rejected(spark):
    msgs = read_table(spark, _data(), "payment_msgs")
    assert payment_json.accepted(msgs).count() + payment_json.rejected(msgs).count() == msgs.count()


def test_hours_sum_to_days(spark):
    acc = payment_json.accepted(read_table(spark, _data(), "payment_msgs"))
    days = {r.day: (r.total, r.success, r.fee) for r in P.by_grain(acc, ["day"]).collect()}
    hours = P.by_grain(acc, ["day", "hour"]).groupBy("day").agg(F.sum("total"), F.sum("success"), F.sum("fee"))
    assert {r[0]: tuple(r[1:]) for r in hours.collect()} == days


def test_staff_lines_accepted_rejected_or_blank(spark):
    lines = read_table(spark, _data(), "staff_lines")
    blank = lines.where(F.trim(F.regexp_replace("line", r"\s", " ")) == "").count()
    accepted = text_tables.delimited_scan(spark, _data()).count()
    assert accepted + text_tables.staff_rejects(spark, _data()).count() + blank == lines.count()


def test_requests_never_below_visits(spark):
    req = {(r.day, r.country, r.province): r.requests
           for r in traffic.request_counts_by_region(spark, _data()).collect()}
    vis = traffic.stored_visits(spark, _data()).groupBy("day", "country", "province").count().collect()
    assert all(req[(r.day, r.country, r.province)] >= r["count"] for r in vis)


def test_sorted_export_layout(spark, scratch):
    out = cells.cells_sorted_export(spark, _data(), out_dir=scratch)
    n = out.count()
    assert sorted(r.seq for r in out.collect()) == list(range(n))
    files = sorted(glob.glob(os.path.join(scratch, "cells", "part-*.parquet")))
    seen, last = set(), None
    for f in files:
        t = pq.read_table(f).to_pylist()
        if not t:
            continue
        keys = [(r["rowkey"].encode(), r["family"].encode(), r["qualifier"].encode()) for r in t]
        assert keys == sorted(keys)
        if last is not None:
            assert last < keys[0]
        last = keys[-1]
        rows = {r["rowkey"] for r in t}
        assert not rows & seen
        seen |= rows
