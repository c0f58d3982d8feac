"""Every job against its reference SQL, on the sf0.01 tables and on the small odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import json
import os

import pytest

from sitepulse.plans import cells, orders, payments, text_tables, traffic, visitors
from sitepulse.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_root

MODULES = [traffic, payments, cells, text_tables, orders, visitors]
RENAMED = {"geo_enrich": traffic.geo_enrich_ips}
SQL = reference_sql()
DATASETS = ["sf0.01", "odd"]


def job(name):
    if name in RENAMED:
        return RENAMED[name]
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = job(name)(spark, path)
    if name == "payment_publish":
        got = rows_of([tuple(r) for r in df.collect()], df.columns, ["topic", "seq", "key", "value"])
        rel = con.sql(SQL[name])
        want = rows_of(rel.fetchall(), rel.columns, ["topic", "seq", "key", "value"])
        assert [(a, b, c, json.loads(d)) for a, b, c, d in got] == [(a, b, c, json.loads(d)) for a, b, c, d in want]
        return
    assert_same(df, con, SQL[name])
