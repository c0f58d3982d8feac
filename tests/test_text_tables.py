"""Delimited employees and space-separated products on literal lines."""

from __future__ import annotations

# Employee and product lines below are made up for the test.

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.ranking import with_position
from sitepulse.sources import delimited as D


def _lines(spark, lines):
    return spark.createDataFrame([("f.txt", l) for l in lines], "file string, line string")


def test_employee_lines(spark):
    lines = _lines(spark, ["1, Al ,0,1000,10", '2,"Bo,1,2000,0', "3,Cy,,3000,5", "3,Cy,7,3000,5",
                           "4,Di,0,abc,1", "5,Ed", "6,Fa,0,1,2,3", "   ", "", "7,Gu,1,12.5,0"])
    bound = D.bind(lines, D.STAFF_SCHEMA)
    got = [tuple(r) for r in D.accepted(bound, D.STAFF_SCHEMA).collect()]
    assert sorted(got) == [(1, "Al", "男", 1000, 10), (2, '"Bo', "女", 2000, 0), (3, "Cy", "未知", 3000, 5),
                           (3, "Cy", "未知", 3000, 5)]
    rej = {r.line: r.reason for r in D.rejected(bound).collect()}
    assert rej == {"4,Di,0,abc,1": "number", "5,Ed": "fields", "6,Fa,0,1,2,3": "fields", "7,Gu,1,12.5,0": "number"}


def test_strict_mode_fails_on_bad_line(spark):
    bound = D.bind(_lines(spark, ["1,Al,0,1,1", "2,Bo,0,x,1"]), D.STAFF_SCHEMA)
    with pytest.raises(Exception):
        D.accepted(bound, D.STAFF_SCHEMA, strict=True).collect()


def test_caller_schema_decimals(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("Gender", T.StringType()), T.StructField("salary", T.DoubleType()),
                           T.StructField("comm", T.DoubleType())])
    lines = _lines(spark, ["1,A,1,12.5,1e3", "2,B,0,,1", "3,C,0,+4,-.5", "4,D,0,NaN,1"])
    got = sorted(tuple(r) for r in D.accepted(D.bind(lines, schema), schema).collect())
    assert got == [(1, "A", "女", 12.5, 1000.0), (3, "C", "男", 4.0, -0.5)]


def test_product_orders(spark):
    rows = spark.createDataFrame([("cup", 40, 7), ("bag", 40, 2), ("owed", -3, 1), ("cap", 40, 7), ("pen", 5, 90)],
                                 "name string, price int, store int")
    by_price = with_position(rows, [F.col("price").desc(), F.col("name").asc(), F.col("store").asc()], "pos")
    assert [r.name for r in by_price.orderBy("pos").collect()] == ["bag", "cap", "cup", "pen", "owed"]
    by_stock = with_position(rows, [F.col("price").desc(), F.col("store").desc(), F.col("name").asc()], "pos")
    assert [r.name for r in by_stock.orderBy("pos").collect()] == ["cap", "cup", "bag", "pen", "owed"]
