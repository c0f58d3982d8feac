"""The order table: latest state of each order, and replacing it as a whole."""

from __future__ import annotations

# Payment messages, users, courses and orders below are made up for the test.

import datetime as dt
import json
import random

import pytest

from sitepulse.plans import orders
from sitepulse.sources import order_store
from sitepulse.sources import payment_queue as Q


def _msg(offset, time, flag, orderid, minute=0, topic="pay", user="u", course="c"):
    body = {"time": time, "userid": user, "courseid": course, "orderid": orderid, "fee": "5", "flag": flag}
    return topic, 0, offset, None, json.dumps(body), dt.datetime(2026, 3, 1, 0, minute, tzinfo=dt.timezone.utc)


def _frame(spark, rows):
    return spark.createDataFrame(rows, Q.MESSAGE_SCHEMA)


def test_latest_message_decides(spark):
    rows = [
        _msg(0, "20260301100000", "0", "a"), _msg(1, "20260301110000", "1", "a"), _msg(2, "20260301090000", "0", "a"),
        _msg(3, "20260301100000", "1", "b", 5), _msg(4, "20260301100000", "0", "b", 1),  # same time: later at the broker
        _msg(5, "20260301100000", "0", "c"), _msg(5, "20260301100000", "1", "c", topic="pay2"),  # then the greater topic
        _msg(6, "20260301100000", "1", None), _msg(7, "20260301100000", "1", None),  # no id: orders of their own
        _msg(8, "2026", "1", "a"),  # rejected
    ]
    got = {(r.topic, r.offset): (r.orderid, r.paid, r.messages) for r in orders.latest_orders(_frame(spark, rows)).collect()}
    assert got == {("pay", 1): ("a", True, 3), ("pay", 3): ("b", True, 2), ("pay2", 5): ("c", True, 2),
                   ("pay", 6): (None, True, 1), ("pay", 7): (None, True, 1)}


def test_table_is_replaced_as_a_whole(spark, scratch):
    table = f"{scratch}/orders"
    first, second = (orders.latest_orders(_frame(spark, [_msg(i, "20260301100000", "1", "a")])) for i in (1, 2))
    order_store.replace(first, table)
    broken = second.selectExpr("*", "assert_true(offset > 5) AS x").selectExpr(
        *[c if c != "fee" else "if(x IS NULL, fee, 0) AS fee" for c in second.columns])
    with pytest.raises(Exception):
        order_store.replace(broken, table)
    assert [r.offset for r in order_store.read(spark, table).collect()] == [1]
    order_store.replace(second, table)
    assert [r.offset for r in order_store.read(spark, table).collect()] == [2]
    order_store.replace(second.where("offset > 5"), table)
    assert order_store.read(spark, table).count() == 0


def test_pairs_of_a_user_with_many_courses(spark, scratch, monkeypatch):
    """Slices change nothing, even if one user bought far more courses than a slice holds."""
    monkeypatch.setattr(orders, "COURSES_PER_SLICE", 3)
    rng = random.Random(0)
    bought = {("hot", f"c{i:02}") for i in range(20)} | {(f"u{rng.randrange(9)}", f"c{rng.randrange(20):02}") for _ in range(60)}
    rows = [_msg(i, "20260301100000", "1", str(i), user=u, course=c) for i, (u, c) in enumerate([*bought, *list(bought)[:9]])]
    _frame(spark, rows).write.parquet(f"{scratch}/payment_msgs.parquet")
    buyers = {c: {u for u, other in bought if other == c} for _, c in bought}
    want = set()
    for course in buyers:
        others = sorted((-len(buyers[course] & buyers[o]), o) for o in buyers if o != course and buyers[course] & buyers[o])
        want |= {(course, i, o, -n) for i, (n, o) in enumerate(others[:10], 1)}
    assert {tuple(r) for r in orders.course_also_bought(spark, scratch).collect()} == want


def test_suggestions_follow_what_others_bought(spark):
    """Two circles of users who buy within their own four courses: what a user lacks of the circle leads."""
    rows = [(f"{side}{i}", f"{side}-{c}") for side in "ab" for i in range(40) for c in range(4) if (i + c) % 4 or i > 35]
    bought = spark.createDataFrame([*rows, ("new", "b-1"), ("all", "a-0"), *[("hot", c) for c in sorted({c for _, c in rows})[:-1]]],
                                   "userid string, courseid string")
    got = {}
    for r in orders.suggest(bought, k=2, prior=5.0).orderBy("userid", "rank").collect():
        got.setdefault(r.userid, []).append((r.rank, r.courseid))
    for side in "ab":
        for i in range(36):
            assert got[f"{side}{i}"][0] == (1, f"{side}-{-i % 4}")
    assert {c for _, c in got["new"]} < {"b-0", "b-2", "b-3"} and {c for _, c in got["all"]} < {"a-1", "a-2", "a-3"}
    assert got["hot"] == [(1, "b-3")]  # one course is left


def test_suggestions_without_purchases(spark):
    assert orders.suggest(spark.createDataFrame([], "userid string, courseid string")).count() == 0
