"""Global positions and per-group top-k against brute force, including a hot key and ties."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitepulse.operators.ranking import top_k_per_group, with_position


def _brute_positions(rows):
    return [r for r in sorted(rows, key=lambda r: (-r[0], r[1]))]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "c", "é", "Z"])), min_size=0, max_size=60))
def test_position_matches_sort(spark, rows):
    df = spark.createDataFrame(rows, "v int, s string") if rows else spark.createDataFrame([], "v int, s string")
    out = with_position(df, [F.col("v").desc(), F.col("s").asc()], "pos", partitions=4).collect()
    assert sorted(r.pos for r in out) == list(range(1, len(rows) + 1))
    assert [(r.v, r.s) for r in sorted(out, key=lambda r: r.pos)] == _brute_positions(rows)


def test_position_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [(1 if i % 3 == 0 else rng.randint(0, 50), f"n{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, s string")
    out = with_position(df, [F.col("v").desc(), F.col("s").asc()], "pos", start=0, partitions=8).collect()
    assert [(r.v, r.s) for r in sorted(out, key=lambda r: r.pos)] == _brute_positions(rows)
    assert min(r.pos for r in out) == 0


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 == 0 else f"g{rng.randint(0, 9)}", f"u{rng.randint(0, 400)}", rng.randint(1, 30))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, u string, c int").groupBy("g", "u").agg(F.sum("c").alias("cnt"))
    order = [F.col("cnt").desc(), F.col("u").asc()]
    got = {(r.g, r.rank): (r.u, r.cnt) for r in top_k_per_group(df, ["g"], order, 10, ["u"], shards=7).collect()}
    want = {}
    for g in {r.g for r in df.collect()}:
        members = sorted(((r.u, r.cnt) for r in df.collect() if r.g == g), key=lambda x: (-x[1], x[0]))[:10]
        for i, m in enumerate(members, 1):
            want[(g, i)] = m
    assert got == want


def test_positions_of_copies_with_a_hot_row(spark):
    from sitepulse.operators.ranking import with_position_of_copies

    rng = random.Random(5)
    rows = [(7, "hot")] * 2500 + [(rng.randint(0, 9), f"n{rng.randint(0, 60)}") for _ in range(1500)]
    df = spark.createDataFrame(rows, "v int, s string")
    out = with_position_of_copies(df, [F.col("v").desc(), F.col("s").asc()], "pos", chunk=97, partitions=6).collect()
    assert sorted(r.pos for r in out) == list(range(1, len(rows) + 1))
    assert [(r.v, r.s) for r in sorted(out, key=lambda r: r.pos)] == _brute_positions(rows)
