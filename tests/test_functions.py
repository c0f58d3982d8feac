"""Column functions on small literal cases: log time, row keys, user agents, IPv4."""

from __future__ import annotations

# Log times, URLs, addresses and agents below are made up for the test.

import zlib

import pytest
from pyspark.sql import functions as F

from sitepulse.functions import logtime
from sitepulse.functions.ipv4 import ipv4_to_long
from sitepulse.functions.rowkey import rowkey
from sitepulse.functions.useragent import user_agent_columns

TIME_CASES = [
    ("30/01/2019:00:00:21 +0800", "201901291600", "201901300000"),
    ("30/Jan/2019:00:00:21 +0800", "201901291600", "201901300000"),
    ("31/02/2019:00:00:21 +0800", None, None),
    ("30/jan/2019:00:00:21 +0800", None, None),
    ("30/01/2019:24:00:21 +0800", None, None),
    ("30/01/2019:00:00:21 +2500", None, None),
    ("30/01/2019:00:00:21 -0530", "201901300530", "201901301330"),
    ("07/Mar/2026:21:12:24 -0500", "202603080212", "202603081012"),
    ("junk", None, None),
]


def test_log_time_in_two_zones(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIME_CASES], "t string")
    us = logtime.instant_micros(F.col("t"))
    out = df.select("t", logtime.format_minute(us, "UTC").alias("utc"),
                    logtime.format_minute(us, "Asia/Shanghai").alias("sh")).collect()
    got = {r.t: (r.utc, r.sh) for r in out}
    assert got == {t: (u, s) for t, u, s in TIME_CASES}


def test_written_day_ignores_offset(spark):
    df = spark.createDataFrame([("01/Mar/2026:23:59:59 -1100",), ("28/02/2026:00:00:00 +0800",)], "t string")
    assert [r[0] for r in df.select(logtime.written_day(F.col("t"))).collect()] == ["20260301", "20260228"]


ROWKEY_CASES = [
    ("https://www.example.com/", "/course/list", "10.0.0.1", ""),
    ("", "", "", ""),
    ("123456789", "", "", ""),
    ("未知", "", "", ""),
    ("plumless", "", "", ""),
    ("buckeroo", "", "", ""),
]


def test_rowkey_is_unsigned_crc32(spark):
    df = spark.createDataFrame(ROWKEY_CASES, "referer string, url string, ip string, ua string")
    out = df.select(rowkey(F.lit("20190516"), F.col("referer"), F.col("url"), F.col("ip"), F.col("ua"))).collect()
    want = [f"20190516_{zlib.crc32((a + b + c + d).encode())}" for a, b, c, d in ROWKEY_CASES]
    assert [r[0] for r in out] == want
    assert want[1] == "20190516_0" and want[2] == "20190516_3421780262" and want[3] == "20190516_3140971995"
    assert want[4] == want[5] == "20190516_1306201125"


def test_rowkey_joins_null_as_text(spark):
    df = spark.createDataFrame([(None, None, None, None)], "referer string, url string, ip string, ua string")
    out = df.select(rowkey(F.lit("20190516"), *[F.col(c) for c in df.columns])).first()[0]
    assert out == "20190516_2433926445"


AGENTS = [
    ("Test/1 (MSIE 9.0; Windows NT 5.1)", ("IE", "9.0", "Windows", "Windows XP")),
    ("Mozilla/5.0 (Linux; Android 9) Chrome/71.0.3578.99 Mobile Safari/537.36",
     ("Chrome", "71.0.3578.99", "Android", "Android 9")),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:64.0) Gecko/20100101 Firefox/64.0", ("Firefox", "64.0", "Linux", "Linux")),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 12_1 like Mac OS X) Version/12.0 Safari/604.1",
     ("Safari", "12.0", "iOS", "iOS 12")),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/64.0.3282.140 Safari/537.36 Edge/17.17134",
     ("Edge", "17.17134", "Windows", "Windows 10")),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", ("IE", "11.0", "Windows", "Windows 7")),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) Safari/605.1.15", ("Safari", None, "macOS", "Mac OS X")),
    ("-", ("unknown", None, "unknown", "unknown")),
    ("", (None, None, None, None)),
]


def test_user_agent_rules(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS], "ua string")
    cols = user_agent_columns(F.col("ua"))
    out = df.select("ua", *[c.alias(n) for n, c in cols.items()]).collect()
    assert {r.ua: tuple(r)[1:] for r in out} == dict(AGENTS)


@pytest.mark.parametrize("ip,num", [("10.0.0.1", 167772161), ("255.255.255.255", 4294967295), ("0.0.0.0", 0),
                                    ("256.1.1.1", None), ("1.2.3", None), ("a.b.c.d", None), ("", None),
                                    ("01.002.3.4", 16909060)])
def test_ipv4_to_long(spark, ip, num):
    assert spark.createDataFrame([(ip,)], "ip string").select(ipv4_to_long(F.col("ip"))).first()[0] == num


def test_rowkey_matches_zlib_on_random_text(spark):
    import random

    rng = random.Random(9)
    alphabet = "ab/?=%-_ .页面é\U0001f600\"\t"
    parts = [tuple("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(4))
             for _ in range(300)]
    df = spark.createDataFrame(parts, "referer string, url string, ip string, ua string")
    got = [r[0] for r in df.select(rowkey(F.lit("20260301"), *[F.col(c) for c in df.columns])).collect()]
    assert got == [f"20260301_{zlib.crc32(''.join(p).encode())}" for p in parts]


def test_malformed_payments_are_rejected(spark):
    from sitepulse.functions import payment_json
    fields = '"time":"20260301101112","userid":"u","courseid":"c","orderid":"o"'  # made up for the test
    good = "{" + fields + ',"fee":"5","flag":"1"}'
    values = {good: (None, True), f"  {good} ": (None, True), good + "x": ("json", None), good + "}": ("json", None), good + good: ("json", None),
              good + "," + good: ("json", None), good.replace('"', "'"): ("json", None), "[]": ("json", None),
              good.replace('"1"}', "1}"): (None, False), good.replace("1112", "1112\\n"): ("time", None), good.replace('"5"', '"5\\n"'): ("fee", None)}
    msgs = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset long, value string")
    got = {r.offset: r for r in payment_json.with_decoded(msgs).collect()}
    for i, (value, (reason, paid)) in enumerate(values.items()):
        assert got[i].reason == reason, value
        assert paid is None or got[i].paid == paid, value


def test_line_end_after_an_address_is_no_address(spark):
    ips = ["1.2.3.4", "1.2.3.4\u0085", "1.2.3.4\n", "1.2.3.4\u2028", " 1.2.3.4"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    assert [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()] == [16909060, None, None, None, None]


def test_ipv4_to_long_matches_each_text_once(spark):
    """One regular expression a row; made-up odd texts give null, leading zeros count as digits."""
    texts = ["001.02.3.255", "0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", " 1.2.3.4", "0001.2.3.4", "1..2.3", "١.2.3.4", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "ip string").select(ipv4_to_long(F.col("ip")).alias("number"))
    assert [r[0] for r in df.collect()] == [16909311, 0, 2**32 - 1, *[None] * 10]
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike(") + plan.count("regexp_") == 1
