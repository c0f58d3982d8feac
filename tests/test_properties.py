"""Properties against independent oracles: log time against Python's datetime, and the cell
round trip of stored visit rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from sitepulse.functions import logtime
from sitepulse.operators import cells as C
from sitepulse.operators import visits as V
from sitepulse.plans import traffic
from tests.conftest import data_root

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _python_minute(text: str) -> str | None:
    """The expected minute text in UTC, computed with the standard library."""
    try:
        day, month, rest = text.split("/", 2)
        if len(day) != 2 or not day.isdigit() or not day.isascii():
            return None
        if month in MONTHS:
            month = f"{MONTHS.index(month) + 1:02d}"
        elif not (len(month) == 2 and month.isdigit()):
            return None
        year, hh, mm, tail = rest.split(":", 3)
        ss, off = tail.split(" ")
        if len(year) != 4 or len(hh) != 2 or len(mm) != 2 or len(ss) != 2 or len(off) != 5 or off[0] not in "+-":
            return None
        local = dt.datetime(int(year), int(month), int(day), int(hh), int(mm), int(ss))
        oh, om = int(off[1:3]), int(off[3:5])
        if om >= 60 or oh * 60 + om > 18 * 60:
            return None
        delta = dt.timedelta(hours=oh, minutes=om) * (1 if off[0] == "+" else -1)
        return (local - delta).strftime("%Y%m%d%H%M")
    except ValueError:
        return None


def _texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        d, mo, y = rng.randint(0, 32), rng.randint(0, 13), rng.choice([1999, 2000, 2024, 2026])
        month = rng.choice([f"{mo:02d}", MONTHS[(mo - 1) % 12], MONTHS[(mo - 1) % 12].upper()])
        clock = f"{rng.randint(0, 24):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}"
        off = f"{rng.choice('+-')}{rng.randint(0, 19):02d}{rng.choice([0, 30, 45, 60]):02d}"
        out.append(f"{d:02d}/{month}/{y}:{clock} {off}")
    return out


def test_log_time_matches_python(spark):
    texts = _texts(400, 11) + ["29/Feb/2024:12:00:00 +0000", "29/Feb/2026:12:00:00 +0000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.m for r in df.select("t", logtime.format_minute(logtime.instant_micros(F.col("t"))).alias("m"))
           .collect()}
    assert got == {t: _python_minute(t) for t in texts}


def test_cells_round_trip_gives_stored_rows_back(spark):
    data = os.path.join(data_root(), "sf0.001")
    day = traffic.first_day(spark, data)
    rows = traffic.day_visits(spark, data, day)
    cells = C.from_rows(rows, "o", V.STORED_COLUMNS).withColumn("version", F.lit(1))
    back = C.to_rows(cells, [("o", c, c) for c in V.STORED_COLUMNS])
    as_text = rows.select("rowkey", *[F.col(c).cast("string").alias(c) for c in V.STORED_COLUMNS])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, as_text.collect()), key=str)


def _lines(n: int, seed: int) -> list[str]:
    """Log-like lines built from random pieces (made up for the test)."""
    rng = random.Random(seed)
    bits = ["10.0.0.1", "::1", "a b", "-", "\"", "]", "[", "\t", "\u0001", "x\u0001y", "页面", "", "%E4%B8", "GET",
            "/p?q=1", "HTTP/1.1", "200", "99", "-1", "\x1f", "1234", "ok\"", " "]

    def pick():
        return rng.choice(bits)

    out = []
    for _ in range(n):
        if rng.random() < 0.5:
            t = rng.choice(["01/Mar/2026:10:00:00 +0800", "31/02/2026:10:00:00 +0800", pick()])
            out.append(f'{pick() or "h"} - - [{t}] "{pick()} {pick() or "/"} {pick()}" {rng.choice(["200", "2000", pick()])} '
                       f'{rng.choice(["5", "-", pick()])} "{pick()}" "{pick()}"{rng.choice(["", " tail", pick()])}')
        else:
            out.append(" ".join(pick() for _ in range(rng.randint(0, 12))))
    return out


def test_line_parse_matches_python_regex(spark):
    import re

    from sitepulse.sources import access_log

    pattern = re.compile(access_log.ACCESS_LOG_PATTERN, re.ASCII)
    lines = _lines(2000, 5)
    df = spark.createDataFrame([("20260301", "f", l) for l in lines], "day string, file string, line string")
    got = {r.line: (r.ip, r.time, r.method, r.url, r.protocol, r.status, r.bytes_sent, r.referer, r.ua)
           for r in access_log.scan(df).collect()}
    want = {}
    for line in lines:
        m = pattern.match(line)
        if m:
            g = m.groups()
            want[line] = (g[0], g[1], g[2], g[3], g[4], int(g[5]), None if g[6] == "-" else int(g[6]), g[7], g[8])
    assert len(want) > 50 and any("\u0001" in line for line in want)
    assert got == want


def _python_agent(ua: str):
    """The ordered browser and OS rules, written with Python's re."""
    import re

    if ua == "":
        return (None, None, None, None)

    def v(token):
        m = re.search(re.escape(token) + r"([0-9.]+)", ua)
        return m.group(1) if m else None

    if v("Edg/") or v("Edge/"):
        b = ("Edge", v("Edg/") or v("Edge/"))
    elif v("MSIE "):
        b = ("IE", v("MSIE "))
    elif "Trident/" in ua and v("rv:"):
        b = ("IE", v("rv:"))
    elif v("Firefox/"):
        b = ("Firefox", v("Firefox/"))
    elif v("Chrome/"):
        b = ("Chrome", v("Chrome/"))
    elif "Safari/" in ua:
        b = ("Safari", v("Version/"))
    else:
        b = ("unknown", None)
    ios = re.search(r"(?:iPhone OS|CPU OS) ([0-9]+)_", ua)
    if v("Windows NT "):
        o = ("Windows", {"5.1": "Windows XP", "6.1": "Windows 7", "6.3": "Windows 8.1",
                         "10.0": "Windows 10"}.get(v("Windows NT "), "Windows"))
    elif v("Android "):
        o = ("Android", "Android " + v("Android "))
    elif ios:
        o = ("iOS", "iOS " + ios.group(1))
    elif "Mac OS X" in ua:
        o = ("macOS", "Mac OS X")
    elif "Linux" in ua:
        o = ("Linux", "Linux")
    else:
        o = ("unknown", "unknown")
    return b + o


def test_user_agents_match_python_rules(spark):
    from sitepulse.plans import traffic

    for name in ("sf0.01", "odd"):
        out = traffic.user_agent_enrich(spark, os.path.join(data_root(), name)).collect()
        assert len(out) > 20
        for r in out:
            assert (r.browser_name, r.browser_version, r.os_name, r.os_version) == _python_agent(r.ua), r.ua


def _python_payment(value):
    """Reason, paid, fee and the text fields of one message, decoded with Python's json."""
    import json
    import re

    try:
        obj = json.loads(value.strip()) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ("json", False, 0, None)
    t = obj.get("time")
    paid = obj.get("flag") == "1"
    fee = obj.get("fee")
    if isinstance(fee, bool):
        fee_int = None
    elif isinstance(fee, int):
        fee_int = fee
    elif isinstance(fee, str) and re.fullmatch(r"[0-9]+", fee):
        fee_int = int(fee)
    else:
        fee_int = None
    if not (isinstance(t, str) and re.fullmatch(r"[0-9]{14}", t)):
        return ("time", paid, fee_int if paid else 0, None)
    if paid and fee_int is None:
        return ("fee", paid, None, None)
    texts = tuple(obj.get(k) if isinstance(obj.get(k), str) or obj.get(k) is None else "?"
                  for k in ("userid", "courseid", "orderid"))
    return (None, paid, fee_int if paid else 0, (t[:8], t[8:10], t[10:12]) + texts)


def test_payment_decode_matches_python_json(spark):
    from sitepulse.functions import payment_json
    from sitepulse.sources.tables import read_table

    for name in ("sf0.01", "odd"):
        msgs = read_table(spark, os.path.join(data_root(), name), "payment_msgs")
        for r in payment_json.with_decoded(msgs).collect():
            want = _python_payment(r.value)
            texts = (r.day, r.hour, r.minute, r.userid, r.courseid, r.orderid) if r.reason is None else None
            if want[3] is not None and "?" in want[3]:
                texts = texts[:3] + tuple("?" if w == "?" else g for w, g in zip(want[3][3:], texts[3:]))
            assert (r.reason, r.paid, r.fee, texts) == want, r.value
