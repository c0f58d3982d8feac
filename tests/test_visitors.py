"""Visitor jobs against plain Python versions on small rows."""

from __future__ import annotations

# Addresses, agents, urls and times below are made up for the test.

import datetime as dt
import os
import random
from collections import defaultdict
from urllib.parse import quote

from pyspark.sql import functions as F

from sitepulse.functions.percent import decode_term
from sitepulse.operators import sessions as S
from sitepulse.plans import visitors
from sitepulse.sources import access_log
from sitepulse.streaming import session_stream

START = dt.datetime(2026, 3, 1, 22, 0, tzinfo=dt.timezone.utc)
GAP = 1800


def _requests(seed: int, n: int = 700) -> list[tuple[str, str, str, int]]:
    """Requests of a few clients over three days, one of them a crawler with most of them; some are repeated."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        client = "crawler" if rng.random() < 0.4 else f"c{rng.randrange(6)}"
        second = rng.choice([rng.randrange(200_000), 1800 * rng.randrange(100)])
        rows.append((client, rng.choice(["a", "b"]) if client == "c1" else "a", rng.choice(["/", "/x?q=1", "/x", "/y", "/z"]),
                     int(START.timestamp() + second) * 1_000_000))
    return rows + rows[:40]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "ip string, ua string, url string, _ts long").repartition(5)


def _split(rows, key, gap=GAP * 1_000_000):
    """Rows of each client in order, cut where more than the gap has passed."""
    by_client = defaultdict(list)
    for row in rows:
        by_client[row[:2]].append(row)
    for client, mine in by_client.items():
        mine.sort(key=key)
        part = [mine[0]]
        for row in mine[1:]:
            if row[3] - part[-1][3] > gap:
                yield client, part
                part = []
            part.append(row)
        yield client, part


def _plain_sessions(rows):
    out = set()
    for client, part in _split(rows, lambda r: r[3]):
        start, end = part[0][3], part[-1][3]
        out.add((*client, start // 1_000_000, end // 1_000_000, len(part), min(r[2] for r in part if r[3] == start),
                 max(r[2] for r in part if r[3] == end)))
    return out


def _seen(df):
    rows = df.select("ip", "ua", F.unix_seconds("started"), F.unix_seconds("ended"), "requests", "entry_url", "exit_url").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_sessions_equal_plain_version(spark):
    for seed in range(2):
        rows = _requests(seed)
        assert _seen(S.sessions(_frame(spark, rows))) == _plain_sessions(rows)


def test_a_pause_of_exactly_the_gap_joins(spark):
    rows = [("i", "u", "/a", 0), ("i", "u", "/b", GAP * 1_000_000), ("i", "u", "/c", 2 * GAP * 1_000_000 + 1_000_000)]
    assert _seen(S.sessions(_frame(spark, rows))) == {("i", "u", 0, 1800, 2, "/a", "/b"), ("i", "u", 3601, 3601, 1, "/c", "/c")}


def _plain_paths(rows, least):
    clients = defaultdict(set)
    for client, part in _split(rows, lambda r: (r[3], r[2].split("?")[0])):
        pages = [r[2].split("?")[0] for r in part]
        pages = [p for i, p in enumerate(pages) if i == 0 or p != pages[i - 1]]
        for i in range(len(pages)):
            for j in range(i + 2, len(pages) + 1):
                clients[" ".join(pages[i:j]), j - i].add(client)
    return {(path, n, len(who)) for (path, n), who in clients.items() if len(who) >= least}


def test_common_paths_equal_plain_version(spark):
    rows = _requests(3, 400)
    want = _plain_paths(rows, 2)
    assert max(n for _, n, _ in want) >= 4
    assert {tuple(r) for r in S.common_paths(S.page_steps(_frame(spark, rows)), 2).collect()} == want


def test_no_common_path(spark):
    assert S.common_paths(S.page_steps(_frame(spark, [("i", "u", "/", 0)])), 2).collect() == []


def test_peak_rates_equal_plain_version(spark):
    rows, span = _requests(5), S.SPAN_MICROS
    times = defaultdict(list)
    for ip, _, _, ts in rows:
        times[ip].append(ts)
    want = set()
    for ip, at in times.items():
        held = {t: sum(t <= other < t + span for other in at) for t in at}
        top = max(held.values())
        want.add((ip, len(at), top, min(t for t, n in held.items() if n == top) // 1_000_000))
    got = S.peak_rates(_frame(spark, rows)).select("ip", "requests", "peak_requests", F.unix_seconds("peak_start"))
    assert {tuple(r) for r in got.collect()} == want


TERMS = [("go", "go"), ("a+b", "a b"), ("%e5%85%A5x", "入x"), ("爬%E8%99%AB", "爬虫"), ("%", "%"), ("50%+1", "50%+1"), ("%E5%85", "%E5%85"),
         ("", ""), ("%2B%2b", "++"), ("%+1", "%+1"), ("%ED%A0%80", "%ED%A0%80"), ("a%00b", "a\0b"), ("%25%32%35", "%25"), ("Größe", "Größe")]


def test_search_terms_are_decoded(spark):
    terms = TERMS + [(quote(t), t) for t in ("крепость", "a&b=c", "𝄞 x")]
    df = spark.createDataFrame(terms, "given string, want string")
    assert [r for r in df.select("given", decode_term(F.col("given")), "want").collect() if r[1] != r[2]] == []


def _line(ip: str, ts: int, url: str = "/") -> str:
    at = dt.datetime.fromtimestamp(ts, dt.timezone.utc)
    return f'{ip} - - [{at:%d/%m/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 5 "-" "agent of {ip}"'


def test_visitors_of_any_period(spark, scratch):
    rng = random.Random(1)
    days = ["20260301", "20260302", "20260303"]
    rows = [(day, "f", _line(f"10.0.{rng.randrange(40)}.{rng.randrange(50)}", int(START.timestamp()))) for day in days[:2] for _ in range(3000)]
    rows.append((days[2], "f", "no request"))

    def check(lines):
        got = {(r.first_day, r.last_day): r.visitors for r in visitors.visitors_in(spark, scratch).collect()}
        assert len(got) == 6 and got[days[2], days[2]] == 0
        for (first, last), n in got.items():
            exact = len({line.split(" ")[0] for day, _, line in lines if first <= day <= last and line[0] == "1"})
            assert abs(n - exact) <= 0.05 * exact

    visitors.summarize_visitors(spark.createDataFrame(rows, access_log.RAW_SCHEMA), scratch, days)
    check(rows)
    fewer = [r for r in rows if r[0] == days[1]][:500]
    visitors.summarize_visitors(spark.createDataFrame(fewer, access_log.RAW_SCHEMA), scratch, [days[1]])
    check([r for r in rows if r[0] != days[1]] + fewer)
    one = visitors.visitors_in(spark, scratch, [("20260401", "20260402")]).collect()
    assert [tuple(r) for r in one] == [("20260401", "20260402", 0.0)]


def test_session_stream_over_many_runs(spark, scratch):
    """Lines arrive day by day, in several files and runs; each session is written once, most before the end."""
    rng = random.Random(2)
    first, lines, want, late = dt.date(2026, 3, 1), os.path.join(scratch, "lines"), [], 0
    for number in range(8):
        day = first + dt.timedelta(number)
        midnight = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
        rows = []
        for _ in range(120):
            ip, ts = f"10.0.0.{rng.randrange(9)}", midnight + rng.randrange(-40_000, 90_000)
            rows.append((f"{day:%Y%m%d}", "f", _line(ip, ts)))
            want.append((ip, f"agent of {ip}", "/", ts * 1_000_000))
        rows.append((f"{day:%Y%m%d}", "f", _line("10.9.9.9", midnight - 2 * 86_400)))
        rows.append(("20260230", "f", _line("10.9.9.9", midnight)))
        late += 2
        for half in (rows[::2], rows[1::2]):
            spark.createDataFrame(half, access_log.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(lines)
        if number % 3 == 1:
            session_stream.run_available(spark, lines, scratch, max_files=1)
    before_end = session_stream.read_sessions(spark, scratch).count()
    session_stream.run_available(spark, lines, scratch, max_files=1)
    session_stream.close_all(spark, lines, scratch)
    got = _seen(session_stream.read_sessions(spark, scratch))
    assert got == _plain_sessions(want)
    assert before_end > len(got) / 4
    assert spark.read.parquet(f"{scratch}/off_time").count() == late
