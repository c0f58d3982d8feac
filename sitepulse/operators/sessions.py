"""Browsing sessions, page paths and peak rates of clients.

A crawler may send a large share of all lines, so no step puts all requests of one client into
one task.  Requests are first combined per client and instant (before the shuffle), then put in
order within one UTC day of one client, and only a few rows a day and client - open ends and sums -
reach the step that looks at all days of a client together.

Instants are epoch microseconds in column ``_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.session import staged

CLIENT = ["ip", "ua"]
GAP_MICROS = 30 * 60 * 1_000_000
SPAN_MICROS = 10 * 60 * 1_000_000
DAY_MICROS = 86_400 * 1_000_000


def utc_day(micros: Column) -> Column:
    """Whole days since 1970-01-01 (UTC) of an instant in epoch microseconds."""
    return F.floor(micros / F.lit(DAY_MICROS)).cast("int")


def _join_near(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join spans of equal ``keys`` that are at most ``gap`` apart; spans of equal keys don't overlap."""
    by_start = Window.partitionBy(*keys).orderBy("_start")
    apart = F.coalesce(F.col("_start") - F.lag("_end").over(by_start) > gap, F.lit(True))
    numbered = spans.withColumn("_apart", apart.cast("long")).withColumn("_n", F.sum("_apart").over(by_start))
    return numbered.groupBy(*keys, "_n").agg(
        F.min_by("entry_url", "_start").alias("entry_url"), F.max_by("exit_url", "_end").alias("exit_url"),
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("requests").alias("requests")).drop("_n")


def sessions(requests: DataFrame, gap: int = GAP_MICROS) -> DataFrame:
    """One row per session of a client (``ip``, ``ua``) from requests with ``_ts`` and ``url``.

    A session ends when the client's next request comes more than ``gap`` microseconds later.
    """
    moments = requests.groupBy(*CLIENT, F.col("_ts").alias("_start")).agg(
        F.min("url").alias("entry_url"), F.max("url").alias("exit_url"), F.count(F.lit(1)).alias("requests"))
    in_days = moments.withColumns({"_end": F.col("_start"), "_day": utc_day(F.col("_start"))})
    parts = _join_near(in_days, [*CLIENT, "_day"], gap).drop("_day")
    return _join_near(parts, CLIENT, gap).select(
        *CLIENT, F.timestamp_micros("_start").alias("started"), F.timestamp_micros("_end").alias("ended"),
        "requests", "entry_url", "exit_url")


def page_steps(requests: DataFrame, gap: int = GAP_MICROS) -> DataFrame:
    """Pages of each client in the order of their instants, as ``client``, ``position`` and ``page``.

    Pages that follow each other in a session have consecutive positions; between two sessions
    a position is left out.  A page is the url before its first ``?``; pages of one instant are in byte
    order, and a page directly repeated within a session counts once.  ``client`` is the SHA-256
    of address and agent (an address holds no space), as agents can be long.
    """
    client = F.sha2(F.concat_ws(" ", *CLIENT).cast("binary"), 256)
    views = requests.select(F.unhex(client).alias("client"), "_ts", F.substring_index("url", "?", 1).alias("page"))
    views = views.distinct().withColumn("_day", utc_day(F.col("_ts")))
    last = F.max(F.struct("_ts", "page"))
    days = views.groupBy("client", "_day").agg(last.alias("_last"))
    in_order = Window.partitionBy("client").orderBy("_day")
    ends = days.select("client", "_day", F.lag("_last").over(in_order).alias("_before"))
    in_day = Window.partitionBy("client", "_day").orderBy("_ts", "page")
    previous = F.coalesce(F.lag(F.struct("_ts", "page")).over(in_day), F.col("_before"))
    seen = views.join(ends, ["client", "_day"]).withColumn("_previous", previous)
    fresh = F.col("_previous").isNull() | (F.col("_ts") - F.col("_previous._ts") > gap)
    step = F.when(fresh, 2).when(F.col("page") != F.col("_previous.page"), 1).otherwise(0)
    moves = staged(seen.select("client", "_day", "_ts", "page", step.alias("_step")).where("_step > 0"), "page-steps")
    sums = moves.groupBy("client", "_day").agg(F.sum("_step").alias("_sum"))
    before = F.sum("_sum").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select("client", "_day", F.coalesce(before, F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.sum("_step").over(in_day)
    return moves.join(offsets, ["client", "_day"]).select("client", position.alias("position"), "page")


def common_paths(steps: DataFrame, least_clients: int) -> DataFrame:
    """Paths of two or more pages that at least ``least_clients`` clients follow, from ``page_steps``.

    A path can only be common if the paths one page shorter at its start and its end are.  So each
    round joins occurrences of common paths that begin one position apart, counts the clients of each
    pair, and keeps the common pairs as the next longer paths, until there are none.
    Paths have numbers while they grow; their texts are kept in a side table of common paths only.
    """
    spark = steps.sparkSession
    found, length = None, 1
    known = steps.groupBy("page").agg(F.count_distinct("client").alias("clients")).where(F.col("clients") >= least_clients)
    known = staged(known.select(F.monotonically_increasing_id().alias("path"), F.col("page").alias("text"), "page", "clients"),
                   "paths")
    at = staged(steps.join(known.select("path", "page"), "page").select("client", "position", "path"), "path-places")
    while True:
        after = at.select("client", (F.col("position") - 1).alias("position"), F.col("path").alias("next"))
        pairs = staged(at.join(after, ["client", "position"]), "path-pairs")
        common = pairs.groupBy("path", "next").agg(F.count_distinct("client").alias("clients")).where(
            F.col("clients") >= least_clients)
        ends = known.select(F.col("path").alias("next"), "page")
        texts = common.join(known.select("path", "text"), "path").join(ends, "next")
        longer = staged(texts.select(F.monotonically_increasing_id().alias("longer"), "path", "next",
                                     F.concat_ws(" ", "text", "page").alias("text"), "page", "clients"), "paths")
        if longer.isEmpty():
            break
        length += 1
        rows = longer.select(F.col("text").alias("path"), F.lit(length).alias("pages"), "clients")
        found = rows if found is None else found.unionByName(rows)
        at = pairs.join(longer.select("path", "next", "longer"), ["path", "next"]).select(
            "client", "position", F.col("longer").alias("path"))
        known = longer.select(F.col("longer").alias("path"), "text", "page", "clients")
    return found if found is not None else spark.createDataFrame([], "path string, pages int, clients long")


def peak_rates(requests: DataFrame, span: int = SPAN_MICROS) -> DataFrame:
    """For each ``ip`` its requests, the most of them within ``span`` microseconds, and when these first began.

    Requests are counted per instant, and each day of an address is searched by itself, with the first
    ``span`` of what follows it at hand.
    """
    moments = requests.groupBy("ip", "_ts").agg(F.count(F.lit(1)).alias("_n"))
    own, reached = utc_day(F.col("_ts")), utc_day(F.col("_ts") - span + 1)
    days = moments.withColumn("_own", own).withColumn("_day", F.explode(F.sequence(reached, own)))
    ahead = Window.partitionBy("ip", "_day").orderBy("_ts").rangeBetween(0, span - 1)
    starts = days.withColumn("_peak", F.sum("_n").over(ahead)).where(F.col("_own") == F.col("_day"))
    best = F.max(F.struct("_peak", (-F.col("_ts")).alias("_back")))
    return starts.groupBy("ip").agg(F.sum("_n").alias("requests"), best.alias("_best")).select(
        "ip", "requests", F.col("_best._peak").alias("peak_requests"),
        F.timestamp_micros(-F.col("_best._back")).alias("peak_start"))
