"""Jobs on what visitors do: sessions, paths, searches, peak rates, and visitors of any period.

Every job takes the folder of input tables (``access_lines``) and, where it writes, an output
folder (a new folder below the session's shared checkpoint folder when none is given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.percent import decode_term
from sitepulse.operators import sessions as S
from sitepulse.operators.reports import counts
from sitepulse.plans.traffic import visited_urls
from sitepulse.session import work_dir
from sitepulse.sources import access_log, visit_store
from sitepulse.sources.tables import read_table, table_path
from sitepulse.streaming import session_stream

#: Base-2 logarithm of the counters in a visitor summary: 16 KB a day, and an error of 0.8 % (one standard deviation).
SUMMARY_BITS = 14
SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("visitors", T.BinaryType())])


def _requests(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    return access_log.valid_lines(read_table(spark, data_dir, "access_lines"), fields)


def visit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30, out_dir: str | None = None) -> DataFrame:
    """Store each client's browsing sessions below ``out_dir`` and read them back; a rerun replaces them."""
    path = f"{out_dir or work_dir(spark, 'sessions')}/sessions"
    found = S.sessions(_requests(spark, data_dir, ["ip", "ua", "url"]), gap_minutes * 60_000_000)
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def stream_visit_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the session stream over all lines present, close the sessions still open, and read them back."""
    out, lines = out_dir or work_dir(spark, "session-stream"), table_path(data_dir, "access_lines")
    session_stream.run_available(spark, lines, out)
    session_stream.close_all(spark, lines, out)
    return session_stream.read_sessions(spark, out)


def client_peak_rates(spark: SparkSession, data_dir: str, span_minutes: int = 10) -> DataFrame:
    """Each client address with its requests and the most it sent within any ``span_minutes`` minutes."""
    return S.peak_rates(_requests(spark, data_dir, ["ip"]), span_minutes * 60_000_000)


def common_paths(spark: SparkSession, data_dir: str, one_in: int = 5000) -> DataFrame:
    """Page sequences that at least one client in ``one_in``, and at least two, follow within a session."""
    requests = _requests(spark, data_dir, ["ip", "ua", "url"])
    steps = S.page_steps(requests)
    clients = steps.select("client").distinct().count()
    return S.common_paths(steps, max(2, -(-clients // one_in)))


def search_terms_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Visits per day and term searched for on the site, encoded and plain spellings taken together."""
    searches = visited_urls(spark, data_dir, store).where(F.substring_index("url", "?", 1) == "/search")
    query = F.substring(F.col("url"), len("/search?") + 1, 2**31 - 1)
    given = F.get(F.filter(F.split(query, "&", -1), lambda part: part.startswith("q=")), F.lit(0))
    terms = searches.select("day", F.substring(given, 3, 2**31 - 1).alias("_given")).where("_given IS NOT NULL")
    return counts(terms.select("day", decode_term(F.col("_given")).alias("term")), ["day", "term"], "visits")


# ---------------------------------------------------------------- visitors of any period

def summarize_visitors(lines: DataFrame, table: str, days: list[str]) -> None:
    """Store one summary of the visitors of each of ``days`` in ``table``, in place of that day's old one.

    A visitor is an address with an agent.  Summaries are HyperLogLog sketches: their size doesn't
    depend on the traffic, and those of several days can be merged.
    """
    parsed = access_log.parse(lines, ["ip", "ua"], with_time=True)
    visitor = F.when(F.col("_ok") & F.col("_ts").isNotNull(), F.concat_ws(" ", "ip", "ua"))  # an address has no space
    rows = parsed.groupBy("day").agg(F.hll_sketch_agg(visitor, SUMMARY_BITS).alias("visitors"))
    visit_store.replace_days(rows, table, days, sort_key=None)


def visitors_in(spark: SparkSession, table: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Different visitors in each period (first and last day, both included), from the stored summaries alone.

    By default every pair of stored days is a period.  Days compare as texts in byte order.
    """
    summaries = visit_store.read(spark, table, SUMMARY_SCHEMA)
    days = sorted(r.day for r in summaries.select("day").distinct().collect())  # as many as the calendar has
    if periods is None:
        asked = spark.createDataFrame([(d,) for d in days], "first_day string").select(
            "first_day", F.explode(F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col("first_day"))).alias("last_day"))
    else:
        asked = spark.createDataFrame(periods, "first_day string, last_day string").distinct()
    within = F.filter(F.array(*map(F.lit, days)), lambda d: d.between(F.col("first_day"), F.col("last_day")))
    by_day = asked.select("first_day", "last_day", F.explode_outer(within).alias("day"))
    merged = by_day.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("visitors").alias("_all"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("double").alias("visitors"))


def visitors_any_period(spark: SparkSession, data_dir: str, periods: list[tuple[str, str]] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Store a visitor summary for every day present, then count the different visitors of each period."""
    lines, table = read_table(spark, data_dir, "access_lines"), f"{out_dir or work_dir(spark, 'visitors')}/visitor_summaries"
    summarize_visitors(lines, table, sorted(r.day for r in lines.select("day").distinct().collect()))
    return visitors_in(spark, table, periods)
