"""Command line for the scheduled jobs: ``python -m sitepulse <job> ...`` or ``spark-submit``.

Examples::

    python -m sitepulse daily-etl --data /data/site --out /warehouse/site --day 20260301
    python -m sitepulse backfill --data /data/site --out /warehouse/site --days-per-job 1
    python -m sitepulse traffic-report --data /data/site --day 20260301
    python -m sitepulse stream-day-hour --data /data/site --out /warehouse/payments --brokers b:9092
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitepulse.plans import cells, payments, text_tables, traffic
from sitepulse.sources import payment_queue as Q
from sitepulse.streaming import payment_stream as S


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sitepulse", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, out: bool = True) -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        j.add_argument("--data", required=True, help="folder of the input tables")
        if out:
            j.add_argument("--out", required=True, help="output folder")
        return j

    j = job("daily-etl", "store one day's visits and rejects")
    j.add_argument("--day", required=True)
    j.add_argument("--zone", default="UTC")
    j.add_argument("--logs", default=None, help="folder of text logs, one folder a day; else the line table")
    j = job("backfill", "store every day present, resuming after a stop")
    j.add_argument("--zone", default="UTC")
    j.add_argument("--days-per-job", type=int, default=None)
    j.add_argument("--logs", default=None, help="folder of text logs, one folder a day; else the line table")
    j.add_argument("--resume", action="store_true", help="go on with a stopped run: leave the days it completed")
    j = job("traffic-report", "top regions and browser ranking of one day", out=False)
    j.add_argument("--day", required=True)
    j.add_argument("--store", default=None, help="stored visit table (<out>/visits of the daily job)")
    j = job("report-replace-day", "replace one day of the browser report table")
    j.add_argument("--day", required=True)
    j.add_argument("--store", default=None, help="stored visit table (<out>/visits of the daily job)")
    j = job("staff-load", "load the employee files")
    j.add_argument("--files", nargs="+", default=None, help="text files or folders; else the line table")
    job("cells-upsert", "apply pending puts to the cell table")
    j = job("rebuild-counters", "recompute the day and day-hour counters of a stopped stream from the whole topic")
    j.add_argument("--topics", default=None)
    j.add_argument("--prefix", default="")
    j = sub.add_parser("compact-counters", help="fold the batches of the payment streams into one set of totals")
    j.add_argument("--out", required=True, help="output folder of the streams")
    for name in ("stream-day-hour", "stream-paid-daily"):
        j = job(name, "run the streaming payment totals")
        j.add_argument("--brokers", default=None, help="Kafka bootstrap servers; else the Parquet topic log")
        j.add_argument("--topics", default=None)
        j.add_argument("--prefix", default="")
        j.add_argument("--starting-offsets", default="latest",
                       help="where a first start begins in Kafka: earliest, latest or offsets as JSON")
        j.add_argument("--once", action="store_true", help="process what is available, then stop")
    return p


def wait_for(queries: list[StreamingQuery], poll_seconds: float = 5.0) -> None:
    """Return when all have ended; if one fails, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(poll_seconds)
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sitepulse-{args.job}").getOrCreate()
    if args.job == "daily-etl":
        traffic.run_daily_etl(spark, args.data, args.day, args.out, args.zone, args.logs)
    elif args.job == "backfill":
        written = traffic.run_backfill(spark, args.data, args.out, args.zone, args.days_per_job, args.resume, args.logs)
        print(f"days written: {len(written)}")
    elif args.job == "traffic-report":
        traffic.traffic_report_daily(spark, args.data, args.day, args.store).show(100, truncate=False)
    elif args.job == "report-replace-day":
        traffic.report_replace_day(spark, args.data, args.day, f"{args.out}/browser_report", args.store).show(truncate=False)
    elif args.job == "staff-load":
        print(text_tables.run_staff_load(spark, args.data, args.out, args.files))
    elif args.job == "cells-upsert":
        cells.cells_upsert(spark, args.data, args.out)
    elif args.job == "rebuild-counters":
        payments.payments_day_hour_batch(spark, args.data, args.topics, args.out, args.prefix)
    elif args.job == "compact-counters":
        S.compact_all(spark, args.out)
    else:
        if args.brokers:
            stream = Q.stream_kafka(spark, args.brokers, args.topics or "course_pay", args.starting_offsets)
            rejects = Q.stream_kafka(spark, args.brokers, args.topics or "course_pay", args.starting_offsets)
        else:
            stream = Q.stream_messages(spark, f"{args.data}/payment_msgs.parquet", args.topics)
            rejects = Q.stream_messages(spark, f"{args.data}/payment_msgs.parquet", args.topics)
        trigger = S.AVAILABLE_NOW if args.once else S.PROCESSING_TIME
        start = S.start_day_hour if args.job == "stream-day-hour" else S.start_paid_daily
        queries = [start(stream, args.out, args.prefix, trigger), S.start_rejects(rejects, args.out, trigger)]
        wait_for(queries)


if __name__ == "__main__":
    main()
