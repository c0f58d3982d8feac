"""The command line runs the scheduled jobs in the current Spark application."""

from __future__ import annotations

import os

from sitepulse.__main__ import _parser, main
from sitepulse.sources import visit_store
from tests.conftest import data_root


def test_parser_knows_every_job():
    args = _parser().parse_args(["backfill", "--data", "d", "--out", "o", "--days-per-job", "2"])
    assert (args.job, args.days_per_job, args.resume) == ("backfill", 2, False)


def test_daily_etl_and_staff_load(spark, scratch):
    data = os.path.join(data_root(), "sf0.001")
    main(["daily-etl", "--data", data, "--out", scratch, "--day", "20260301"])
    assert visit_store.read_day(spark, os.path.join(scratch, "visits"), "20260301").count() > 0
    main(["staff-load", "--data", data, "--out", scratch])
    assert spark.read.parquet(os.path.join(scratch, "employees")).count() > 0
