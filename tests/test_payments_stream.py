"""Payments: literal cases, and the streaming totals against the batch totals across a restart."""

from __future__ import annotations

# Payment messages, users, courses and orders below are made up for the test.

import datetime as dt
import json
import os

from sitepulse.functions import payment_json
from sitepulse.operators import payments as P
from sitepulse.plans import payments
from sitepulse.sources import payment_queue as Q
from sitepulse.streaming import payment_stream as S

UTC = dt.timezone.utc


def _msg(offset, time, fee, flag, orderid="o", extra=None):
    body = {"time": time, "userid": "7", "courseid": "3", "orderid": orderid, "fee": fee, "flag": flag}
    body.update(extra or {})
    return ("pay", 0, offset, str(offset), json.dumps(body), dt.datetime(2019, 8, 22, 3, 0, tzinfo=UTC))


BATCH_0 = [_msg(0, "20190822100001", "100", "1"), _msg(1, "20190822103000", "50", "0"),
           _msg(2, "20190822110000", "399", "1")]
BATCH_1 = [_msg(3, "20190823000000", "70", "0"), _msg(4, "20190822105959", "1", "1")]
FINAL = {("20190822", None): (4, 3, 500), ("20190822", "10"): (3, 2, 101), ("20190822", "11"): (1, 1, 399),
         ("20190823", None): (1, 0, 0), ("20190823", "00"): (1, 0, 0)}


def _write_log(spark, rows, path):
    spark.createDataFrame(rows, Q.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_day_hour_batch_totals(spark):
    msgs = spark.createDataFrame(BATCH_0 + BATCH_1, Q.MESSAGE_SCHEMA)
    out = P.day_and_hour(payment_json.accepted(msgs)).collect()
    assert {(r.day, r.hour): (r.total, r.success, r.fee) for r in out} == FINAL


def test_decode_rules(spark):
    rows = [
        ("pay", 0, 0, None, '{"time":"20190822100001","fee":350,"flag":"1"}', None),  # bare integer fee
        ("pay", 0, 1, None, '  {"time":"20190822100001","fee":"12","flag":"1"}  ', None),  # padded
        ("pay", 0, 2, None, '{"time":"20190822100001","fee":"12.5","flag":"1"}', None),  # decimal fee, paid
        ("pay", 0, 3, None, '{"time":"20190822100001","fee":"12.5","flag":"0"}', None),  # decimal fee, unpaid
        ("pay", 0, 4, None, '{"time":"2019082210","fee":"1","flag":"1"}', None),  # short time
        ("pay", 0, 5, None, '{"time":"20190822100001","fee":"1"', None),  # truncated
        ("pay", 0, 6, None, "", None),
        ("pay", 0, 7, None, '[1,2]', None),
        ("pay", 0, 8, None, '{"time":"20190822100001","fee":"5","flag":" 1"}', None),  # not exactly '1'
        ("pay", 0, 9, None, '{"time":20190822100001,"fee":"5","flag":"1"}', None),  # time not text
        ("pay", 0, 10, None, '{"time":"20190822100001","fee":-5,"flag":"1"}', None),  # negative JSON integer
        ("pay", 0, 11, None, '{"time":"20190822100001","flag":"1"}', None),  # paid without fee
    ]
    df = spark.createDataFrame(rows, Q.MESSAGE_SCHEMA)
    got = {r.offset: (r.reason, r.paid, r.fee) for r in payment_json.with_decoded(df).collect()}
    assert got == {0: (None, True, 350), 1: (None, True, 12), 2: ("fee", True, None), 3: (None, False, 0),
                   4: ("time", True, 1), 5: ("json", False, 0), 6: ("json", False, 0), 7: ("json", False, 0),
                   8: (None, False, 0), 9: ("time", True, 5), 10: (None, True, -5), 11: ("fee", True, None)}


def test_repeated_orderid_counts_twice(spark):
    msgs = spark.createDataFrame([_msg(0, "20190822100001", "10", "1", "same"),
                                  _msg(1, "20190822100001", "10", "1", "same")], Q.MESSAGE_SCHEMA)
    r = P.paid_daily(payment_json.accepted(msgs)).first()
    assert (r.paid_orders, r.paid_fee) == (2, 20)


def test_stream_equals_batch_across_restart(spark, scratch):
    log = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "out")
    _write_log(spark, BATCH_0, log)
    bad = [("pay", 0, 9, "9", "not json", dt.datetime(2019, 8, 22, 3, 0, tzinfo=UTC))]
    _write_log(spark, bad, log)
    stream = Q.stream_messages(spark, log, max_files_per_trigger=1)
    for q in (S.start_day_hour(stream, out, "", S.AVAILABLE_NOW), S.start_rejects(stream, out, S.AVAILABLE_NOW)):
        q.awaitTermination()
    # Stop, more messages arrive (one of them late), restart from the checkpoint.
    _write_log(spark, BATCH_1, log)
    stream = Q.stream_messages(spark, log, max_files_per_trigger=1)
    for q in (S.start_day_hour(stream, out, "", S.AVAILABLE_NOW), S.start_rejects(stream, out, S.AVAILABLE_NOW)):
        q.awaitTermination()
    totals = {(r.day, r.hour): (r.total, r.success, r.fee) for r in S.day_hour_totals(spark, out).collect()}
    assert totals == FINAL
    counters = {(r.key, r.field): r.value for r in S.hash_counters(spark, out).collect()}
    assert counters[("_20190822", "fee")] == 500 and counters[("_20190822", "success10")] == 2
    assert [r.offset for r in S.rejects(spark, out).collect()] == [9]


def test_replayed_batch_is_harmless(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = spark.createDataFrame([("20190822", 3, 7)], "day string, paid_orders long, paid_fee long")
    S.write_batch(rows, f"{out}/paid_daily", 4)
    S.write_batch(rows, f"{out}/paid_daily", 4)
    assert [tuple(r) for r in S.paid_daily_totals(spark, out).collect()] == [("20190822", 3, 7)]


def test_flat_counters_names(spark):
    paid = spark.createDataFrame([("20190822", 3, 500)], "day string, paid_orders long, paid_fee long")
    got = {r.key: r.value for r in P.flat_counters(paid, "Shop").collect()}
    assert got == {"ShopCount-20190822": 3, "ShopFee-20190822": 500}


def test_compacted_snapshot_reads_like_the_batches(spark, scratch):
    out = os.path.join(scratch, "out")
    schema = "day string, paid_orders long, paid_fee long"
    S.write_batch(spark.createDataFrame([("d1", 1, 10), ("d2", 1, 5)], schema), f"{out}/paid_daily", 0)
    S.write_batch(spark.createDataFrame([("d1", 2, 30)], schema), f"{out}/paid_daily", 1)
    snap = os.path.join(scratch, "snap-1")
    S.compact(spark, f"{out}/paid_daily", S.PAID_DAILY_SCHEMA, ["day"], snap)
    S.write_batch(spark.createDataFrame([("d2", 4, 50)], schema), f"{out}/paid_daily", 2)
    plain = {tuple(r) for r in S.read_latest(spark, f"{out}/paid_daily", S.PAID_DAILY_SCHEMA, ["day"]).collect()}
    merged = {tuple(r) for r in S.read_latest(spark, f"{out}/paid_daily", S.PAID_DAILY_SCHEMA, ["day"],
                                              snapshot=snap).collect()}
    assert plain == merged == {("d1", 2, 30), ("d2", 4, 50)}


def test_minute_and_paid_streams_equal_batch_over_many_batches(spark, scratch):
    log = os.path.join(scratch, "topic")
    rows = BATCH_0 + BATCH_1
    for i in range(0, len(rows), 2):
        _write_log(spark, rows[i:i + 2], log)
    out = os.path.join(scratch, "out")
    for start in (lambda s: S.start_by_minute(s, out, S.AVAILABLE_NOW),
                  lambda s: S.start_paid_daily(s, out, "", S.AVAILABLE_NOW)):
        start(Q.stream_messages(spark, log, max_files_per_trigger=1)).awaitTermination()
    batch = payment_json.accepted(spark.createDataFrame(rows, Q.MESSAGE_SCHEMA))
    want_min = {tuple(r) for r in P.by_grain(batch, ["day", "hour", "minute"]).collect()}
    assert {tuple(r) for r in S.minute_totals(spark, out).collect()} == want_min
    want_paid = {tuple(r) for r in P.paid_daily(batch).collect()}
    assert {tuple(r) for r in S.paid_daily_totals(spark, out).collect()} == want_paid
    assert len(os.listdir(os.path.join(out, "by_minute"))) >= 3


def test_rebuilt_counters_replace_damaged_ones_and_the_stream_goes_on(spark, scratch):
    log, out = os.path.join(scratch, "payment_msgs.parquet"), os.path.join(scratch, "out")

    def stream():
        S.start_day_hour(Q.stream_messages(spark, log), out, "", S.AVAILABLE_NOW).awaitTermination()

    def totals():
        counters = {(r.key, r.field): r.value for r in S.hash_counters(spark, out).collect()}
        return {(r.day, r.hour): (r.total, r.success, r.fee) for r in S.day_hour_totals(spark, out).collect()}, counters

    _write_log(spark, BATCH_0, log)
    stream()
    right = totals()
    # Damage made up for the test: a wrong total and a day that no message has.
    S.write_batch(spark.createDataFrame([("20190822", None, 99, 99, 99), ("20300101", None, 1, 1, 1)], S.DAY_HOUR_SCHEMA),
                  f"{out}/day_hour", 0)
    S.write_batch(spark.createDataFrame([("_20190822", "fee", 99)], S.HASH_COUNTER_SCHEMA), f"{out}/counters_hash", 0)
    assert totals() != right
    payments.payments_day_hour_batch(spark, scratch, out_dir=out)
    assert totals() == right
    _write_log(spark, BATCH_1, log)
    stream()
    assert totals()[0] == FINAL
    assert totals()[1][("_20190822", "fee")] == 500
    snapshot = os.path.join(scratch, "snapshot")
    S.compact(spark, f"{out}/day_hour", S.DAY_HOUR_SCHEMA, ["day", "hour"], snapshot)
    merged = S.read_latest(spark, f"{out}/day_hour", S.DAY_HOUR_SCHEMA, ["day", "hour"], snapshot)
    assert {(r.day, r.hour): (r.total, r.success, r.fee) for r in merged.collect()} == FINAL


def test_signed_fees(spark):
    fees = {"-5": -5, "+5": 5, "+-5": None, "5-": None, "5\n": None, "-": None}
    rows = [("pay", 0, i, None, json.dumps({"time": "20190822100001", "fee": fee, "flag": "1"}), None) for i, fee in enumerate(fees)]
    got = payment_json.with_decoded(spark.createDataFrame(rows, Q.MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r.fee for r in got] == list(fees.values())
    assert [r.reason for r in got] == [None if fee is not None else "fee" for fee in fees.values()]


def test_totals_follow_a_new_checkpoint_and_fold(spark, scratch):
    """A lost checkpoint makes the stream count its batches from 0 again; readers still get its new totals."""
    log, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")

    def stream():
        S.start_paid_daily(Q.stream_messages(spark, log, max_files_per_trigger=1), out, "", S.AVAILABLE_NOW).awaitTermination()

    def totals():
        return {tuple(r) for r in S.paid_daily_totals(spark, out).collect()}

    _write_log(spark, BATCH_0[:1], log)
    _write_log(spark, BATCH_0[2:], log)
    stream()
    assert totals() == {("20190822", 2, 499)}
    os.rename(f"{out}/_checkpoints", f"{scratch}/lost")
    _write_log(spark, [_msg(7, "20190822120000", "1", "1")], log)
    stream()
    assert totals() == {("20190822", 3, 500)}
    S.compact_all(spark, out)
    assert totals() == {("20190822", 3, 500)} and os.listdir(f"{out}/counters_flat_rebuilt")
    _write_log(spark, BATCH_1, log)
    stream()
    assert totals() == {("20190822", 4, 501), ("20190823", 0, 0)}
    assert {r.key: r.value for r in S.flat_counters(spark, out).collect()}["Count-20190822"] == 4
