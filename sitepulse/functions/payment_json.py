"""Payment messages: JSON of six text fields ``time, userid, courseid, orderid, fee, flag``.

A message is accepted when its value is a JSON object, its ``time`` is text of
exactly 14 ASCII digits, and - when paid - its ``fee`` is an integer (a JSON
integer, or text of ASCII digits with at most one sign before them).  ``paid`` is ``flag`` being exactly the
text ``1``; any other or missing flag is unpaid, and an unpaid fee counts as 0
whatever its text.  ``day``, ``hour`` and ``minute`` are slices of ``time``
with no calendar or zone logic.  Rejected messages carry the first failed
check as ``reason``: ``json``, ``time`` or ``fee``.

Decoding uses ``from_json`` with a fixed all-text schema (bare numbers are kept
as their text) plus a corrupt-record column that flags values that are not
objects; a second tiny schema reads ``time`` and ``fee`` only when they are JSON
integers, which tells a bare number from text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENT_FIELDS = ["time", "userid", "courseid", "orderid", "fee", "flag"]
_CORRUPT = "_corrupt"
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in PAYMENT_FIELDS]
                           + [T.StructField(_CORRUPT, T.StringType())])
# Read ``time`` or ``fee`` only when it is a JSON integer (text gives null).  One field per
# schema, so a failed conversion of one field cannot blank the other.
TIME_INT_SCHEMA = T.StructType([T.StructField("time", T.LongType())])
FEE_INT_SCHEMA = T.StructType([T.StructField("fee", T.LongType())])
FLAG_INT_SCHEMA = T.StructType([T.StructField("flag", T.LongType())])

DECODED_COLUMNS = ["topic", "partition", "offset", "time", "day", "hour", "minute", "userid",
                   "courseid", "orderid", "paid", "fee"]


def time_buckets(time: Column) -> dict[str, Column]:
    """``day``, ``hour`` and ``minute``: characters 1-8, 9-10 and 11-12 of the time text."""
    return {"day": F.substring(time, 1, 8), "hour": F.substring(time, 9, 2), "minute": F.substring(time, 11, 2)}


def is_one_object(value: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    ``from_json`` stops at the end of the first object.  In a list before a marker, anything
    that follows the object either breaks the list or makes it longer.
    """
    listed = F.from_json(F.concat(F.lit("["), value, F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(value.rlike(r"^\s*\{") & (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == "end"), F.lit(False))


def with_decoded(msgs: DataFrame) -> DataFrame:
    """Add the decoded fields, ``paid``, ``fee`` and ``reason`` (null when accepted)."""
    j = F.from_json(F.col("value"), TEXT_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    df = msgs.withColumns({"_j": j, "_time_int": F.from_json(F.col("value"), TIME_INT_SCHEMA).getField("time"),
                           "_fee_int": F.from_json(F.col("value"), FEE_INT_SCHEMA).getField("fee"),
                           "_flag_int": F.from_json(F.col("value"), FLAG_INT_SCHEMA).getField("flag")})
    is_object = F.col("_j").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull() & is_one_object(F.col("value"))
    time_ok = F.coalesce(F.col("_j.time").rlike(r"^[0-9]{14}\z") & F.col("_time_int").isNull(), F.lit(False))
    paid = F.coalesce((F.col("_j.flag") == "1") & F.col("_flag_int").isNull(), F.lit(False))
    fee_text = F.col("_j.fee")
    fee_from_text = F.when(fee_text.rlike(r"^[+-]?[0-9]+\z"), fee_text.try_cast("long"))
    fee_value = F.coalesce(F.col("_fee_int"), fee_from_text)
    reason = (F.when(~is_object, F.lit("json"))
              .when(~time_ok, F.lit("time"))
              .when(paid & fee_value.isNull(), F.lit("fee")))
    time = F.col("_j.time")
    cols = {"time": time, "userid": F.col("_j.userid"), "courseid": F.col("_j.courseid"),
            "orderid": F.col("_j.orderid"), "flag": F.col("_j.flag"), "paid": paid,
            "fee": F.when(paid, fee_value).otherwise(F.lit(0).cast("long")), "reason": reason,
            **time_buckets(time)}
    # One generator emits the decoded fields, so a filter on them (accepted or rejected)
    # cannot be pushed below the decoding and repeat the JSON parses.
    keep = [c for c in msgs.columns if c not in cols]
    decoded = F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))
    return df.select(*keep, decoded)


def accepted(msgs: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Accepted messages as ``DECODED_COLUMNS`` (plus the flag text when asked)."""
    cols = DECODED_COLUMNS + (["flag", "timestamp"] if keep_flag else [])
    return with_decoded(msgs).where(F.col("reason").isNull()).select(*cols)


def rejected(msgs: DataFrame) -> DataFrame:
    """Rejected messages: ``topic, partition, offset, value, reason``."""
    return with_decoded(msgs).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason")
