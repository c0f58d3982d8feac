"""Access-log time: the bracketed ``dd/MM/yyyy:HH:mm:ss +hhmm`` text.

The month is two digits or an English three-letter name with a capital first
letter.  The text must name a real calendar date and a valid clock time.  All
expressions here are independent of the session time zone: the instant is
kept as epoch microseconds and rendered in an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in the month position, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LOG_TIME_PATTERN = (
    r"^(\d{2})/(\d{2}|" + "|".join(MONTH_NAMES) + r")/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})$"
)


def _month_number() -> Column:
    return F.create_map(*[x for i, name in enumerate(MONTH_NAMES) for x in (F.lit(name), F.lit(i + 1))])


def local_time(text: Column) -> Column:
    """The wall-clock time written in the text, as ``TIMESTAMP_NTZ``; null if invalid."""
    parts = F.split(text, r"[/: ]", -1)
    month = F.try_element_at(parts, F.lit(2))
    month_num = F.when(month.rlike(r"^[0-9]{2}$"), month.try_cast("int")).otherwise(
        F.try_element_at(_month_number(), month))
    ts = F.try_make_timestamp_ntz(
        years=F.try_element_at(parts, F.lit(3)).try_cast("int"), months=month_num,
        days=F.try_element_at(parts, F.lit(1)).try_cast("int"),
        hours=F.try_element_at(parts, F.lit(4)).try_cast("int"),
        mins=F.try_element_at(parts, F.lit(5)).try_cast("int"),
        secs=F.try_element_at(parts, F.lit(6)).try_cast("decimal(16,6)"))
    return F.when(text.rlike(LOG_TIME_PATTERN), ts)


def instant_micros(text: Column) -> Column:
    """The instant of the text as epoch microseconds; null when it is not a valid time.

    One regular-expression test checks the exact shape (two-digit fields, a
    capitalised English month name); Spark's strict datetime parser then checks
    the calendar, the clock and the offset (at most 18 hours), without going
    through the session zone.
    """
    numeric_month = F.substring(text, 6, 1) == "/"
    ts = F.when(numeric_month, F.try_to_timestamp(text, F.lit("dd/MM/yyyy:HH:mm:ss Z"))).otherwise(
        F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    return F.when(text.rlike(LOG_TIME_PATTERN), F.unix_micros(ts))


def micros_to_utc(micros: Column) -> Column:
    """Epoch microseconds as UTC wall-clock ``TIMESTAMP_NTZ`` (pure arithmetic, no zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def _compact(ntz: Column, length: int) -> Column:
    """``yyyyMMddHHmm`` (cut to ``length``) of a ``TIMESTAMP_NTZ``.

    Built from the zone-free text cast (``yyyy-MM-dd HH:mm:ss``): ``date_format``
    would pass through the session zone and shift wall times in a DST gap.
    """
    return F.substring(F.translate(ntz.cast("string"), "-: ", ""), 1, length)


def format_minute(micros: Column, zone: str = "UTC") -> Column:
    """Render an instant (epoch microseconds) as ``yyyyMMddHHmm`` in ``zone``."""
    utc = micros_to_utc(micros)
    in_zone = utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return _compact(in_zone, 12)


def written_day(text: Column) -> Column:
    """The date written in the text as ``yyyyMMdd``, ignoring offset and zone."""
    return _compact(local_time(text), 8)


def text_instant(text: Column) -> Column:
    """Seconds since 1970-01-01 of a ``yyyyMMddHHmmss`` text on its own clock, whatever its zone; null if it names no real time."""
    date = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)).try_cast("date")
    hour, minute, second = (F.substring(text, i, 2).try_cast("int") for i in (9, 11, 13))
    real = text.rlike(r"^[0-9]{14}\z") & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(real, F.unix_date(date).cast("long") * 86_400 + hour * 3600 + minute * 60 + second)
