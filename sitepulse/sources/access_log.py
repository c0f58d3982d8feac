"""Raw access-log lines: reading, parsing into request columns, and rejects.

Lines follow the combined log format::

    ip - user [dd/MMM/yyyy:HH:mm:ss +0800] "METHOD url protocol" status bytes "referer" "agent"

A line is valid when it matches ``ACCESS_LOG_PATTERN`` (anything may follow
the agent) and its bracketed time is a real date-time (see
``sitepulse.functions.logtime``).  Every field is taken byte for byte with
built-in regular-expression functions, so parsing stays in generated JVM code
and splits with the input files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions import logtime

ACCESS_LOG_PATTERN = (
    r'^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"'
)

# Capture groups of ACCESS_LOG_PATTERN by field name.
FIELD_GROUPS = {"ip": 1, "time": 2, "method": 3, "url": 4, "protocol": 5,
                "status": 6, "bytes": 7, "referer": 8, "ua": 9}

RAW_SCHEMA = T.StructType([
    T.StructField("day", T.StringType(), False),
    T.StructField("file", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

SCAN_COLUMNS = ["day", "file", "ip", "time", "method", "url", "protocol",
                "status", "bytes_sent", "referer", "ua", "line"]


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw lines ``(day, file, line)``, read with a fixed schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def log_days(spark: SparkSession, root: str) -> list[str]:
    """The days that have a folder with files below ``root``, from the file listing alone."""
    folders = {name.split("/")[-2] for name in spark.read.text(f"{root}/*/*").inputFiles()}
    return sorted(folder for folder in folders if re.fullmatch("[0-9]{8}", folder))


def read_log_files(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Text log files laid out as ``<root>/<day>/<name>.log`` as ``(day, file, line)``.

    The day comes from the folder the file was shipped in, not from the line.  With ``days``, only
    the folders of those days are listed and read.
    """
    return (
        spark.read.text([f"{root}/{day}/*" for day in days] if days else f"{root}/*/*")
        .select(
            F.regexp_extract(F.input_file_name(), r"/(\d{8})/[^/]+$", 1).alias("day"),
            F.input_file_name().alias("file"),
            F.col("value").alias("line"),
        )
    )


# Joins the captured groups in one regular-expression pass; it never occurs in a line
# that takes the fast path, so splitting on it is exact.
_SEP = "\u0001"
_PACKED = _SEP + _SEP.join(f"${i}" for i in range(1, len(FIELD_GROUPS) + 1))


def field(line: Column, name: str) -> Column:
    """One captured field of the pattern; empty text when the line does not match."""
    return F.regexp_extract(line, ACCESS_LOG_PATTERN, FIELD_GROUPS[name])


def matches(line: Column) -> Column:
    """True when the line matches the access-log pattern (the first group is never empty)."""
    return field(line, "ip") != ""


def parse(lines: DataFrame, fields: list[str] | None = None, with_time: bool = False) -> DataFrame:
    """Add ``_ok`` (pattern matched), the requested captured fields as typed columns and,
    with ``with_time``, the instant ``_ts`` of the time text (epoch microseconds).

    The line is matched once: ``regexp_replace`` rewrites a matching line to its
    groups joined by a control character, which ``split`` takes apart.  A line
    that itself holds that character takes the exact per-group extraction.  Both give
    the same array, which is all that the fields read: the code generated for them stays
    small enough for the JVM to compile (it only interprets methods above 8000 bytes).
    The fields come out of one ``inline`` generator, so a later filter on them
    cannot be pushed below the parse and repeat it.
    ``status`` becomes int and ``bytes`` becomes ``bytes_sent`` (bigint, null for ``-``).
    """
    fields = list(FIELD_GROUPS) if fields is None else fields
    line = F.col("line")
    packed = F.split(F.regexp_replace(line, ACCESS_LOG_PATTERN + "(?s:.*)", _PACKED), _SEP, -1)
    groups = F.array(F.lit(""), *[field(line, name) for name in FIELD_GROUPS])
    # A line that does not match has one part, a null line no array.
    parts = F.when(F.instr(line, _SEP) == 0, packed).when(matches(line), groups).when(line.isNotNull(), F.array(F.lit("")))
    staged = lines.withColumn("_parts", parts)

    def grab(name: str) -> Column:
        return F.try_element_at("_parts", F.lit(FIELD_GROUPS[name] + 1))

    ok = F.array_size("_parts") == len(FIELD_GROUPS) + 1
    cols = {"_ok": ok}
    for name in fields:
        if name == "status":
            cols["status"] = F.when(ok, grab("status").try_cast("int"))
        elif name == "bytes":
            b = grab("bytes")
            cols["bytes_sent"] = F.when(ok & (b != "-"), b.try_cast("long"))
        else:
            cols[name] = F.when(ok, grab(name)).otherwise(F.lit(""))
    if with_time:
        cols["_ts"] = F.when(ok, logtime.instant_micros(grab("time")))
    keep = [c for c in lines.columns if c not in cols]
    parsed = F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))
    return staged.select(*keep, parsed)


def scan(lines: DataFrame) -> DataFrame:
    """Every line matching the pattern as typed request columns; time is not checked.

    Repeated lines give repeated rows; empty referer or agent stays empty text.
    """
    return parse(lines).where("_ok").select(*SCAN_COLUMNS)


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not kept: ``grammar`` when the pattern fails, else ``time``."""
    parsed = parse(lines, ["time"], with_time=True)
    reason = F.when(~F.col("_ok"), F.lit("grammar")).when(F.col("_ts").isNull(), F.lit("time"))
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("day", "file", "line", "reason")
    )


def valid_lines(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Lines valid in pattern and time, with ``_ts`` and the requested fields."""
    need = list(dict.fromkeys((list(FIELD_GROUPS) if fields is None else fields) + ["time"]))
    return parse(lines, need, with_time=True).where(F.col("_ok") & F.col("_ts").isNotNull()).drop("_ok")
