"""Headerless delimited text bound to a schema by position.

Fields are split at every separator (no quoting: a ``"`` is data) and trimmed
of surrounding white space.  A line is accepted when it has exactly as many
fields as the schema and every field converts to its type; blank lines are
skipped.  Integers are optional-minus ASCII digits within range; decimals are
digits with an optional sign, point and exponent (``12.5``, ``1e3``), never
empty.  A column named ``gender`` (any case) is decoded before conversion.

Bad lines either fail the job on the first one (strict mode, ``raise_error``
inside the plan) or are kept with a reason (``fields`` or ``number``).
Everything is column expressions over ``(file, line)`` rows, so text files
split across tasks like any other input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SURROUNDING_SPACE = r"^\s+|\s+\z"

# Gender codes and the labels the source writes for them: male, female, unknown.
GENDER_LABELS = {"0": "男", "1": "女"}
GENDER_UNKNOWN = "未知"

STAFF_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("gender", T.StringType(), False),
    T.StructField("salary", T.LongType(), False),
    T.StructField("comm", T.LongType(), False),
])


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as ``(file, line)`` rows."""
    return spark.read.text(paths).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def trim_space(c: Column) -> Column:
    """The text without surrounding white space."""
    return F.regexp_replace(c, SURROUNDING_SPACE, "")


def is_blank(line: Column) -> Column:
    """True for empty or white-space-only text."""
    return trim_space(line) == ""


def split_fields(line: Column, sep: str = ",") -> Column:
    """The trimmed fields of a line, trailing empty fields kept."""
    return F.transform(F.split(line, sep, -1), trim_space)


def decode_gender(code: Column, labels: dict[str, str] = GENDER_LABELS, unknown: str = GENDER_UNKNOWN) -> Column:
    """Gender code to its label: ``0`` male, ``1`` female, anything else unknown."""
    out = F.lit(unknown)
    for k, v in reversed(list(labels.items())):
        out = F.when(code == k, F.lit(v)).otherwise(out)
    return out


def convert(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one trimmed field converted to ``dtype``; value is null when not ok."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    else:
        value = text.try_cast(dtype)
    return value, value.isNotNull()


def bind(lines: DataFrame, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Non-blank lines with the schema's columns (null where a field does not convert), a
    ``reason`` (null when accepted) and the original ``file`` and ``line``."""
    fields = split_fields(F.col("line"), sep)
    df = lines.where(~is_blank(F.col("line"))).withColumn("_f", fields)
    n = len(schema.fields)
    cols, oks = {}, []
    for i, f in enumerate(schema.fields):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        if f.name.lower() == "gender":
            raw = decode_gender(raw)
        value, ok = convert(raw, f.dataType)
        cols[f.name] = value
        oks.append(ok)
    all_ok = F.lit(True)
    for ok in oks:
        all_ok = all_ok & ok
    count_ok = F.size("_f") == n
    cols["reason"] = F.when(~count_ok, F.lit("fields")).when(~all_ok, F.lit("number"))
    # A generator keeps a later filter on the reason from being pushed below the split.
    bound = F.inline(F.array(F.struct(*[c.alias(k) for k, c in cols.items()])))
    return df.select("file", "line", bound)


def accepted(bound: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Accepted rows in schema order.  In strict mode the first bad line fails the job, and
    columns the schema marks non-null are checked explicitly."""
    names = schema.fieldNames()
    if strict:
        bad = F.col("reason").isNotNull()
        for f in schema.fields:
            if not f.nullable:
                bad = bad | F.col(f.name).isNull()
        msg = F.concat(F.lit("bad line in "), F.col("file"), F.lit(": "), F.col("line"))
        return bound.where(F.when(bad, F.raise_error(msg)).isNull()).select(*names)
    return bound.where(F.col("reason").isNull()).select(*names)


def rejected(bound: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return bound.where(F.col("reason").isNotNull()).select("file", "line", "reason")
