"""The input tables of the site, each one Parquet table read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS = {
    "access_lines": _schema(("day", _S), ("file", _S), ("line", _S)),
    "ip_ranges": _schema(("lo", _L), ("hi", _L), ("country", _S), ("province", _S), ("city", _S)),
    "payment_msgs": _schema(("topic", _S), ("partition", _I), ("offset", _L), ("key", _S),
                            ("value", _S), ("timestamp", T.TimestampType())),
    "profile_cells": _schema(("rowkey", _S), ("family", _S), ("qualifier", _S), ("value", _S), ("version", _L)),
    "profile_puts": _schema(("rowkey", _S), ("family", _S), ("qualifier", _S), ("value", _S), ("version", _L)),
    "staff_lines": _schema(("file", _S), ("line", _S)),
    "product_lines": _schema(("file", _S), ("line", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry CPU-heavy text (regular expressions, JSON) to decode.
TEXT_TABLES = {"access_lines", "payment_msgs", "staff_lines", "product_lines"}


#: Session setting: partitions that text tables are dealt over before decoding.  Unset, the scan's own splits are kept.
PARTITIONS_SETTING = "spark.sitepulse.text.partitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows over ``partitions`` (default: the session setting ``PARTITIONS_SETTING``; unset, ``df`` is kept as it is).

    This helps with a small file of one row group, which a single task would read and decode.
    It shuffles every row, so leave it unset for large inputs.
    """
    partitions = partitions or int(df.sparkSession.conf.get(PARTITIONS_SETTING, "0"))
    return df.repartition(partitions) if partitions else df


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``, without schema inference."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df, partitions) if name in TEXT_TABLES else df
