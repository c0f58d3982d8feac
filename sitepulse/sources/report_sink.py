"""The browser report table ``(day, browser, cnt)``: replace one day's rows at a time.

Two targets are supported:

* a day-partitioned Parquet table: the day's counts are staged first, then
  swapped in with dynamic partition overwrite, which replaces the partition
  only when the job commits, so a failed run leaves the old rows;
* a JDBC table: the counts are staged in a side table by Spark's JDBC writer,
  then one transaction deletes the day and inserts the staged rows, with the
  day passed as a bound parameter.

A null browser is reported as ``unknown`` and added to an existing
``unknown`` group; both text columns are never null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.sources import visit_store

REPORT_SCHEMA = T.StructType([
    T.StructField("day", T.StringType(), False),
    T.StructField("browser", T.StringType(), False),
    T.StructField("cnt", T.LongType()),
])


def report_rows(counts: DataFrame, day: str) -> DataFrame:
    """``(day, browser, cnt)`` from ``(browser_name, cnt)``; null names become ``unknown``."""
    named = counts.select(F.coalesce("browser_name", F.lit("unknown")).alias("browser"), "cnt")
    return named.groupBy("browser").agg(F.sum("cnt").cast("long").alias("cnt")).select(
        F.lit(day).alias("day"), "browser", "cnt")


def _remove_own(spark, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def replace_report_day(counts: DataFrame, table: str, day: str) -> DataFrame:
    """Replace partition ``day`` of the Parquet report ``table``; that day read back."""
    spark = counts.sparkSession
    staging = f"{table}_staging/{uuid.uuid4().hex}"
    report_rows(counts, day).coalesce(1).write.parquet(staging)
    staged = spark.read.schema(REPORT_SCHEMA).parquet(staging)
    if staged.isEmpty():
        visit_store.write_empty_day(spark, table, day, REPORT_SCHEMA)
    else:
        visit_store.write_days(staged, table, sort_key="browser")
    _remove_own(spark, staging)
    return visit_store.read_day(spark, table, day, schema=REPORT_SCHEMA)


def replace_report_day_jdbc(counts: DataFrame, url: str, table: str, day: str,
                            properties: dict[str, str] | None = None, connections: int = 2) -> None:
    """Replace ``day`` in the JDBC ``table`` atomically: stage, then delete and insert in one transaction.

    Each call stages in a side table of its own, ``<table>_staging_<id>``, written by at most
    ``connections`` parallel writers, so exports of several days can run at once.  The swap runs
    on one connection, and the side table is dropped after it.
    """
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    (report_rows(counts, day).coalesce(connections).write
     .option("batchsize", "1000").jdbc(url, staging, properties=props))
    spark = counts.sparkSession
    jprops = spark._jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        delete = conn.prepareStatement(f"DELETE FROM {table} WHERE day = ?")
        delete.setString(1, day)
        delete.executeUpdate()
        insert = conn.prepareStatement(
            f"INSERT INTO {table} (day, browser, cnt) SELECT day, browser, cnt FROM {staging} WHERE day = ?")
        insert.setString(1, day)
        insert.executeUpdate()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.setAutoCommit(True)
        conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        conn.close()
