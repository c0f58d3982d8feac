"""The written order table and its rejects, each replaced as a whole.

A table keeps its rows in the one partition ``part=current``.  Spark moves a new version there when the
write has succeeded, so readers find the old rows until then, and a failed run leaves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.session import observed

ORDER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ("orderid", "time", "userid", "courseid")],
    T.StructField("paid", T.BooleanType()), T.StructField("fee", T.LongType()), T.StructField("messages", T.LongType()),
])


def replace(rows: DataFrame, table: str) -> None:
    """Put ``rows`` in place of all that ``table`` holds."""
    written = Observation()
    counted = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.withColumn("part", F.lit("current")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
    if not observed(written).get("rows"):
        rows.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{table}/part=current")


def read(spark: SparkSession, table: str, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """The rows of ``table`` as last written."""
    return spark.read.schema(schema).parquet(f"{table}/part=current")
