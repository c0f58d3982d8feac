"""Jobs over delimited text: the employee file and the product list.

Employees are comma-separated ``id, name, gender, salary, comm``; products are
space-separated ``name price store`` (store is stock on hand), split at every
single space so doubled or edge spaces make empty fields and a tab is data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.ranking import with_position_of_copies
from sitepulse.session import work_dir
from sitepulse.sources import delimited as D
from sitepulse.sources.tables import read_table

CAST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("salary", T.DoubleType()),
    T.StructField("comm", T.LongType()),
])
CALLER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("salary", T.DoubleType()),
    T.StructField("comm", T.DoubleType()),
])


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_lines")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_lines")


# ---------------------------------------------------------------- employees

def delimited_scan(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Accepted employee lines with the default schema, gender decoded."""
    return D.accepted(D.bind(_staff(spark, data_dir), D.STAFF_SCHEMA), D.STAFF_SCHEMA, strict)


def delimited_scan_schema(spark: SparkSession, data_dir: str, schema: T.StructType = CALLER_SCHEMA,
                          strict: bool = False) -> DataFrame:
    """Accepted employee lines bound to a schema the caller supplies."""
    return D.accepted(D.bind(_staff(spark, data_dir), schema), schema, strict)


def staff_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank employee lines that do not fit the schema, with the reason."""
    return D.rejected(D.bind(_staff(spark, data_dir), D.STAFF_SCHEMA))


def decode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trimmed gender code with its label."""
    lines = _staff(spark, data_dir).where(~D.is_blank(F.col("line")))
    fields = D.split_fields(F.col("line"))
    codes = lines.select(fields.alias("_f")).where(F.size("_f") >= 3).select(
        F.col("_f").getItem(2).alias("code")).distinct()
    return codes.withColumn("gender", D.decode_gender(F.col("code")))


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-field lines with each field converted to its type (null where it is not a value)."""
    lines = _staff(spark, data_dir).where(~D.is_blank(F.col("line")))
    f = D.split_fields(F.col("line"))
    five = lines.withColumn("_f", f).where(F.size("_f") == 5)
    cols = {}
    for i, field in enumerate(CAST_SCHEMA.fields):
        if field.name == "gender":
            continue
        cols[field.name] = D.convert(F.col("_f").getItem(i), field.dataType)[0]
    return five.withColumns(cols).select("line", "id", "name", "salary", "comm")


def run_staff_load(spark: SparkSession, data_dir: str, out_dir: str, files: list[str] | None = None) -> dict[str, int]:
    """Write ``<out>/employees`` and ``<out>/employee_rejects`` (both replaced on rerun) and
    return the accepted and rejected counts, counted from the written tables.

    With ``files`` (paths of text files or folders), lines come from these instead of the line table.
    """
    lines = D.read_text_lines(spark, files) if files else _staff(spark, data_dir)
    bound = D.bind(lines, D.STAFF_SCHEMA)
    D.accepted(bound, D.STAFF_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/employees")
    D.rejected(bound).write.mode("overwrite").parquet(f"{out_dir}/employee_rejects")
    return {"accepted": spark.read.parquet(f"{out_dir}/employees").count(),
            "rejected": spark.read.parquet(f"{out_dir}/employee_rejects").count()}


def staff_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the employee files into the employee table and read it back."""
    out = out_dir or work_dir(spark, "staff-load")
    run_staff_load(spark, data_dir, out)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in D.STAFF_SCHEMA.fields])
    return spark.read.schema(schema).parquet(f"{out}/employees")


# ---------------------------------------------------------------- products

def _bound_products(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _products(spark, data_dir).where(F.col("line") != "")
    f = F.split(F.col("line"), " ", -1)
    df = lines.withColumn("_f", f)
    price, price_ok = D.convert(F.try_element_at("_f", F.lit(2)), T.IntegerType())
    store, store_ok = D.convert(F.try_element_at("_f", F.lit(3)), T.IntegerType())
    reason = F.when(F.size("_f") != 3, F.lit("fields")).when(~(price_ok & store_ok), F.lit("number"))
    return df.select("file", "line", F.col("_f").getItem(0).alias("name"), price.alias("price"),
                     store.alias("store"), reason.alias("reason"))


def product_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted product lines as name, price and stock."""
    return _bound_products(spark, data_dir).where(F.col("reason").isNull()).select("name", "price", "store")


def product_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty product lines that cannot be read: ``fields`` or ``number``."""
    return _bound_products(spark, data_dir).where(F.col("reason").isNotNull()).select("file", "line", "reason")


def products_by_price(spark: SparkSession, data_dir: str, ascending: bool = False) -> DataFrame:
    """Products by price (highest first unless ``ascending``), then name, then stock; ``pos`` 1..n.
    Repeated lines take consecutive positions."""
    price = F.col("price").asc() if ascending else F.col("price").desc()
    order = [price, F.col("name").asc(), F.col("store").asc()]
    return with_position_of_copies(product_scan(spark, data_dir), order, "pos").select("pos", "name", "price", "store")


def products_by_price_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by price, then stock, both highest first, then name; ``pos`` 1..n."""
    order = [F.col("price").desc(), F.col("store").desc(), F.col("name").asc()]
    return with_position_of_copies(product_scan(spark, data_dir), order, "pos").select("pos", "name", "price", "store")
