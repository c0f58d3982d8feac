"""Jobs on orders: the order table, and what users buy, come back for, or leave unpaid.

A payment message can arrive more than once, and an order may first be unpaid and later paid.
``order_ledger`` keeps one row per order in its latest state; the other jobs start from these rows.
Pass ``ledger``, the folder of a written order table, to read that in place of the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions import payment_json
from sitepulse.functions.logtime import text_instant
from sitepulse.operators.ranking import top_k_per_group, with_position
from sitepulse.plans.traffic import visited_urls
from sitepulse.session import staged, work_dir
from sitepulse.sources import order_store
from sitepulse.sources import payment_queue as Q
from sitepulse.sources.tables import table_path

#: Courses of one user that a task pairs with all of that user's courses.
COURSES_PER_SLICE = 500
COURSE_PAGE = r"^/course/([0-9]+)\z"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.read_messages(spark, table_path(data_dir, "payment_msgs"))


def latest_orders(messages: DataFrame) -> DataFrame:
    """One row per order from payment messages: its latest state and how many accepted messages it has.

    The latest message has the greatest time; ties go to the later broker timestamp, then to the greater
    topic, partition and offset.  A message without an order id is an order of its own.
    """
    accepted = payment_json.accepted(messages, keep_flag=True)
    alone = F.when(F.col("orderid").isNull(), F.struct("topic", "partition", "offset"))
    latest = F.max(F.struct("time", "timestamp", "topic", "partition", "offset", "userid", "courseid", "paid", "fee"))
    rows = accepted.groupBy("orderid", alone.alias("_alone")).agg(latest.alias("_l"), F.count(F.lit(1)).alias("messages"))
    return rows.select("_l.topic", "_l.partition", "_l.offset", "orderid", "_l.time", "_l.userid", "_l.courseid",
                       "_l.paid", "_l.fee", "messages")


def order_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order table and the rejected messages below ``out_dir``; the order table read back.

    A rerun replaces both tables; if it fails, the old ones stay.
    """
    out, messages = out_dir or work_dir(spark, "order-ledger"), _messages(spark, data_dir)
    order_store.replace(latest_orders(messages), f"{out}/orders")
    order_store.replace(payment_json.rejected(messages), f"{out}/payment_rejects")
    return order_store.read(spark, f"{out}/orders")


def _orders(spark: SparkSession, data_dir: str, ledger: str | None) -> DataFrame:
    return order_store.read(spark, ledger) if ledger else latest_orders(_messages(spark, data_dir))


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``userid, courseid`` with a paid message, once."""
    paid = payment_json.accepted(_messages(spark, data_dir)).where("paid AND userid IS NOT NULL AND courseid IS NOT NULL")
    return paid.select("userid", "courseid").distinct()


def shared_buyers(bought: DataFrame) -> DataFrame:
    """``courseid, other_courseid, buyers`` for all courses with common buyers, from distinct purchases.

    A user's courses are paired in slices, so a user with very many of them is spread over tasks, and
    pairs are counted where they arise.
    """
    sizes = bought.groupBy("userid").agg(F.ceil(F.count(F.lit(1)) / COURSES_PER_SLICE).cast("int").alias("_slices"))
    many = bought.join(sizes.where("_slices > 1"), "userid", "left").withColumn("_slices", F.coalesce("_slices", F.lit(1)))
    one = many.withColumn("_slice", F.pmod(F.xxhash64("courseid"), F.col("_slices")).cast("int")).drop("_slices")
    other = many.select("userid", F.col("courseid").alias("other_courseid"),
                        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    pairs = one.join(other, ["userid", "_slice"]).where("courseid < other_courseid")
    shared = pairs.groupBy("courseid", "other_courseid").agg(F.count(F.lit(1)).alias("buyers"))
    return shared.unionByName(shared.select(F.col("other_courseid").alias("courseid"), F.col("courseid").alias("other_courseid"), "buyers"))


def _most_shared(bought: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(shared_buyers(bought), ["courseid"], [F.col("buyers").desc(), F.col("other_courseid")], k, ["other_courseid"])


def course_also_bought(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each course the ``k`` other courses that most of its buyers bought too."""
    return _most_shared(_purchases(spark, data_dir), k).select("courseid", F.col("rank").cast("int"), "other_courseid", "buyers")


def suggest(bought: DataFrame, k: int = 5, neighbours: int = 50, prior: float = 50.0) -> DataFrame:
    """``userid, rank, courseid, score``: for each user the ``k`` likeliest courses not bought yet.

    ``bought`` holds distinct ``userid, courseid`` and is read several times.  The score is the chance that
    a buyer of one of the user's courses bought the suggested one, averaged over the user's courses.  Each
    chance is drawn towards the suggested course's share of all purchases, as if ``prior`` more buyers had
    bought by these shares; so courses with few buyers don't lead by luck, and users whose courses tell
    nothing get the most popular ones.  A course is linked to its ``neighbours`` most shared ones.

    Candidates are the linked courses and as many popular ones as surely hold the best ``k`` of the rest:
    no user is matched with all courses.  Ties go to the smaller course id.
    """
    total = bought.count()
    sold = bought.groupBy("courseid").agg(F.count(F.lit(1)).alias("_buyers"))
    courses = with_position(sold, [F.col("_buyers").desc(), F.col("courseid")], "_place").select(
        "courseid", "_place", (F.col("_buyers") / F.lit(total)).alias("_share"), (1 / (F.col("_buyers") + prior)).alias("_weight"))
    share = courses.select("courseid", "_share")
    links = _most_shared(bought, neighbours).select(F.col("courseid").alias("_from"), F.col("other_courseid").alias("courseid"), "buyers").join(
        share, "courseid").groupBy("_from").agg(F.collect_list(F.struct("courseid", "_share", "buyers")).alias("_links"))
    owned = bought.join(courses, "courseid")
    users = owned.groupBy("userid").agg(F.count(F.lit(1)).alias("_courses"), F.sum("_weight").alias("_weights"))

    linked = owned.join(links, F.col("courseid") == F.col("_from")).select("userid", "_weight", F.inline("_links")).select(
        "userid", "courseid", "_share", (F.col("buyers") * F.col("_weight")).alias("_part"), F.lit(False).alias("_has"))
    popular = users.select("userid", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_courses") + k)).alias("_place")).join(
        courses, "_place").select("userid", "courseid", "_share", F.lit(0.0).alias("_part"), F.lit(False).alias("_has"))
    has = owned.select("userid", "courseid", "_share", F.lit(0.0).alias("_part"), F.lit(True).alias("_has"))
    candidates = linked.unionByName(popular).unionByName(has).groupBy("userid", "courseid").agg(
        F.max("_share").alias("_share"), F.sum("_part").alias("_part"), F.max("_has").alias("_has")).where("NOT _has")
    chance = (F.col("_part") + prior * F.col("_share") * F.col("_weights")) / F.col("_courses")
    scored = candidates.join(users, "userid").select("userid", "courseid", F.round(chance, 9).alias("score"))
    ranked = top_k_per_group(scored, ["userid"], [F.col("score").desc(), F.col("courseid")], k, ["courseid"], shards=1)
    return ranked.select("userid", F.col("rank").cast("int"), "courseid", "score")


def course_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each user with a paid course, the ``k`` courses to suggest next, from what all users bought."""
    return suggest(staged(_purchases(spark, data_dir), "purchases"), k)


def course_conversion_daily(spark: SparkSession, data_dir: str, store: str | None = None,
                            ledger: str | None = None) -> DataFrame:
    """Per day and course: visits to its page, orders, paid orders and their fees.

    Both sides are summed to one row per day and course before they meet; orders without a course
    form a row of their own.  With ``store``, visits come from the stored visit table.
    """
    zero = F.lit(0).cast("long")
    course = F.regexp_extract(F.substring_index("url", "?", 1), COURSE_PAGE, 1)
    visits = visited_urls(spark, data_dir, store).select("day", course.alias("courseid")).where("courseid <> ''")
    visits = visits.groupBy("day", "courseid").agg(F.count(F.lit(1)).alias("visits"), *[
        F.max(zero).alias(name) for name in ("orders", "paid_orders", "paid_fee")])
    orders = _orders(spark, data_dir, ledger).groupBy(F.substring("time", 1, 8).alias("day"), "courseid").agg(
        F.max(zero).alias("visits"), F.count(F.lit(1)).alias("orders"), F.count_if("paid").alias("paid_orders"),
        F.sum("fee").alias("paid_fee"))
    return visits.unionByName(orders).groupBy("day", "courseid").agg(*[
        F.sum(name).alias(name) for name in ("visits", "orders", "paid_orders", "paid_fee")])


def _dated(orders: DataFrame) -> DataFrame:
    """Orders with a user whose time is a real date and clock time, with that time as ``_at`` (seconds)."""
    return orders.withColumn("_at", text_instant(F.col("time"))).where("userid IS NOT NULL AND _at IS NOT NULL")


def buyer_retention_weekly(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """For users by the week of their first paid order: how many buy in each later week, and for how much."""
    week = F.trunc(F.date_from_unix_date(F.floor(F.col("_at") / 86_400).cast("int")), "week")
    paid = _dated(_orders(spark, data_dir, ledger).where("paid"))
    weeks = paid.groupBy("userid", week.alias("_week")).agg(F.sum("fee").alias("_fee"))
    first = F.min("_week").over(Window.partitionBy("userid"))  # at most one row a week and user
    number = F.floor(F.datediff("_week", "cohort_week") / 7).cast("int")
    return weeks.withColumn("cohort_week", first).groupBy("cohort_week", number.alias("week_no")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_fee").alias("paid_fee"))


def unpaid_order_followup(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Each unpaid order with the first time from then on at which the same user paid for the course.

    Orders of a user and course are put in order within each day; of later days only the first payment is
    looked at, so a very active pair of user and course doesn't come together in one task.
    """
    key = ["userid", "courseid"]
    orders = _dated(_orders(spark, data_dir, ledger).where("courseid IS NOT NULL")).withColumn("_day", F.substring("time", 1, 8))
    paid_at: Column = F.when(F.col("paid"), F.col("time"))
    days = orders.groupBy(*key, "_day").agg(F.min(paid_at).alias("_first"))
    in_order = Window.partitionBy(*key).orderBy("_day")
    later = F.min("_first").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    ever = F.min("_first").over(Window.partitionBy(*key))
    days = days.select(*key, "_day", later.alias("_later"), ever.alias("_ever"))
    same_day = Window.partitionBy(*key, "_day").orderBy("time").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = orders.withColumn("_today", F.min(paid_at).over(same_day)).where("NOT paid").join(days, [*key, "_day"])
    paid_time = F.coalesce("_today", "_later")
    return found.select("topic", "partition", "offset", "orderid", *key, "time",
                        F.coalesce(F.col("_ever") < F.col("time"), F.lit(False)).alias("paid_before"),
                        paid_time.alias("paid_time"), (text_instant(paid_time) - F.col("_at")).alias("wait_seconds"))
