"""Cell tables on four made-up handles: upsert, get, scans and key filters, pivot round trip."""

from __future__ import annotations

# The handles and cell values below are made up for the test.

from pyspark.sql import functions as F

from sitepulse.operators import cells as C

PEOPLE = ["ana.b", "ana.c", "tom", "zoë"]
COLUMNS = [("info", "age"), ("info", "birthday"), ("info", "company"),
           ("address", "country"), ("address", "province"), ("address", "city")]


def _table(spark):
    rows = [(p, f, q, f"{p}-{q}", 1) for p in PEOPLE for f, q in COLUMNS]
    return spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string, version long")


def _keys(df):
    return sorted({r.rowkey for r in df.collect()})


def test_update_one_cell_keeps_the_rest(spark):
    cells = _table(spark)
    puts = spark.createDataFrame([("tom", "info", "company", "new-co", 2)], cells.schema)
    out = {(r.rowkey, r.family, r.qualifier): r.value for r in C.upsert(cells, puts).collect()}
    assert len(out) == 24 and out[("tom", "info", "company")] == "new-co"
    assert sum(v.startswith("new") for v in out.values()) == 1


def test_upsert_tie_rules(spark):
    cells = spark.createDataFrame([("a", "info", "age", "stored", 5), ("a", "info", "age", "old", 4)],
                                  "rowkey string, family string, qualifier string, value string, version long")
    puts = spark.createDataFrame([("a", "info", "age", "b-put", 5), ("a", "info", "age", "c-put", 5),
                                  ("a", "info", "age", "c-put", 5), ("a", "Info", "age", "zzz", 9),
                                  ("a", "info", "city", None, 9), ("b", "address", "city", "x ", 1)], cells.schema)
    out = {(r.rowkey, r.qualifier): (r.value, r.version) for r in C.upsert(cells, puts).collect()}
    assert out == {("a", "age"): ("c-put", 5), ("b", "city"): ("x ", 1)}


def test_get_and_scans(spark):
    view = C.current_view(_table(spark))
    assert len(C.get_rows(view, ["tom"]).collect()) == 6
    assert len(C.get_rows(view, ["tom", "tom", "nobody"]).collect()) == 6
    assert len(C.select_column(view, "info").collect()) == 12
    assert len(C.select_column(view, "info", "company").collect()) == 4
    assert _keys(view.where(C.key_range("ana.c"))) == ["ana.c", "tom", "zoë"]
    assert _keys(view.where(C.key_range("ana.c", "zoë"))) == ["ana.c", "tom"]
    assert _keys(view.where(C.key_regex("^*o"))) == ["tom", "zoë"]
    assert _keys(view.where(C.key_prefix("ana."))) == ["ana.b", "ana.c"]
    assert _keys(view.where(C.any_of([C.key_prefix("ana.b"), C.key_prefix("z")]))) == ["ana.b", "zoë"]
    assert view.where(C.any_of([])).count() == 0
    assert view.where(C.any_of([C.key_prefix("t"), C.key_regex("om")])).count() == 6


def test_key_order_is_byte_order(spark):
    view = spark.createDataFrame([("Kai", "info", "age", "1", 1), ("kai", "info", "age", "1", 1),
                                  ("沐", "info", "age", "1", 1)], "rowkey string, family string, qualifier string, "
                                                                  "value string, version long")
    assert _keys(view.where(C.key_range("L"))) == ["kai", "沐"]
    assert _keys(view.where(C.key_prefix("k"))) == ["kai"]


def test_rows_cells_round_trip(spark):
    rows = spark.createDataFrame([("r1", "a", None, 3), ("r2", "b", "c", None)],
                                 "rowkey string, x string, y string, z int")
    cells = C.from_rows(rows, "o", ["x", "y", "z"])
    assert cells.count() == 4
    back = C.to_rows(cells.withColumn("version", F.lit(1)), [("o", c, c) for c in ["x", "y", "z"]])
    assert {tuple(r) for r in back.collect()} == {("r1", "a", None, "3"), ("r2", "b", "c", None)}


def test_get_with_a_table_of_keys(spark):
    view = C.current_view(_table(spark))
    keys = spark.createDataFrame([("tom",), ("tom",), ("ana.b",), ("nobody",)], "rowkey string")
    got = C.get_rows(view, keys, ("info", "company")).collect()
    assert sorted((r.rowkey, r.value) for r in got) == [("ana.b", "ana.b-company"), ("tom", "tom-company")]
