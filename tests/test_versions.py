"""Differences between two versions of a table."""

from pyspark.sql import functions as F

from civicspark.plans.versions import changed_rows, changes_by_key

ROW = "clave string, b string, a int"


def test_equal_rows_cancel_one_for_one(spark):
    before = spark.createDataFrame([("x", "1", 1), ("x", "1", 1), ("y", None, None), ("z", "old", 3), (None, "n", 0), ("w", "p", 1)], ROW)
    after = spark.createDataFrame([("x", "1", 1), ("y", None, None), ("z", None, 4), ("v", "q", 1), ("v", "q", 1), ("w", "p", 2), ("w", "r", 2)], ROW)
    rows = changed_rows(before, after)
    assert {(r.clave, r.b, r.a): r.veces for r in rows.collect()} == {
        ("x", "1", 1): -1, ("z", "old", 3): -1, (None, "n", 0): -1, ("z", None, 4): 1, ("v", "q", 1): 2, ("w", "p", 1): -1,
        ("w", "p", 2): 1, ("w", "r", 2): 1}

    def changes(one_row):
        return sorted(map(tuple, changes_by_key(rows, "clave", one_row).collect()), key=repr)

    common = [("x", "baja", 1, None), (None, "baja", 1, None), ("v", "alta", 2, None), ("w", "baja", 1, None), ("w", "alta", 2, None)]
    assert changes(True) == sorted([*common, ("z", "cambio", 1, ["a", "b"])], key=repr)
    assert changes(False) == sorted([*common, ("z", "baja", 1, None), ("z", "alta", 1, None)], key=repr)
    assert changed_rows(after, after.orderBy(F.rand(1))).count() == 0
