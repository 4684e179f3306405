"""Budget reports against their DuckDB statements, on the smallest tables
and on the odd copy (nulls, repeated rows, repeated keys)."""

import glob
import os
import random
from decimal import Decimal

import duckdb
import pytest

from civicspark.operators import reports
from civicspark.plans import relational


def _duck(folder):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(p)[: -len(".parquet")]
        src = f"{p}/**/*.parquet" if os.path.isdir(p) else p
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}')")
    return con


def _norm(rows):
    def v(x):
        if isinstance(x, (float, Decimal, int)) and not isinstance(x, bool):
            return round(float(x), 4)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


CASES = [
    ("expenses_by_year", relational.EXPENSES_BY_YEAR_SQL),
    ("revenues_by_year", relational.REVENUES_BY_YEAR_SQL),
    ("top_chapters", relational.TOP_CHAPTERS_SQL),
    ("budget_by_year", relational.BUDGET_BY_YEAR_SQL),
    ("budget_balance", relational.BUDGET_BALANCE_SQL),
    ("first_years_summary", relational.FIRST_YEARS_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, name, sql):
    src = f"{data_dir}/{folder}"
    got = getattr(relational, name)(spark, src)
    con = _duck(src)
    exp = con.execute(sql)
    assert got.columns == [d[0] for d in exp.description]
    assert _norm(got.collect()) == _norm(exp.fetchall())


def test_quartiles_are_exact_without_sorting(spark):
    """Any places of any whole numbers, and the quartiles of made-up grants."""
    draw = random.Random(1)
    values = [draw.choice([7, 7, draw.randint(-10 ** 17, 10 ** 17), draw.randint(0, 50)]) for _ in range(999)]
    table = spark.createDataFrame([(v,) for v in values], "value bigint")
    places = [0, 1, 249, 500, 998]
    assert reports.order_statistics(table, places, steps=10) == [sorted(values)[p] for p in places]

    def described(amounts):
        rows = [(None if a is None else Decimal(a),) for a in amounts]
        return tuple(reports.grant_describe(spark.createDataFrame(rows, "cuantia_total decimal(19,2)")).first())

    assert described([1, 2, 3, 10, 0, -4, None]) == (4, 4.0, pytest.approx(4.0824829), 1.0, 1.75, 2.5, 4.75, 10.0)
    assert described([None, 0]) == (0, *[None] * 7)
    assert described([5]) == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)


def test_chapter_changes_come_from_the_file_that_counts(spark):
    def line(file, row, chapter, *amounts):
        return (file, row, chapter, *[None if a is None else Decimal(a) for a in amounts])

    final, first = "uni-2020-cierre.csv", "uni-2020-inicial.csv"
    lines = [line(final, 0, "I", 100, 50, 150), line(final, 0, "I", 100, 50, 150), line(final, 1, "I", 100, -20, 90),
             line(final, 2, "I", None, 5, 7), line(final, 3, "", 0, 0, 3), line(final, 4, "i", None, None, None),
             line(first, 0, "I", 9, 9, 9), line("otra_2021.csv", 0, "I", 40, 0, 30)]
    table = spark.createDataFrame(lines, "src_file string, src_row bigint, des_capitulo string, credito_inicial decimal(19,2), "
                                         "modificaciones decimal(19,2), credito_total decimal(19,2)")
    assert sorted(map(tuple, reports.changes_by_chapter(table).collect())) == [
        ("otra", "2021", "I", 1, 40, 0, 30, -25.0, 1), ("uni", "2020", "", 1, 0, 0, 3, None, 1),
        ("uni", "2020", "I", 3, 200, 35, 247, 23.5, 1), ("uni", "2020", "i", 1, 0, 0, 0, None, 0)]
