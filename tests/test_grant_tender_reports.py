"""Grant and tender reports on made-up rows, against results worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from civicspark.operators import reports


def money(value):
    return None if value is None else Decimal(value)


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame(
        [("c1", "One", "A", "023", None, None), ("c2", "Two", "B", "023", None, None), ("c3", "Three", "", "023", None, None),
         ("c4", "Four", "a", "023", None, None)],
        "cod_convocatoria string, nombre_convocatoria string, des_categoria string, cod_universidad string, "
        "fecha_inicio_solicitudes date, fecha_fin_solicitudes date")


@pytest.fixture(scope="module")
def grants(spark):
    amounts = [("c1", 10), ("c1", 30), ("c1", None), ("c2", None), ("c3", 99), ("c1", "-5.5")]
    return spark.createDataFrame(
        [(i, code, "023", money(amount)) for i, (code, amount) in enumerate(amounts, 1)],
        "id_ayuda bigint, cod_convocatoria_ayuda string, cod_universidad string, cuantia_total decimal(19,2)")


def test_grants_by_category(grants, calls):
    got = reports.grants_by_category(grants, calls)
    assert [tuple(r) for r in got.collect()] == [
        ("B", 1, None, None, None), ("A", 4, Decimal("34.50"), Decimal("11.500000"), Decimal("30.00"))]
    assert [t for _, t in got.dtypes[1:]] == ["bigint", "decimal(29,2)", "decimal(23,6)", "decimal(19,2)"]


def test_top_grants_break_ties_by_id(grants, calls):
    doubled = grants.union(grants.selectExpr("id_ayuda + 10", "cod_convocatoria_ayuda", "cod_universidad", "cuantia_total"))
    assert [(r.id_ayuda, r.nombre_convocatoria) for r in reports.top_grants(doubled, calls, 5).collect()] == [
        (5, "Three"), (15, "Three"), (2, "One"), (12, "One"), (1, "One")]


def test_calls_without_grants_are_covered(grants, calls):
    assert {tuple(r) for r in reports.call_grant_coverage(calls, grants).collect()} == {
        ("c1", "A", 4, Decimal("34.50"), Decimal(30)), ("c2", "B", 1, None, None), ("c3", "", 1, Decimal(99), Decimal(99)),
        ("c4", "a", 0, None, None)}


def test_histogram_edges(spark):
    def bins(*amounts, count=3):
        table = spark.createDataFrame([(money(a),) for a in amounts], "cuantia_total decimal(19,2)")
        return [(r.bin, pytest.approx(r.lo), pytest.approx(r.hi), r.n) for r in reports.grant_histogram(table, count).collect()]

    # 0.4 begins the second bin: its membership is decided on exact amounts.
    assert bins("0.1", "0.4", "0.39", "1.0", "0", "-7", None) == [(1, 0.1, 0.4, 2), (2, 0.4, 0.7, 1), (3, 0.7, 1.0, 1)]
    assert bins(5, 5, count=2) == [(1, 4.5, 5.0, 0), (2, 5.0, 5.5, 2)]
    assert bins(0, None) == []


@pytest.fixture(scope="module")
def tenders(spark):
    def row(number, subject, base, awarded, result, published):
        return number, subject, money(base), money(awarded), result, published

    return spark.createDataFrame(
        [row(2, "Compra de SOFTWARE", 9, 7, "Adjudicada", datetime(2021, 12, 31, 23, 59)),
         row(1, "Obra", 9, 7, "Adjudicada", datetime(2022, 1, 1)),
         row(1, "INFORMÁTICA", None, 7, "", datetime(2022, 5, 1)),
         row(3, "Software libre", 1, None, "Desierta", None),
         row(4, "informa\u0301tica", 1, 50, "Adjudicada", None),  # a letter and an accent of its own
         row(5, None, 1, None, "Desierta", datetime(2020, 5, 1))],
        f"identificador bigint, objeto_licitacion_o_lote string, {reports.BASE} decimal(19,2), "
        f"{reports.AWARDED} decimal(19,2), resultado_licitacion_o_lote string, primera_publicacion timestamp_ntz")


def test_top_tenders_and_words(tenders):
    named = [(4, "informa\u0301tica"), (1, "INFORMÁTICA"), (1, "Obra"), (2, "Compra de SOFTWARE")]
    assert [(r[0], r[1]) for r in reports.top_tenders(tenders).collect()] == named
    assert [(r[0], r[1]) for r in reports.top_tenders(tenders, 2).collect()] == named[:2]
    assert [(r[0], r[1]) for r in reports.tender_keyword_search(tenders).collect()] == [
        (1, "INFORMÁTICA"), (2, "Compra de SOFTWARE"), (3, "Software libre")]


def test_tenders_by_result_and_year(tenders):
    assert [tuple(r) for r in reports.tenders_by_result(tenders).collect()] == [
        ("Adjudicada", 3, Decimal(64), 50.0), ("Desierta", 2, None, 33.3), ("", 1, Decimal(7), 16.7)]
    assert [tuple(r) for r in reports.tenders_by_year(tenders).collect()] == [
        (2020, 1, None), (2021, 1, Decimal(7)), (2022, 2, Decimal(14))]
