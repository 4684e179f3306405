"""Row operators and the relational loads, on small rows built here."""

from decimal import Decimal

from pyspark.sql import functions as F

from civicspark.operators import loads, quality, reports, rows


def test_keep_first_takes_smallest_file_then_row(spark):
    df = spark.createDataFrame(
        [("k1", "b.csv", 1, "late-file"), ("k1", "a.csv", 7, "first"), ("k1", "a.csv", 9, "later-row"),
         ("k2", "a.csv", 3, "only"), (None, "c.csv", 1, "null-key"), (None, "c.csv", 2, "null-key-2")],
        "k string, src_file string, src_row int, v string")
    got = {r["k"]: r["v"] for r in rows.keep_first(df, ["k"]).collect()}
    assert got == {"k1": "first", "k2": "only", None: "null-key"}


def test_dense_ids_follow_file_and_row_order_across_blocks(spark):
    data = [(f"f{f}.csv", r) for f in (2, 0, 1) for r in range(1, 8)]
    df = spark.createDataFrame(data, "src_file string, src_row int")
    got = rows.dense_ids(df, "id", block_rows=3).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, len(data) + 1))
    assert [(r["src_file"], r["src_row"]) for r in got] == sorted(data)


def test_dense_ids_give_copies_consecutive_ids(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2)], "src_file string, src_row int")
    got = sorted((r["src_row"], r["id"]) for r in rows.dense_ids(df, "id").collect())
    assert got == [(1, 1), (1, 2), (2, 3)]


def test_tag_foreign_key_reasons(spark):
    child = spark.createDataFrame([("c1",), ("zz",), ("",), (None,)], "k string")
    parent = spark.createDataFrame([("c1",), ("c1",), ("c2",)], "pk string")
    got = {r["k"]: r["reason"] for r in rows.tag_foreign_key(child, "k", parent, "pk").collect()}
    assert got == {"c1": None, "zz": "missing_parent", "": "empty_key", None: "empty_key"}


def test_broadcast_if_small_keeps_join_result(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(3, "x"), (5, "y")], "k long, v string")
    for bound in (0, 10):
        got = sorted(r["k"] for r in big.join(rows.broadcast_if_small(small, bound), "k").collect())
        assert got == [3, 5]


def _budget_rows(spark):
    cols = ("src_file string, src_row int, cod_universidad string, anio string, cod_partida string, "
            "des_capitulo string, des_articulo string, des_concepto string, credito_inicial string, "
            "modificaciones string, credito_total string")
    return spark.createDataFrame([
        ("g2019.csv", 2, "23", "2019", "1", " Personal ", "a", "c", "1.234,50", "0", "1.234,50"),
        ("g2019.csv", 1, " 023", "año 2019", "2", "Bienes", None, "c", "10", "x", "NA"),
        ("g2018.csv", 1, "023", "2018", "3", None, "a", "c", "-5,25", "0", "-5,25"),
        ("g2018.csv", 1, "023", "2018", "3", None, "a", "c", "-5,25", "0", "-5,25"),
    ], cols)


def test_load_expenses_keeps_every_row_with_dense_ids(spark):
    out = loads.load_expenses(_budget_rows(spark)).orderBy("id_gasto").collect()
    assert [r["id_gasto"] for r in out] == [1, 2, 3, 4]
    assert [r["src_file"] for r in out] == ["g2018.csv", "g2018.csv", "g2019.csv", "g2019.csv"]
    assert {r["cod_universidad"] for r in out} == {"023"}
    assert [r["anio"] for r in out] == [2018, 2018, 2019, 2019]
    assert out[0]["credito_total"] == Decimal("-5.25")
    assert out[2]["credito_total"] is None
    assert out[3]["credito_total"] == Decimal("1234.50")
    assert out[3]["des_capitulo"] == "Personal"
    assert out[0]["des_capitulo"] == ""


def test_load_calls_and_grants(spark):
    calls_raw = spark.createDataFrame([
        ("c2.csv", 1, " C1 ", "23", "late", "20200101", "20200131", "cat"),
        ("c1.csv", 5, "C1", "23", "first", "20190101", "2019-02-01", "cat"),
        ("c1.csv", 6, "C2", "23", None, "bad", "20190301", None),
    ], "src_file string, src_row int, cod_convocatoria string, cod_universidad string, "
       "nombre_convocatoria string, fecha_inicio_solicitudes string, fecha_fin_solicitudes string, "
       "des_categoria string")
    calls = loads.load_calls(calls_raw)
    got = {r["cod_convocatoria"]: r for r in calls.collect()}
    assert set(got) == {"C1", "C2"}
    assert got["C1"]["nombre_convocatoria"] == "first"
    assert got["C1"]["fecha_fin_solicitudes"] is None
    assert got["C2"]["fecha_inicio_solicitudes"] is None

    grants_raw = spark.createDataFrame([
        ("a.csv", 1, "23", "C1", "1.000,00", "2019"),
        ("a.csv", 2, "23", "C9", "5,00", "2019"),
        ("a.csv", 3, "23", " ", "5,00", "2019"),
        ("b.csv", 1, "23", "C2", "2,50", "2019"),
    ], "src_file string, src_row int, cod_universidad string, cod_convocatoria_ayuda string, "
       "cuantia_total string, anio string")
    kept, rejected = loads.load_grants(grants_raw, calls)
    kept_rows = kept.orderBy("id_ayuda").collect()
    assert [(r["id_ayuda"], r["cod_convocatoria_ayuda"], r["cuantia_total"]) for r in kept_rows] == [
        (1, "C1", Decimal("1000.00")), (2, "C2", Decimal("2.50"))]
    assert {(r["src_row"], r["reason"]) for r in rejected.collect()} == {(2, "missing_parent"), (3, "empty_key")}


def test_load_tenders_filters_owner_and_keeps_first_per_id(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/tender_rows.parquet")
    inst = spark.read.parquet(f"{data_dir}/sf0.001/institutions.parquet")
    nif = loads.owner_tax_id(inst)
    out = loads.load_tenders(raw, nif)
    owner = raw.where(F.trim("nif_oc") == nif)
    assert out.count() == owner.select("identificador").distinct().count()
    assert out.where(F.col("nif_oc") != nif).count() == 0


def test_check_constraints_lists_every_kind_of_violation(spark):
    def table(ddl, *items):
        return spark.createDataFrame(list(items), ddl)

    budget = "cod_universidad string, des_capitulo string, des_articulo string, des_concepto string"
    tables = {
        "UNIVERSIDAD": table("cod_universidad string, nifoc string, des_universidad string, nombre_corto string",
                             ("001", "Q1", "", ""), ("002", "Q1", "", ""), (None, "Q3", "", "")),
        "PRESUPUESTO_GASTOS": table("id_gasto long, " + budget, (1, "001", "x" * 256, "", ""), (1, "009", "", "", ""),
                                    (2, "009", "", "", "")),
        "PRESUPUESTO_INGRESOS": table("id_ingreso long, " + budget, (1, "001", "", "", "")),
        "CONVOCATORIA_AYUDA": table("cod_convocatoria string, cod_universidad string, des_categoria string", ("C", "001", "")),
        "AYUDA": table("id_ayuda long, cod_universidad string, cod_convocatoria_ayuda string", (1, "001", "C"), (2, None, "D")),
        "LICITACION": table("identificador long, nif_oc string, resultado_licitacion_o_lote string, "
                            "identificador_adjudicatario_de_la_licitacion_o_lote string", (None, "Q1", "", ""), (None, "Q1", "", "")),
    }
    assert {tuple(r) for r in quality.check_constraints(tables).collect()} == {
        ("institutions", "unique", "nifoc", "Q1", 2), ("institutions", "not_null", "cod_universidad", None, 1),
        ("expenses", "pk", "id_gasto", "1", 2), ("expenses", "fk", "cod_universidad", "009", 2),
        ("expenses", "length", "des_capitulo", "x" * 256, 1), ("grants", "fk", "cod_convocatoria_ayuda", "D", 1),
        ("tenders", "not_null", "identificador", None, 2)}


def test_single_version_balance_takes_one_file_a_side(spark):
    ddl = "src_file string, src_row int, credito_total string"
    spent = spark.createDataFrame([
        ("uni-gastos-inicial-2020.csv", 1, "5,00"), ("uni-gastos-cierre-2020.csv", 1, "7,00"),
        ("uni-gastos-cierre-2020.csv", 1, "7,00"), ("uni-gastos-cierre-2020.csv", 2, "NA"), ("otra%2Dgastos.csv", 1, "NA")], ddl)
    earned = spark.createDataFrame([("UNI_ingresos-2020-a.csv", 1, "1,00"), ("UNI_ingresos-2020-b.csv", 1, "9,50")], ddl)
    got = {tuple(r) for r in reports.balance_single_version(spent, earned).collect()}
    assert got == {
        ("uni", "2020", "uni-gastos-cierre-2020.csv", "UNI_ingresos-2020-b.csv", Decimal("7.00"), Decimal("9.50"), Decimal("2.50")),
        ("otra", "2023", "otra%2Dgastos.csv", None, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))}
