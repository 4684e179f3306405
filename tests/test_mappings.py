"""Raw rows mapped to triples, against triples written by hand. All rows are made up."""

from decimal import Decimal

from civicspark import config as C
from civicspark.operators import graph_build as gb

OWNER = "http://example.org/owner"
DECIMAL, DATE = C.XSD + "decimal", C.XSD + "date"


def rows(spark, *items):
    names = sorted({name for item in items for name in item} - {"src_row"})
    return spark.createDataFrame([(item.get("src_row", 0), *[item.get(n) for n in names]) for item in items],
                                 "src_row bigint, " + ", ".join(f"{n} string" for n in names))


def found(triples):
    """Subject, predicate, object and data type; amount nodes are replaced by their value."""
    got = triples.collect()
    values = {r.s: r for r in got if r.p == C.SCHEMA + "value"}
    typed = {r.s for r in got if r.o == C.SCHEMA + "MonetaryAmount"}
    assert typed == set(values) and all(Decimal(r.o) == r.o_num and r.o_datatype == DECIMAL for r in values.values())
    linked = [r.o for r in got if r.o_kind == "bnode"]
    assert sorted(linked) == sorted(values)  # each node belongs to one subject
    return sorted((r.s, r.p, values[r.o].o if r.o_kind == "bnode" else r.o, r.o_kind, r.o_datatype)
                  for r in got if r.s not in values)


def iri(s, p, o):
    return s, p, o, "iri", None


def text(s, p, o, datatype=None):
    return s, p, o, "literal", datatype


def amount(s, p, o):
    return s, p, o, "bnode", None


def test_expense_lines(spark):
    line = {"anio": "2021", "cod_partida": " 16 A/b ", "des_capitulo": " I ", "des_articulo": None, "des_concepto": "Obra",
            "credito_inicial": "1000", "credito_total": "12.50", "cod_universidad": "23", "src_file": "x/gastos-2020.csv", "src_row": 4}
    other = line | {"anio": None, "cod_partida": "¿?", "credito_total": "12,50", "cod_universidad": "024", "src_file": "g.csv"}
    one, two = C.DATA + "gasto-2021-16-ab-4", C.DATA + "gasto--sin-id-4"
    same = [(gb.DESCRIPTION, "Obra"), (C.ONT + "capitulo", " I "), (C.ONT + "articulo", "")]
    assert found(gb.expense_triples(rows(spark, line, other), "023", OWNER)) == sorted([
        *[text(s, p, o) for s in (one, two) for p, o in same],
        *[iri(s, C.RDF_TYPE, C.ONT + "PartidaGasto") for s in (one, two)],
        amount(one, C.ONT + "creditoInicial", "1000.0"), amount(one, C.SCHEMA + "amount", "12.5"),
        iri(one, C.SCHEMA + "customer", OWNER),
        iri(one, gb.PROVENANCE, C.DATA + "distribucion-presupuesto_gastos-2020"),
        iri(two, gb.PROVENANCE, C.DATA + "distribucion-presupuesto_gastos-2023")])


def test_revenue_lines(spark):
    line = {"anio": "2021", "cod_partida": "3", "des_capitulo": "III", "des_articulo": "A", "des_concepto": None,
            "credito_total": "-0.50", "cod_universidad": " 023 ", "src_file": "i2019.csv", "src_row": 1}
    s = C.DATA + "ingreso-2021-3-1"
    assert found(gb.revenue_triples(rows(spark, line), "023", OWNER)) == sorted([
        iri(s, C.RDF_TYPE, C.ONT + "PartidaIngreso"), text(s, C.ONT + "capitulo", "III"), text(s, C.ONT + "articulo", "A"),
        text(s, gb.DESCRIPTION, ""), amount(s, C.SCHEMA + "amount", "-0.5"), iri(s, C.SCHEMA + "provider", OWNER),
        iri(s, gb.PROVENANCE, C.DATA + "distribucion-presupuesto_ingresos-2019")])


def test_calls_and_grants(spark):
    call = {"cod_convocatoria": "AB 1", "nombre_convocatoria": "Beca", "des_categoria": None, "cod_universidad": None,
            "fecha_inicio_solicitudes": "2020-01-02 ", "fecha_fin_solicitudes": "20200301", "src_file": "c-2020.csv"}
    c = C.DATA + "convocatoria-ab-1"
    assert found(gb.call_triples(rows(spark, call), "023", OWNER)) == sorted([
        iri(c, C.RDF_TYPE, C.ONT + "ConvocatoriaAyuda"), text(c, C.SCHEMA + "name", "Beca"), text(c, gb.DESCRIPTION, ""),
        text(c, C.SCHEMA + "validFrom", "2020-01-02 ", DATE),
        iri(c, gb.PROVENANCE, C.DATA + "distribucion-convocatoria_ayuda-2020")])
    grant = {"anio": "2020", "cuantia_total": "0", "cod_universidad": "023", "cod_convocatoria_ayuda": "AB 1", "src_file": "a-2020.csv"}
    again = grant | {"cuantia_total": "7.25", "cod_convocatoria_ayuda": None, "src_file": "b-2020.csv"}
    g = C.DATA + "ayuda-2020-0"
    same = [iri(g, C.RDF_TYPE, C.ONT + "AyudaConcedida"), iri(g, C.SCHEMA + "provider", OWNER),
            iri(g, gb.PROVENANCE, C.DATA + "distribucion-ayuda-2020")]
    assert found(gb.grant_triples(rows(spark, grant, again), "023", OWNER)) == sorted([
        *same, *same, amount(g, C.SCHEMA + "amount", "0.0"), amount(g, C.SCHEMA + "amount", "7.25"),
        iri(g, C.ONT + "convocatoriaAsociada", c), iri(g, C.ONT + "convocatoriaAsociada", C.DATA + "convocatoria-sin-id")])


def test_tender_lots(spark):
    lot = {"identificador": "EXP/1", "lote": None, "identificador_adjudicatario_de_la_licitacion_o_lote": "B-12",
           "nif_oc": " Q1 ", "objeto_licitacion_o_lote": "Obra", "link_licitacion": "http://example.org/1",
           "descripcion_de_la_financiacion_europea": None, "adjudicatario_licitacion_o_lote": "Acme",
           "presupuesto_base_sin_impuestos_licitacion_o_lote": "100.10",
           "importe_adjudicacion_sin_impuestos_licitacion_o_lote": "n/a", "src_file": "t-2022.csv"}
    s, a = C.DATA + "licitacion-exp1-sin-id", C.UNI + "empresa-b-12"
    same = [iri(s, C.RDF_TYPE, C.ONT + "Licitacion"), text(s, gb.DESCRIPTION, "Obra"),
            iri(s, C.SCHEMA + "url", "http://example.org/1"), text(s, C.ONT + "financiacionEuropea", ""),
            amount(s, C.SCHEMA + "estimatedCost", "100.1"), iri(a, C.RDF_TYPE, C.ONT + "Organizacion"),
            text(a, C.SCHEMA + "name", "Acme"), iri(s, C.SCHEMA + "awardee", a),
            iri(s, gb.PROVENANCE, C.DATA + "distribucion-licitacion-2022")]
    owned = iri(s, C.SCHEMA + "tenderer", OWNER)
    for nif, link in ((" Q1 ", [owned]), ("Q2", []), (None, [])):
        assert found(gb.tender_triples(rows(spark, lot | {"nif_oc": nif}), "Q1", OWNER)) == sorted(same + link)
