"""Graph operators: pattern matching, type inference and sameAs groups,
each checked against a brute-force computation in Python."""

import itertools

from civicspark import config as C
from civicspark.operators import inference
from civicspark.operators.graph_build import TRIPLE_DDL, TRIPLE_KEY, undefined_terms, union_graph, vocabulary_triples

EX = "http://example.org/"
TYPE, SUB, EQ, DOM, RNG, SAME = (C.RDF_TYPE, inference.SUBCLASS, inference.EQUIVALENT,
                                 inference.DOMAIN, inference.RANGE, inference.SAME_AS)


def _iri(s, p, o):
    return (s, p, o, "iri", None, None, None)


def _lit(s, p, o):
    return (s, p, o, "literal", None, None, None)


def _triples(spark, rows):
    return spark.createDataFrame(rows, TRIPLE_DDL)


def _brute_types(rows):
    """Fixed point of the four rules over Python sets."""
    facts = {(s, p, o, k) for s, p, o, k, *_ in rows}
    while True:
        new = set(facts)
        sub = {(s, o) for s, p, o, _ in facts if p == SUB}
        sub |= {(s, o) for s, p, o, _ in facts if p == EQ} | {(o, s) for s, p, o, _ in facts if p == EQ}
        for (a, b), (c, d) in itertools.product(sub, sub):
            if b == c:
                new.add((a, SUB, d, "iri"))
        types = {(s, o) for s, p, o, _ in facts if p == TYPE}
        for s, p, o, k in facts:
            for prop, cls in [(x, y) for x, q, y, _ in facts if q == DOM]:
                if p == prop:
                    types.add((s, cls))
            for prop, cls in [(x, y) for x, q, y, _ in facts if q == RNG]:
                if p == prop and k in ("iri", "bnode"):
                    types.add((o, cls))
        for x, cls in list(types):
            for a, b in sub:
                if a == cls:
                    types.add((x, b))
        new |= {(x, TYPE, c, "iri") for x, c in types}
        if new == facts:
            return {(s, o) for s, p, o, _ in facts if p == TYPE}
        facts = new


def test_infer_types_matches_fixed_point(spark):
    rows = [
        _iri(EX + "A", SUB, EX + "B"), _iri(EX + "B", SUB, EX + "C"), _iri(EX + "C", EQ, EX + "D"),
        _iri(EX + "pays", DOM, EX + "A"), _iri(EX + "paidTo", RNG, EX + "E"), _iri(EX + "E", SUB, EX + "B"),
        _iri(EX + "x", EX + "pays", EX + "y"), _iri(EX + "x", EX + "paidTo", EX + "z"),
        _lit(EX + "x", EX + "paidTo", "not a node"), _iri(EX + "w", TYPE, EX + "D"),
        _iri(EX + "cycle1", SUB, EX + "cycle2"), _iri(EX + "cycle2", SUB, EX + "cycle1"),
        _iri(EX + "v", TYPE, EX + "cycle1"),
    ]
    got = inference.infer_types(_triples(spark, rows))
    got_types = {(r["s"], r["o"]) for r in got.where(got.p == TYPE).collect()}
    assert got_types == _brute_types(rows)
    assert ("not a node", EX + "E") not in got_types
    assert got.count() == got.distinct().count()


def test_same_as_groups_match_union_find(spark):
    links = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "h")]
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(30)]
    rows = [_iri(EX + s, SAME, EX + o) for s, o in links + chain] + [_lit(EX + "z", SAME, "literal")]
    got = {r["iri"]: r["canonical_iri"] for r in inference.same_as_closure(_triples(spark, rows)).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for s, o in links + chain:
        a, b = find(EX + s), find(EX + o)
        parent[max(a, b)] = min(a, b)
    assert got == {x: find(x) for x in parent}


def test_union_graph_is_a_set(spark):
    part = _triples(spark, [_lit(EX + "s", EX + "p", "o"), _lit(EX + "s", EX + "p", "o")])
    assert union_graph([part, part]).count() == 1


def test_vocabulary_terms_and_undefined_names(spark):
    terms = spark.createDataFrame(
        [("Obra", " class ", "Obra", " PartidaGasto ", "schema:Thing", None, None), ("", "ontology", "Voc", None, "", None, None),
         ("coste", "data", None, None, None, "Nada", "xsd:decimal"), ("coste", "other", None, None, None, None, None)],
        "term string, kind string, label string, subclass_of string, equivalent_to string, domain string, range string")
    got = vocabulary_triples(terms)
    assert {(r["s"].removeprefix(C.ONT), r["p"], r["o"], r["o_lang"]) for r in got.collect()} == {
        ("Obra", TYPE, C.OWL + "Class", None), ("Obra", SUB, C.ONT + "PartidaGasto", None),
        ("Obra", EQ, C.SCHEMA + "Thing", None), ("Obra", C.RDFS + "label", "Obra", "es"),
        ("", TYPE, C.OWL + "Ontology", None), ("", C.RDFS + "label", "Voc", "es"),
        ("coste", TYPE, C.OWL + "DatatypeProperty", None), ("coste", DOM, C.ONT + "Nada", None),
        ("coste", RNG, C.XSD + "decimal", None)}
    assert {r["term"] for r in undefined_terms(got).collect()} == {C.ONT + "PartidaGasto", C.ONT + "Nada"}


def test_budget_lines_of_one_subject_give_each_triple_once(spark):
    """Budget lines made up for the test; three files have the same subject."""
    from civicspark.operators.graph_build import expense_triples

    names = ["src_file", "src_row", "anio", "cod_partida", "cod_universidad", "des_capitulo", "des_articulo", "des_concepto",
             "credito_inicial", "credito_total"]
    rows = [(f"gasto-{year}-{n}.csv", 1, "2024", "1.2", code, chapter, None, "x", "5", total)
            for n, (year, code, chapter, total) in enumerate([(2024, "23", "A", "7"), (2024, "9", "B", "7"), (2023, None, "A", "7,0")])]
    got = expense_triples(spark.createDataFrame(rows + rows[:1], ", ".join(
        f"{n} {'int' if n == 'src_row' else 'string'}" for n in names)), "023", "owner").collect()
    assert len(got) == len({r[:6] for r in got}) == 20
    own = [(r.p.rsplit("/")[-1].rsplit("#")[-1], r.o[-16:]) for r in got if not r.s.startswith("_:") and r.o_kind != "bnode"]
    assert len({r.s for r in got if not r.s.startswith("_:")}) == 1
    assert sorted(own) == [("articulo", ""), ("capitulo", "A"), ("capitulo", "B"), ("customer", "owner"), ("description", "x"),
                           ("provenance", "esto_gastos-2023"), ("provenance", "esto_gastos-2024"),
                           ("type", "gia#PartidaGasto")]
