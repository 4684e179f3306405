"""Stored tables and totals that are kept up to date by changes."""

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from civicspark import config as C
from civicspark.operators.budget_totals import BudgetTotals
from civicspark.operators.components import connected_components, fewest_steps
from civicspark.operators.graph_build import TRIPLE_DDL, ontology_triples
from civicspark.operators.graph_upkeep import InferredGraph
from civicspark.operators.inference import infer_types
from civicspark.operators.same_as_upkeep import SameAsGroups
from civicspark.sources.upkeep import KeyedTable


def test_an_update_rewrites_only_its_buckets(spark, tmp_path):
    def table():
        return KeyedTable(spark, str(tmp_path / "t"), "k int, v string", ["k"], buckets=8)

    def rows(df):
        return sorted(map(tuple, df.collect()))

    first = spark.createDataFrame([(i, "a") for i in range(40)], "k int, v string")
    table().replace(first, range(8), "one")
    stored = table()
    before = stored.read()
    one = first.where("k = 7")
    touched = stored.touched(one)
    assert len(touched) == 1 and len(set(before.inputFiles())) > 1
    others = stored.read(touched).where("k <> 7")
    stored.replace(others, touched, "two")
    assert rows(before) == rows(first)  # an earlier reading keeps its version
    assert rows(stored.read()) == rows(table().read()) == [(i, "a") for i in range(40) if i != 7]
    assert len(set(before.inputFiles()) & set(table().read().inputFiles())) >= len(set(before.inputFiles())) - 1
    stored.replace(first.limit(0), range(8), "three")
    assert rows(table().read()) == [] and table().labels == {"one", "two", "three"}


LINES = "lado string, src_file string, anio int, credito_total decimal(19,2)"


def test_totals_follow_any_order_of_changes(spark, tmp_path):
    draw, current, root = random.Random(4), {}, str(tmp_path / "totals")
    for delivery in range(6):
        changed = {}
        for _ in range(4):
            name = (draw.choice(["gastos", "ingresos"]), f"f{draw.randint(0, 5)}")
            changed[name] = [(draw.choice([2020, 2021, None]), draw.choice([None, Decimal(draw.randint(-999, 999)) / 4]))
                             for _ in range(draw.choice([0, 0, 3, 5]))]
        files = spark.createDataFrame(list(changed), "lado string, src_file string")
        lines = spark.createDataFrame([(*name, *line) for name, held in changed.items() for line in held], LINES)
        totals = BudgetTotals(spark, root)
        if delivery == 3:  # stopped after the totals were written
            totals.files.replace = lambda *_: None
            totals.deliver(str(delivery), files, lines)
            totals = BudgetTotals(spark, root)
        totals.deliver(str(delivery), files, lines)
        totals.deliver(str(delivery), files, lines)  # delivered twice
        current |= {name: [(y, None if a is None else a.quantize(Decimal("0.01"), "ROUND_HALF_UP")) for y, a in held]
                    for name, held in changed.items()}
        expected = defaultdict(lambda: {"gastos": Decimal(0), "ingresos": Decimal(0)})
        for (side, _), held in current.items():
            for year, amount in held:
                if year:
                    expected[year][side] += amount or 0
        got = {r.anio: (r.total_gastos, r.total_ingresos, r.balance) for r in totals.balance().collect()}
        assert got == {y: (t["gastos"], t["ingresos"], t["ingresos"] - t["gastos"]) for y, t in expected.items()}


def test_types_stay_while_a_file_supports_them(spark, tmp_path):
    axioms = ontology_triples(spark)
    call, grant = "https://x/call", "https://x/grant"
    typed = [(call, C.RDF_TYPE, C.ONT + "ConvocatoriaAyuda", "iri", None, None, None)]
    linked = [(grant, C.ONT + "convocatoriaAsociada", call, "iri", None, None, None)]
    held = {"calls.csv": typed, "grants.csv": linked, "copy.csv": linked}

    def apply(label, changed):
        graph = InferredGraph(spark, str(tmp_path / "graph"), axioms)
        files = spark.createDataFrame([(f,) for f in changed], "src_file string")
        graph.replace_files(label, files, spark.createDataFrame(
            [(*t, f) for f in changed for t in held[f]], f"{TRIPLE_DDL}, src_file string"))
        rows = [t for f in held for t in held[f]]
        full = infer_types(spark.createDataFrame(rows, TRIPLE_DDL).union(axioms)).where(F.col("s").startswith("https://x/"))
        got = sorted(map(tuple, graph.triples().collect()), key=repr)
        assert got == sorted(map(tuple, full.collect()), key=repr)
        return {(s, o) for s, p, o, *_ in got if p == C.RDF_TYPE}

    types = apply("1", list(held))
    assert (call, C.SCHEMA + "Grant") in types and (grant, C.SCHEMA + "MonetaryGrant") in types
    held["calls.csv"] = []
    assert apply("2", ["calls.csv"]) == types  # the grants still name the call
    held["copy.csv"] = []
    assert apply("3", ["copy.csv"]) == types
    held["grants.csv"] = []
    assert apply("4", ["grants.csv"]) == set()


def test_fewest_steps_match_a_search(spark):
    draw = random.Random(9)
    edges = [(draw.randint(0, 25), draw.randint(0, 25)) for _ in range(32)] + [(30, 31), (31, 32), (32, 30), (40, 40), (None, 1)]
    expected = {}
    for start in range(50):
        seen, last = set(), {start}
        for steps in range(1, 60):
            last = {b for a, b in edges if a in last} - seen
            seen |= last
            expected |= {(start, b): steps for b in last}
    got = fewest_steps(spark.createDataFrame(edges * 2, "a int, b int"))
    assert {(r.a, r.b): r.steps for r in got.collect()} == expected and got.count() == len(expected)


def test_added_links_join_stored_groups(spark, tmp_path):
    draw, every = random.Random(6), []
    for batch in range(4):
        links = [tuple(f"n{draw.randint(0, 70):02}" for _ in range(2)) for _ in range(14)] + [("n99", None)]
        every += links
        groups = SameAsGroups(spark, str(tmp_path / "groups"))
        for _ in range(2):
            groups.add(str(batch), spark.createDataFrame(links, "a string, b string"))
        full = connected_components(spark.createDataFrame(every, "a string, b string"))
        assert sorted(map(tuple, groups.groups().collect())) == sorted(map(tuple, full.collect()))
        listed = groups.table.read().where("listed and at = canonical_iri").select("iri", "canonical_iri")
        assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, full.collect()))
    before = set(groups.groups().inputFiles())
    groups.add("far", spark.createDataFrame([("x1", "x2")], "a string, b string"))
    assert groups.groups().where("iri = 'x2'").first().canonical_iri == "x1"
    assert len(before - set(groups.groups().inputFiles())) <= 2  # no other group was written again
