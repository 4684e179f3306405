"""Graph inference: rdf:type from schema axioms, and owl:sameAs groups.

Both iterate DataFrame joins to a fixed point. The schema side (classes
and properties) is tiny and closed first; the instance side is then typed
in one pass of joins against that closed schema. The sameAs groups are the
connected components of the links.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark import config as C
from civicspark.operators.components import connected_components
from civicspark.operators.graph_build import TRIPLE_COLUMNS, union_graph
from civicspark.operators.rows import broadcast_if_small

SUBCLASS = C.RDFS + "subClassOf"
EQUIVALENT = C.OWL + "equivalentClass"
DOMAIN = C.RDFS + "domain"
RANGE = C.RDFS + "range"
SAME_AS = C.OWL + "sameAs"


def class_closure(triples: DataFrame) -> DataFrame:
    """Pairs (sub, sup) of the reflexive-transitive subclass relation, with
    equivalence as subclass both ways. Runs on the schema triples only."""
    sub = triples.where(F.col("p") == SUBCLASS).select(F.col("s").alias("sub"), F.col("o").alias("sup"))
    eq = triples.where(F.col("p") == EQUIVALENT).select(F.col("s").alias("sub"), F.col("o").alias("sup"))
    edges = sub.unionByName(eq).unionByName(eq.select(F.col("sup").alias("sub"), F.col("sub").alias("sup")))
    edges = edges.distinct().cache()
    closure = edges
    size = closure.count()
    while True:  # paths double in length each round
        step = (closure.alias("a").join(closure.alias("b"), F.col("a.sup") == F.col("b.sub"))
                .select(F.col("a.sub").alias("sub"), F.col("b.sup").alias("sup")))
        nxt = closure.unionByName(step).distinct().cache()
        n = nxt.count()
        if n == size:
            return nxt
        closure, size = nxt, n


class Axioms(NamedTuple):
    """Closed subclass pairs (sub, sup), and (prop, cls) of domains and ranges."""

    closure: DataFrame
    domain: DataFrame
    range: DataFrame


def axioms_of(triples: DataFrame) -> Axioms:
    """The axioms among the triples. They are broadcast when a count shows them
    small, else joined by shuffle."""
    def classes(predicate: str) -> DataFrame:
        return triples.where(F.col("p") == predicate).select(F.col("s").alias("prop"), F.col("o").alias("cls"))

    return Axioms(*map(broadcast_if_small, (class_closure(triples), classes(DOMAIN), classes(RANGE))))


def implied_types(triples: DataFrame, axioms: Axioms, keep: Sequence[str] = ()) -> DataFrame:
    """The rdf:type triples that the triples state or imply under domain,
    range, subclass and equivalence axioms (literals are never typed).

    Direct types come from asserted types and from domain/range axioms
    joined on the predicate; each is then lifted through the closed class
    hierarchy. So every type follows from one triple and the axioms; columns
    named in `keep` go with it.
    """
    asserted = triples.where(F.col("p") == C.RDF_TYPE).select(*keep, F.col("s").alias("x"), F.col("o").alias("cls"))
    by_domain = triples.join(axioms.domain, F.col("p") == F.col("prop")).select(
        *keep, F.col("s").alias("x"), "cls")
    by_range = (triples.where(F.col("o_kind").isin("iri", "bnode"))
                .join(axioms.range, F.col("p") == F.col("prop")).select(*keep, F.col("o").alias("x"), "cls"))
    direct = asserted.unionByName(by_domain).unionByName(by_range).distinct()
    lifted = direct.join(axioms.closure, direct["cls"] == axioms.closure["sub"]).select(*keep, "x", F.col("sup").alias("cls"))
    types = direct.unionByName(lifted)
    return types.select(
        *keep, F.col("x").alias("s"), F.lit(C.RDF_TYPE).alias("p"), F.col("cls").alias("o"),
        F.lit("iri").alias("o_kind"), F.lit(None).cast("string").alias("o_datatype"),
        F.lit(None).cast("string").alias("o_lang"), F.lit(None).cast("decimal(28,10)").alias("o_num"))


def infer_types(triples: DataFrame) -> DataFrame:
    """The input plus every rdf:type that it implies by its own axioms."""
    return union_graph([triples.select(*TRIPLE_COLUMNS), implied_types(triples, axioms_of(triples))])


def same_as_closure(triples: DataFrame) -> DataFrame:
    """(iri, canonical_iri): the smallest IRI of each sameAs-connected group."""
    links = triples.where((F.col("p") == SAME_AS) & (F.col("o_kind") == "iri"))
    groups = connected_components(links.select(F.col("s").alias("a"), F.col("o").alias("b")))
    return groups.select(F.col("node").alias("iri"), F.col("component").alias("canonical_iri"))
