"""Stored groups of IRIs that mean the same, to which links are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.components import connected_components
from civicspark.sources.upkeep import KeyedTable

class SameAsGroups:
    """Each linked IRI with the smallest IRI of its group, stored at `root`.

    New links can only join groups. So they are followed between the groups
    that their ends belong to, and only the groups that they touch are written
    again. Every member has two rows: `at` is itself in one and the smallest
    IRI of its group in the other (`listed`), so that both are found by key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, "at string, listed boolean, iri string, canonical_iri string", ["at"])

    def _near(self, keys: DataFrame) -> DataFrame:
        """Stored rows at the given keys (`at`)."""
        return self.table.read(self.table.touched(keys)).join(keys, "at", "left_semi")

    def add(self, label: str, links: DataFrame) -> None:
        """Add links (a, b); their direction and repetition don't matter. A label
        is added once, repeating it changes nothing."""
        if label in self.table.labels:
            return
        links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b").distinct()
        ends = links.select(F.explode(F.array("a", "b")).alias("at")).distinct()
        known = self._near(ends).where("not listed").select("at", "canonical_iri")
        group = ends.join(known, "at", "left").select(
            F.col("at").alias("iri"), F.coalesce("canonical_iri", "at").alias("canonical_iri")).checkpoint()
        a, b = (group.toDF(side, f"group_{side}") for side in "ab")
        between = links.join(a, "a").join(b, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
        joined = connected_components(between).toDF("canonical_iri", "now")

        members = self._near(joined.select(F.col("canonical_iri").alias("at"))).where("listed").select("iri", "canonical_iri")
        now = members.union(group).distinct().join(joined, "canonical_iri").select("iri", F.col("now").alias("canonical_iri"))
        rows = now.select(F.explode(F.array(
            F.struct(F.col("iri").alias("at"), F.lit(False).alias("listed")),
            F.struct(F.col("canonical_iri").alias("at"), F.lit(True).alias("listed")))).alias("key"), "iri", "canonical_iri").select(
            "key.at", "key.listed", "iri", "canonical_iri").checkpoint()
        # What the new rows stand for: the members' own rows, and the lists of all groups that were joined.
        old = rows.where("not listed").select("at", "listed").union(joined.select("canonical_iri", F.lit(True)))
        touched = self.table.touched(old)
        self.table.replace(self.table.read(touched).join(old, ["at", "listed"], "left_anti").union(rows), touched, label)

    def groups(self) -> DataFrame:
        return self.table.read().where("not listed").select("iri", "canonical_iri")
