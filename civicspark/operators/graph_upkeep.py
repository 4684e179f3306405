"""A stored graph with its inferred types, kept up to date by source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.graph_build import TRIPLE_COLUMNS, TRIPLE_DDL
from civicspark.operators.inference import axioms_of, implied_types
from civicspark.sources.upkeep import KeyedTable


class InferredGraph:
    """The triples of all files and the types they imply, stored at `root`.

    Each triple is stored once with the number of files that give or imply it.
    A type follows from one triple and the axioms, so a file's types are known
    from its own triples. When a file changes, only its new triples are joined
    with the axioms, and the numbers change by the difference to what it gave
    before. What no file supports any more vanishes.
    """

    def __init__(self, spark: SparkSession, root: str, axioms: DataFrame):
        self.axioms = axioms_of(axioms)
        self.files = KeyedTable(spark, f"{root}/files", f"{TRIPLE_DDL}, src_file string", ["src_file"])
        self.graph = KeyedTable(spark, f"{root}/graph", f"{TRIPLE_DDL}, files bigint", ["s"])

    def replace_files(self, label: str, files: DataFrame, triples: DataFrame) -> None:
        """Make `triples` all that the named files give; without any, a file is
        withdrawn.

        Both tables have `src_file`. A label is applied once: repeating it
        changes nothing, and completes it if it stopped half-way.
        """
        columns = ["src_file", *TRIPLE_COLUMNS]
        files = files.select("src_file").distinct()
        now = triples.select(columns).union(implied_types(triples, self.axioms, ["src_file"]).select(columns)).distinct().checkpoint()
        touched = self.files.touched(files)
        stored = self.files.read(touched)
        if label not in self.graph.labels:
            before = stored.join(files, "src_file", "left_semi").select(columns)
            changes = now.withColumn("files", F.lit(1)).union(before.withColumn("files", F.lit(-1))).groupBy(
                *TRIPLE_COLUMNS).agg(F.sum("files").alias("files")).where("files <> 0").checkpoint()
            near = self.graph.touched(changes)
            merged = self.graph.read(near).union(changes).groupBy(*TRIPLE_COLUMNS).agg(F.sum("files").alias("files"))
            self.graph.replace(merged.where("files > 0"), near, label)
        if label not in self.files.labels:
            others = stored.join(files, "src_file", "left_anti")
            self.files.replace(others.unionByName(now), touched, label)

    def triples(self) -> DataFrame:
        return self.graph.read().select(*TRIPLE_COLUMNS)
