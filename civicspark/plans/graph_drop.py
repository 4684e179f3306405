"""From a drop of CSV files and archives to one stored graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import graph_build as gb
from civicspark.plans.file_drop import ENTITIES, dropped_files
from civicspark.plans.graph import GraphInputs, graph_append_to
from civicspark.session import new_output_dir, read_table
from civicspark.sources import landing as L


def graph_file_drop(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Load a drop of files into the graph at `path`, creating it when absent.

    Every record is mapped to triples as its file's entity asks, and stored
    with the vocabulary, the institutions and the files' catalog entries.
    Returns a row per file with its records and distinct triples, and one for
    the whole drop, which counts triples that files share once. Loading a drop
    again adds nothing.
    """
    gi, work = GraphInputs(spark, source), new_output_dir(spark, "graph-drop")
    L.split_csv_files(dropped_files(read_table(spark, source, "bulk_files"))).write.partitionBy("entity").parquet(f"{work}/parts")
    parts = spark.read.schema("file_name string, encoding string, content binary, first_row long, entity string").parquet(
        f"{work}/parts")
    read = []
    for entity in ENTITIES:
        rows = L.parse_csv_parts(parts.where(F.col("entity") == entity), L.RAW_SCHEMAS[entity])
        rows.write.parquet(f"{work}/rows/{entity}")
        rows = spark.read.schema(rows.schema).parquet(f"{work}/rows/{entity}")
        read.append(rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("leidos")))
        gi.mapped(entity, rows, ["src_file"]).distinct().write.parquet(f"{work}/triples/{entity}")
    triples = spark.read.schema(f"src_file string, {gb.TRIPLE_DDL}").parquet(*[f"{work}/triples/{e}" for e in ENTITIES])

    files = parts.select(F.col("file_name").alias("src_file"), "entity").distinct()
    catalog = L.dataset_catalog(files.select(F.col("src_file").alias("path"), L.file_name(F.col("src_file")).alias("file_name")),
                                gi.owner_tag())
    graph_append_to(spark, path or f"{work}/graph", gb.union_graph([
        gb.ontology_triples(spark), gb.institution_triples(gi.institutions), gb.dcat_triples(catalog, gi.owner_iri),
        triples.select(*gb.TRIPLE_COLUMNS)]))

    per_file = files.join(reduce(DataFrame.union, read), "src_file", "left").join(
        triples.groupBy("src_file").agg(F.count(F.lit(1)).alias("tripletas")), "src_file", "left").select(
        "src_file", "entity", F.coalesce("leidos", F.lit(0)).alias("leidos"), F.coalesce("tripletas", F.lit(0)).alias("tripletas"))
    distinct = triples.select(*gb.TRIPLE_KEY).distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    none = F.lit(None).cast("string")
    return per_file.union(per_file.agg(F.coalesce(F.sum("leidos"), F.lit(0)).alias("leidos")).select(
        none, none, "leidos", distinct))
