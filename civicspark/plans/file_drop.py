"""From a drop of CSV files and archives to the typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import loads
from civicspark.session import new_output_dir, read_table
from civicspark.sources import landing as L
from civicspark.sources import tables as sink

ENTITIES = ("expenses", "revenues", "calls", "grants", "tenders")


def dropped_files(listing: DataFrame) -> DataFrame:
    """CSV files of a binary-file listing and members of its archives whose
    name belongs to an entity: file_name (the whole path), entity, encoding
    and content."""
    plain = listing.where(~L.is_zip(F.col("path"))).select(
        F.col("path").alias("file_name"), L.file_name(F.col("path")).alias("name"), "content")
    members = L.zip_extract_csv(listing).select(
        F.concat_ws("/", "archive", "member").alias("file_name"), F.col("file_name").alias("name"), "content")
    files = plain.union(members).where(F.col("name").endswith(".csv"))
    return files.select("file_name", L.entity_by_name(F.col("name")).alias("entity"),
                        L.detect_encoding(F.col("content"))[0].alias("encoding"), "content").where("entity is not null")


def load_file_drop(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load a drop of files into the five typed tables and publish them.

    Returns a row per file with the records read, the rows it has in its
    table, and the sum of their amounts. Rejected grants are written beside
    the tables, with their file, row and reason.
    """
    root = root or new_output_dir(spark, "file-drop")
    work = new_output_dir(spark, "file-drop-rows")
    sink.write_table(L.split_csv_files(dropped_files(read_table(spark, source, "bulk_files"))), f"{work}/parts", ["entity"])
    parts = spark.read.schema("file_name string, encoding string, content binary, first_row long, entity string").parquet(
        f"{work}/parts")
    rows = {}
    for entity in ENTITIES:
        raw = L.parse_csv_parts(parts.where(F.col("entity") == entity), L.RAW_SCHEMAS[entity])
        sink.write_table(raw, f"{work}/{entity}")
        rows[entity] = spark.read.schema(raw.schema).parquet(f"{work}/{entity}")

    owner = loads.owner_tax_id(read_table(spark, source, "institutions")) or ""
    calls = loads.load_calls(rows["calls"], with_lineage=True)
    grants, rejected = loads.load_grants(rows["grants"], calls)
    tenders = loads.load_tenders(rows["tenders"], owner, keep_lineage=True)
    tables = {"expenses": loads.load_expenses(rows["expenses"]), "revenues": loads.load_revenues(rows["revenues"]),
              "calls": calls.drop("src_file", "src_row"), "grants": grants, "tenders": tenders.drop("src_file", "src_row")}
    version = sink.new_version_id()
    sink.write_version({loads.TABLE_NAMES[name]: table for name, table in tables.items()} | {"REJECTED_GRANTS": rejected},
                       root, version)
    sink.commit_version(spark, root, version)

    no_amount = F.lit(None).cast("decimal(19,2)")
    kept = [(loads.clean_budget(rows["expenses"]), F.col("credito_total")),
            (loads.clean_budget(rows["revenues"]), F.col("credito_total")), (calls, no_amount),
            (loads.tag_grants(rows["grants"], calls).where("reason is null"), F.col("cuantia_total")),
            (tenders, F.col(loads.AWARDED_COL))]
    counted = [raw.select("src_file", F.lit(1).alias("read"), F.lit(0).alias("kept"), no_amount.alias("amount"))
               for raw in rows.values()]
    counted += [table.select("src_file", F.lit(0), F.lit(1), amount) for table, amount in kept]
    counts = reduce(DataFrame.union, counted).groupBy("src_file").agg(
        F.sum("read").alias("leidos"), F.sum("kept").alias("registros"),
        F.sum("amount").cast("decimal(29,2)").alias("total"))
    files = parts.select(F.col("file_name").alias("src_file"), "entity").distinct()
    return files.join(counts, "src_file", "left").select(
        "src_file", "entity", F.coalesce("leidos", F.lit(0)).cast("bigint").alias("leidos"),
        F.coalesce("registros", F.lit(0)).cast("bigint").alias("registros"), "total")
