"""Streaming loads: budget files as they land, and graph maintenance.

Both streams use Structured Streaming's file source with a checkpoint
folder, so a restart resumes from the last committed micro-batch. Each
micro-batch is written with `foreachBatch` in a way that makes re-running
the same batch id harmless:

* expense files: the batch's rows replace the table partition named by the
  batch id (dynamic partition overwrite), so a batch that ran before a crash
  and runs again leaves exactly one copy;
* graph: new triples are anti-joined against the stored graph before the
  append (set semantics), so re-processing rows adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicspark.operators import loads
from civicspark.operators import graph_build as gb
from civicspark.plans.graph import graph_append_to
from civicspark.sources import landing as L

# Schema of a landed-file listing (a binary-file listing plus its batch).
LANDED_SCHEMA = "path string, modificationTime timestamp, length long, content binary, landing_batch int"

EXPENSE_STREAM_COLUMNS = ["src_file", "src_row", "cod_universidad", "anio", "des_capitulo", "credito_total"]
EXPENSE_STREAM_DDL = ("src_file string, src_row long, cod_universidad string, anio int, des_capitulo string, "
                      "credito_total decimal(19,2), stream_batch long")


def landed_csv_files(listing: DataFrame) -> DataFrame:
    """Plain CSV files and CSV members of valid archives, one row per file
    path (member path inside its archive for members): file_name, file_path,
    content."""
    plain = listing.where(~L.is_zip(F.col("path")) & F.lower(F.col("path")).endswith(".csv")).select(
        L.file_name(F.col("path")).alias("file_name"), F.col("path").alias("file_path"), "content")
    members = L.archive_members(listing).select(
        "file_name", F.concat(F.col("archive"), F.lit("!/"), F.col("member")).alias("file_path"), "content")
    return plain.unionByName(members)


def expense_rows_of(listing: DataFrame) -> DataFrame:
    """Cleaned expense rows of the files in one listing (no ids)."""
    files = landed_csv_files(listing)
    expenses = files.where(F.col("file_name").endswith(".csv") & (L.entity_by_name(F.col("file_name")) == "expenses"))
    encoding, _ = L.detect_encoding(F.col("content"))
    raw = L.parse_csv_files(expenses.withColumn("encoding", encoding), L.RAW_SCHEMAS["expenses"])
    return loads.clean_budget(raw).select(*EXPENSE_STREAM_COLUMNS)


def start_expense_file_load(spark: SparkSession, listing_dir: str, table: str, checkpoint: str,
                            files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream landed-file listings from `listing_dir` (parquet files with
    LANDED_SCHEMA, one or more per landing batch) into the expense table at
    `table`, partitioned by the micro-batch that loaded each row."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = expense_rows_of(batch).withColumn("stream_batch", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream_batch").parquet(table))

    stream = (spark.readStream.schema(LANDED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(listing_dir))
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_expense_stream_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(EXPENSE_STREAM_DDL).parquet(table).select(*EXPENSE_STREAM_COLUMNS)


def start_graph_update(spark: SparkSession, rows_dir: str, graph: str, checkpoint: str, owner_nif: str,
                       owner_iri: str, rows_schema: str, files_per_trigger: int = 1,
                       available_now: bool = True,
                       append: Callable[[SparkSession, str, DataFrame], object] = graph_append_to) -> StreamingQuery:
    """Stream raw tender lot rows from `rows_dir` (parquet) into the stored
    graph at `graph`, mapping each row as the batch tender mapping does.

    `append` adds triples to the graph. It may see a batch twice, the first
    time in part, and must then add only what isn't stored yet.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append(spark, graph, gb.tender_triples(batch, owner_nif, owner_iri))

    stream = spark.readStream.schema(rows_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(rows_dir)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
