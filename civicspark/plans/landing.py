"""Landing jobs over a binary-file listing of landed files.

Each public job takes (spark, source folder); the folder holds
`landed_files.parquet` with path, modificationTime, length, content and
landing_batch, as `spark.read.format("binaryFile")` lists a landing area
plus the batch each file arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import config
from civicspark.operators.loads import owner_node, owner_tag
from civicspark.session import new_output_dir, read_table
from civicspark.sources import landing as L
from civicspark.sources import tables as sink
from civicspark.sources.ledger import LandingLedger


# DuckDB SQL over landed_files stating what two landing jobs return (the
# second for the latest batch); tests compare the Spark jobs with it.
CLASSIFY_FILES_SQL = """
WITH named AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landed_files),
ruled AS (
  SELECT path, file_name, lower(file_name) AS n FROM named WHERE file_name LIKE '%.csv')
SELECT path, file_name,
  CASE WHEN n LIKE '%presupuesto-de-gastos%' OR n LIKE '%presupuesto\\_de\\_gastos%' ESCAPE '\\' THEN 'expenses'
       WHEN n LIKE '%presupuesto-de-ingresos%' OR n LIKE '%presupuesto\\_de\\_ingresos%' ESCAPE '\\' THEN 'revenues'
       WHEN n LIKE '%conv-ayudas%' OR n LIKE '%conv\\_ayudas%' ESCAPE '\\' THEN 'calls'
       WHEN n LIKE '%ayudas%' AND n NOT LIKE '%conv%' THEN 'grants'
       WHEN n LIKE '%licitaciones%' OR n LIKE '%contratos-mayores%' THEN 'tenders' END AS entity
FROM ruled
WHERE entity IS NOT NULL
ORDER BY path"""

NEW_FILES_ONLY_SQL = """
WITH named AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, length, landing_batch
  FROM landed_files WHERE lower(path) NOT LIKE '%.zip'),
current AS (
  SELECT * FROM named WHERE landing_batch = (SELECT max(landing_batch) FROM landed_files))
SELECT c.path, c.file_name, c.length
FROM current c
WHERE NOT EXISTS (SELECT 1 FROM named e
                  WHERE e.file_name = c.file_name AND e.landing_batch < c.landing_batch AND e.length > 0)
ORDER BY c.path"""


def landed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "landed_files")


def latest_batch(files: DataFrame) -> int:
    """The most recent landing batch (one aggregate row)."""
    return int(files.agg(F.max("landing_batch")).first()[0] or 0)


def zip_extract_csv(spark, source):
    return L.zip_extract_csv(landed(spark, source))


def new_files_only(spark, source, batch: int | None = None):
    files = landed(spark, source)
    return L.new_files_only(files, latest_batch(files) if batch is None else batch)


def classify_files(spark, source):
    return L.classify_files(landed(spark, source))


def dataset_catalog(spark, source, tag: str | None = None):
    """Catalog of the landed CSV files; `tag` names their owner in the dataset
    ids, by default as the institution register does."""
    if tag is None:
        tag = owner_tag(owner_node(read_table(spark, source, "institutions"), config.OWNER_CODE)[1])
    files = landed(spark, source).select("path", L.file_name(F.col("path")).alias("file_name"))
    return L.dataset_catalog(files, tag).select("path", "entity", "fiscal_year", "dataset_id", "keywords",
                                                "title", "description")


def csv_scan(spark, source, entity: str = "expenses"):
    return L.csv_scan(landed(spark, source), entity)


def csv_mixed_encoding(spark, source):
    return L.csv_mixed_encoding(landed(spark, source))


def land_archives(spark, source, batch: int | None = None, out: str | None = None):
    """Land one batch: write its kept CSV files (name, origin, bytes) under a
    fresh folder of the shared area and return them."""
    files = landed(spark, source)
    b = latest_batch(files) if batch is None else batch
    kept = L.land_archives(files, b)
    path = out or new_output_dir(spark, f"landed-batch-{b}")
    sink.write_table(kept, path)
    return spark.read.parquet(path).select("file_name", "origin", "length", "content")


def landing_ledger(spark, source, root: str | None = None):
    """Land all batches in turn; those that `root` already holds are skipped.

    Returns an entry per file name: the batch, landed path and length of the
    stored copy, how many later copies were skipped, and how many of these had
    other bytes.
    """
    ledger = LandingLedger(spark, root or new_output_dir(spark, "ledger"))
    files = landed(spark, source)
    for row in files.select("landing_batch").distinct().orderBy("landing_batch").collect():
        ledger.land(files.where(F.col("landing_batch") == row["landing_batch"]), row["landing_batch"])
    return ledger.entries.read().drop("digest")
