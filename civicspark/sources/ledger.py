"""A stored ledger of landed CSV files, so that each batch is opened once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.session import path_exists
from civicspark.sources import landing
from civicspark.sources.upkeep import KeyedTable

ENTRIES = ("file_name string, landing_batch int, origin string, length bigint, digest string, "
           "omitidas bigint, revisadas bigint")
COPIES = "file_name string, origin string, place bigint, length bigint, digest string, content binary"


class LandingLedger:
    """What landed under `root`: an entry per file name, and the files' bytes.

    The first copy of a name that has content is the stored one. Until then an
    empty copy stands in, which the next copy replaces. Later copies are
    skipped and counted (`omitidas`), and those with other bytes once more
    (`revisadas`), as their sender may have revised the file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.entries = KeyedTable(spark, f"{self.root}/entries", ENTRIES, ["file_name"])

    def landed(self, batch: int) -> bool:
        return str(batch) in self.entries.labels

    def land(self, files: DataFrame, batch: int) -> None:
        """Land the files (path, content) of one batch, unless it has landed.

        Batches must come in ascending order. Only this batch's archives are
        opened. Its copies are compared with the entries of their own names by
        length and digest; the bytes of copies that are skipped are not kept.
        """
        if self.landed(batch):
            return
        copies = landing.csv_copies(files).withColumn("digest", F.sha2("content", 256))
        known = self.entries.read().where("length > 0").select("file_name", F.lit(True).alias("known"))
        copies.join(known, "file_name", "left").withColumn("content", F.when(F.col("known").isNull(), F.col("content"))).drop(
            "known").write.mode("overwrite").parquet(self._copies(batch))
        copies = self.spark.read.schema(COPIES).parquet(self._copies(batch)).drop("content")
        touched = self.entries.touched(copies)
        self.entries.replace(self._merged(self.entries.read(touched), copies, batch), touched, str(batch))

    def _copies(self, batch: int) -> str:
        return f"{self.root}/copies/landing_batch={batch}"

    @staticmethod
    def _merged(entries: DataFrame, copies: DataFrame, batch: int) -> DataFrame:
        """Entries after the copies of a batch, which have come by path and
        then by their place in the archive."""
        copy = F.struct("origin", "place", "length", "digest")
        name = Window.partitionBy("file_name")
        placed = copies.select("file_name", copy.alias("copy")).select(
            "file_name", "copy", F.min(F.when(F.col("copy.length") > 0, F.col("copy"))).over(name).alias("first"))
        old = entries.select("file_name", F.struct(*[c for c in entries.columns if c != "file_name"]).alias("old"))
        met = old.join(placed, "file_name", "full")
        kept = F.coalesce(F.col("old.length"), F.lit(0)) > 0
        skipped = F.col("copy").isNotNull() & (kept | (F.col("copy") > F.col("first")))
        digest = F.when(kept, F.col("old.digest")).otherwise(F.col("first.digest"))
        counted = met.groupBy("file_name").agg(
            F.first("old").alias("old"), F.first("first").alias("first"), F.max("copy").alias("last"),
            F.count_if(skipped).alias("omitidas"), F.count_if(skipped & (F.col("copy.digest") != digest)).alias("revisadas"))
        new = F.coalesce("first", "last")
        stays = kept | new.isNull()

        def value(column: str):
            return F.when(stays, F.col(f"old.{column}")).otherwise(new[column]).alias(column)

        def added(column: str):
            return (F.coalesce(F.col(f"old.{column}"), F.lit(0)) + F.col(column)).alias(column)

        return counted.select("file_name", F.when(stays, F.col("old.landing_batch")).otherwise(batch).alias("landing_batch"),
                              value("origin"), value("length"), value("digest"), added("omitidas"), added("revisadas"))

    def files(self) -> DataFrame:
        """The stored CSV files with their bytes."""
        stored = ["file_name", "landing_batch", "origin", "digest"]
        if not path_exists(self.spark, f"{self.root}/copies"):
            return self.spark.createDataFrame([], f"{COPIES}, landing_batch int").drop("place", "digest")
        copies = self.spark.read.schema(f"{COPIES}, landing_batch int").parquet(f"{self.root}/copies").where(
            F.col("content").isNotNull()).dropDuplicates(stored)
        return copies.join(self.entries.read(), stored, "left_semi").drop("place", "digest")
