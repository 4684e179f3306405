"""Stored tables that are kept up to date by rewriting only what changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import path_exists
from civicspark.sources.tables import new_version_id

BUCKETS = 32


class KeyedTable:
    """A table in buckets by key, for jobs that change a few keys at a time.

    An update writes the buckets of the keys it touches to new folders, then
    adds one commit record that says which folder holds each bucket. Readers
    follow the newest record, so an update that fails half-way changes nothing,
    and buckets that it doesn't touch are neither read nor written. Each record
    carries the update's label, by which a caller knows what is done already.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.buckets = list(key), buckets
        self._folders: dict[int, str] = {}
        self.labels: set[str] = set()
        if path_exists(spark, f"{self.root}/commits"):
            # As many rows as updates, each with at most one folder per bucket.
            for record in spark.read.parquet(f"{self.root}/commits/*").orderBy("version").collect():
                self._follow(record["label"], record["folders"])

    def _follow(self, label: str, folders: dict[int, str | None]) -> None:
        self.labels.add(label)
        self._folders = {b: f for b, f in {**self._folders, **folders}.items() if f}

    def bucket(self) -> Column:
        """The bucket of a row, by its key columns."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Numbers of the buckets that hold the keys of `rows`."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        folders = [f for b, f in sorted(self._folders.items()) if buckets is None or b in set(buckets)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def replace(self, rows: DataFrame, buckets: Sequence[int], label: str) -> None:
        """Make `rows` all that the given buckets hold."""
        version = new_version_id()
        folder, columns = f"data/{version}", self.read([]).columns
        # In key order within files, so that readers of a few keys skip most of a bucket.
        rows.select(*columns, self.bucket().alias("bucket")).hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.key).write.partitionBy("bucket").parquet(
            f"{self.root}/{folder}")
        # A bucket without rows has no folder.
        folders = {b: f"{folder}/bucket={b}" if path_exists(self.spark, f"{self.root}/{folder}/bucket={b}") else None
                   for b in buckets}
        self.spark.createDataFrame([(version, label, folders)], "version string, label string, folders map<int,string>").coalesce(
            1).write.parquet(f"{self.root}/commits/{version}")
        self._follow(label, folders)
