"""Table sinks: full replacement of typed tables, published all together.

A load writes every table into a fresh version folder. Only when all of
them are written (and checked) does it add a commit record; readers take
the newest committed version, so a failed or rejected load never becomes
visible and the previously published tables stay as they were.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import path_exists

# Tables partitioned by year on disk, so year filters prune whole folders.
PARTITION_BY = {"PRESUPUESTO_GASTOS": ["anio"], "PRESUPUESTO_INGRESOS": ["anio"]}


def new_version_id() -> str:
    """Version ids sort in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at `path` in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(tables: dict[str, DataFrame], root: str, version: str) -> dict[str, str]:
    """Write each table under `{root}/v/{version}/{name}`; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{root}/v/{version}/{name}"
        write_table(df, path, PARTITION_BY.get(name))
        paths[name] = path
    return paths


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Add the commit record that makes `version` the published one."""
    spark.createDataFrame([(version,)], "version string").write.mode("errorifexists") \
        .parquet(f"{root}/commits/{version}")


def published_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under `root`, or None."""
    if not path_exists(spark, f"{root}/commits"):
        return None
    commits = spark.read.parquet(f"{root}/commits/*")
    row = commits.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published tables under {root}")
    return spark.read.parquet(f"{root}/v/{version}/{name}")
