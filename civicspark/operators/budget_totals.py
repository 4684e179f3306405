"""Yearly budget totals kept up to date by what each delivery changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.reports import MONEY_SUM
from civicspark.sources.upkeep import KeyedTable

SIDES = ("gastos", "ingresos")


class BudgetTotals:
    """Totals per side and year, stored under `root` with each file's share.

    A delivery names the files it brings, reissues or withdraws, and holds
    their current lines. Only these are added up: what a file contributed
    before is known, so the totals change by the difference.
    """

    def __init__(self, spark: SparkSession, root: str):
        sums = f"lado string, anio int, total {MONEY_SUM}, lineas bigint"
        self.files = KeyedTable(spark, f"{root}/files", f"{sums}, src_file string", ["lado", "src_file"])
        # As many rows as there are years.
        self.totals = KeyedTable(spark, f"{root}/totals", sums, ["lado", "anio"], buckets=1)

    def deliver(self, label: str, files: DataFrame, lines: DataFrame) -> None:
        """Make `lines` all that the named files hold; without lines a file is
        withdrawn.

        `files` has lado and src_file, `lines` also anio and credito_total, as
        cleaned for the loads. Lines without a year count nowhere. A label is
        delivered once: repeating it changes nothing, and if it stopped half-way
        repeating it completes it.
        """
        files = files.select("lado", "src_file").distinct()
        now = lines.where(F.col("anio").isNotNull()).groupBy("lado", "src_file", "anio").agg(
            F.coalesce(F.sum("credito_total"), F.lit(0)).cast(MONEY_SUM).alias("total"), F.count(F.lit(1)).alias("lineas")).checkpoint()  # a row per file and year
        touched = self.files.touched(files)
        stored = self.files.read(touched)
        if label not in self.totals.labels:
            before = stored.join(files, ["lado", "src_file"], "left_semi").withColumns(
                {"total": -F.col("total"), "lineas": -F.col("lineas")})
            changes = now.unionByName(before).drop("src_file")
            totals = self.totals.read().unionByName(changes).groupBy("lado", "anio").agg(
                F.sum("total").cast(MONEY_SUM).alias("total"), F.sum("lineas").alias("lineas")).where("lineas > 0")
            self.totals.replace(totals, [0], label)
        if label not in self.files.labels:
            others = stored.join(files, ["lado", "src_file"], "left_anti")
            self.files.replace(others.unionByName(now), touched, label)

    def balance(self) -> DataFrame:
        """Both totals and their balance, for every year with a line."""
        def side(name: str):
            return F.coalesce(F.max(F.when(F.col("lado") == name, F.col("total"))), F.lit(0)).cast(MONEY_SUM)

        return self.totals.read().groupBy("anio").agg(
            side("gastos").alias("total_gastos"), side("ingresos").alias("total_ingresos")).withColumn(
            "balance", F.col("total_ingresos") - F.col("total_gastos"))
