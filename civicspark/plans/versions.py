"""What changed between two published versions of the loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.loads import TABLE_NAMES
from civicspark.sources import tables as sink

# For each table the column that names a row's origin or key, numbers given anew by
# each load, and whether a row that leaves and one that comes under a key are one changed row.
COMPARED = {
    "expenses": ("src_file", ["id_gasto"], False),
    "revenues": ("src_file", ["id_ingreso"], False),
    "calls": ("cod_convocatoria", [], True),
    "grants": ("cod_convocatoria_ayuda", ["id_ayuda"], False),
    "tenders": ("identificador", [], True),
}


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, with `veces`: how
    many more `after` has (less than 0: fewer). NULL equals NULL."""
    both = after.withColumn("veces", F.lit(1)).unionByName(before.withColumn("veces", F.lit(-1)))
    return both.groupBy(*after.columns).agg(F.sum("veces").alias("veces")).where("veces <> 0")


def changes_by_key(rows: DataFrame, key: str, one_row: bool) -> DataFrame:
    """clave, tipo, filas and columnas from the result of `changed_rows`.

    Rows are 'baja' (gone) or 'alta' (new). With `one_row`, a key with exactly
    one of each is a 'cambio' with the names of the columns that differ.
    """
    columns = sorted(c for c in rows.columns if c != "veces")
    row, gone = F.struct(*columns), F.col("veces") < 0
    sides = rows.groupBy(F.col(key).cast("string").alias("clave")).agg(
        F.sum(F.when(gone, -F.col("veces")).otherwise(0)).alias("baja"), F.sum(F.when(gone, 0).otherwise(F.col("veces"))).alias("alta"),
        F.max(F.when(gone, row)).alias("old"), F.max(F.when(~gone, row)).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    changed = F.lit(one_row) & (F.col("baja") == 1) & (F.col("alta") == 1)
    none = F.lit(None).cast("array<string>")

    def kind(name: str, count, names=none):
        return F.struct(F.lit(name).alias("tipo"), count.cast("bigint").alias("filas"), names.alias("columnas"))

    kinds = F.when(changed, F.array(kind("cambio", F.lit(1), differing))).otherwise(
        F.array(kind("baja", F.col("baja")), kind("alta", F.col("alta"))))
    return sides.select("clave", F.inline(kinds)).where("filas > 0")


def version_changes(spark: SparkSession, root: str, old: str, new: str, out: str) -> DataFrame:
    """Changes per table and key between two versions published under `root`.

    The changed rows themselves are written to `out`, in a folder per table.
    """
    found = []
    for name, (key, numbers, one_row) in COMPARED.items():
        before, after = (spark.read.parquet(f"{root}/v/{version}/{TABLE_NAMES[name]}").drop(*numbers) for version in (old, new))
        sink.write_table(changed_rows(before, after), f"{out}/{name}")
        rows = spark.read.parquet(f"{out}/{name}")
        found.append(changes_by_key(rows, key, one_row).select(F.lit(name).alias("tabla"), "*"))
    return reduce(DataFrame.union, found)
