"""Data-quality jobs over the loaded tables: constraint checks and load audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.functions.text import strip_ws

# What reports call the loaded tables.
TABLE_NAMES = {"UNIVERSIDAD": "institutions", "PRESUPUESTO_GASTOS": "expenses", "PRESUPUESTO_INGRESOS": "revenues",
               "CONVOCATORIA_AYUDA": "calls", "AYUDA": "grants", "LICITACION": "tenders"}
VIOLATION_COLUMNS = ("tabla", "regla", "columna", "valor", "n")

# Character limits of the typed tables' string columns.
LENGTH_LIMITS = {
    "UNIVERSIDAD": {"cod_universidad": 10, "nifoc": 15, "des_universidad": 255, "nombre_corto": 50},
    "PRESUPUESTO_GASTOS": {"cod_universidad": 10, "des_capitulo": 255, "des_articulo": 255, "des_concepto": 255},
    "PRESUPUESTO_INGRESOS": {"cod_universidad": 10, "des_capitulo": 255, "des_articulo": 255, "des_concepto": 255},
    "CONVOCATORIA_AYUDA": {"cod_convocatoria": 255, "cod_universidad": 10, "des_categoria": 255},
    "AYUDA": {"cod_universidad": 10, "cod_convocatoria_ayuda": 255},
    "LICITACION": {"nif_oc": 15, "resultado_licitacion_o_lote": 100,
                   "identificador_adjudicatario_de_la_licitacion_o_lote": 255},
}
PRIMARY_KEYS = {
    "UNIVERSIDAD": "cod_universidad",
    "PRESUPUESTO_GASTOS": "id_gasto",
    "PRESUPUESTO_INGRESOS": "id_ingreso",
    "CONVOCATORIA_AYUDA": "cod_convocatoria",
    "AYUDA": "id_ayuda",
    "LICITACION": "identificador",
}


# Columns that refer to a parent table, and the parent's table and column.
PARENTS = {
    "cod_universidad": ("UNIVERSIDAD", "cod_universidad"),
    "cod_convocatoria_ayuda": ("CONVOCATORIA_AYUDA", "cod_convocatoria"),
    "nif_oc": ("UNIVERSIDAD", "nifoc"),
}


def checked_values(df: DataFrame, tabla: str) -> DataFrame:
    """(tabla, regla, columna, valor, n): every key, every reference to a parent
    and every text over its limit, with its row count, in one pass."""
    def entry(column: str, rule: Column, when: Column | None = None) -> Column:
        found = F.struct(rule.alias("regla"), F.lit(column).alias("columna"), F.col(column).cast("string").alias("valor"))
        return found if when is None else F.when(when, found)

    keys = {PRIMARY_KEYS[tabla]: "pk"} | ({"nifoc": "unique"} if tabla == "UNIVERSIDAD" else {})
    entries = [entry(c, F.when(F.col(c).isNull(), "not_null").otherwise(rule)) for c, rule in keys.items()]
    entries += [entry(c, F.lit("fk"), F.col(c).isNotNull()) for c, (parent, _) in PARENTS.items()
                if c in df.columns and parent != tabla]
    entries += [entry(c, F.lit("length"), F.char_length(c) > limit) for c, limit in LENGTH_LIMITS[tabla].items()]
    values = df.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return values.groupBy("regla", "columna", "valor").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(TABLE_NAMES[tabla]).alias("tabla"), "*")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violated (tabla, regla, columna, valor) with its row count.

    `tables` maps UNIVERSIDAD, PRESUPUESTO_GASTOS, PRESUPUESTO_INGRESOS,
    CONVOCATORIA_AYUDA, AYUDA and LICITACION to the loaded DataFrames. Each is
    read once, and parents once more for their keys. References are counted
    before they meet the parents. No rows means the load may be published.
    """
    counted = reduce(DataFrame.unionByName, [checked_values(tables[t], t) for t in PRIMARY_KEYS])
    suspects = counted.where(~F.col("regla").isin("pk", "unique") | (F.col("n") > 1))
    parents = reduce(DataFrame.unionByName, [
        tables[table].select(F.lit("fk").alias("regla"), F.lit(c).alias("columna"), F.col(key).alias("valor"))
        for c, (table, key) in PARENTS.items()])
    return suspects.join(parents, ["regla", "columna", "valor"], "left_anti").select(*VIOLATION_COLUMNS)


def load_audit(call_rows: DataFrame, calls_kept: DataFrame, grants_tagged: DataFrame,
               tender_rows: DataFrame, owner_nif: str, tenders_kept_raw: DataFrame) -> DataFrame:
    """Per entity and file, and in total, how many raw rows each load kept and
    why it dropped the others. Every raw row counts in exactly one column.

    `calls_kept` and `tenders_kept_raw` carry src_file of the kept rows; the
    duplicates of a file are its rows minus its kept rows.
    """
    zero = F.lit(0).cast("bigint")

    def per_file(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("src_file").agg(F.count(F.lit(1)).alias(name))

    calls = (per_file(call_rows, "leidos").join(per_file(calls_kept, "kept"), "src_file", "left")
             .select(F.lit("calls").alias("entity"), "src_file", "leidos",
                     F.coalesce("kept", zero).alias("kept"), zero.alias("empty_key"),
                     zero.alias("missing_parent"), zero.alias("other_owner"),
                     (F.col("leidos") - F.coalesce("kept", zero)).alias("duplicate")))
    grants = grants_tagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("leidos"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("reason") == "empty_key").alias("empty_key"),
        F.count_if(F.col("reason") == "missing_parent").alias("missing_parent"),
    ).select(F.lit("grants").alias("entity"), "src_file", "leidos", "kept", "empty_key",
             "missing_parent", zero.alias("other_owner"), zero.alias("duplicate"))
    is_owner = strip_ws(F.col("nif_oc")) == F.lit(owner_nif)
    tender_counts = tender_rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("leidos"),
        F.count_if(~F.coalesce(is_owner, F.lit(False))).alias("other_owner"))
    tenders = (tender_counts.join(per_file(tenders_kept_raw, "kept"), "src_file", "left")
               .select(F.lit("tenders").alias("entity"), "src_file", "leidos",
                       F.coalesce("kept", zero).alias("kept"), zero.alias("empty_key"),
                       zero.alias("missing_parent"), "other_owner",
                       (F.col("leidos") - F.col("other_owner") - F.coalesce("kept", zero)).alias("duplicate")))
    files = calls.unionByName(grants).unionByName(tenders)
    counts = ["leidos", "kept", "empty_key", "missing_parent", "other_owner", "duplicate"]
    totals = files.groupBy("entity").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]) \
        .select("entity", F.lit(None).cast("string").alias("src_file"), *counts)
    return files.unionByName(totals)
