"""Typed table loads: raw string rows in, cleaned typed tables out.

The six tables are institutions, expenses, revenues, calls, grants and
tenders. Each load is a pure DataFrame function; writing is separate
(`civicspark.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import config
from civicspark.functions.dates import parse_compact_date, parse_iso_timestamp
from civicspark.functions.numbers import parse_digit_int, parse_eu_amount
from civicspark.functions.text import clean_code, clean_text, strip_ws
from civicspark.operators.rows import dense_ids, keep_first, tag_foreign_key

BASE_COL = "presupuesto_base_sin_impuestos_licitacion_o_lote"
AWARDED_COL = "importe_adjudicacion_sin_impuestos_licitacion_o_lote"
TENDER_AMOUNTS = (BASE_COL, AWARDED_COL)
TENDER_TEXTS = ("resultado_licitacion_o_lote", "identificador_adjudicatario_de_la_licitacion_o_lote",
                "objeto_licitacion_o_lote", "link_licitacion", "descripcion_de_la_financiacion_europea")
TENDER_COLUMNS = ("identificador", "nif_oc", "primera_publicacion", *TENDER_AMOUNTS, *TENDER_TEXTS, "embedding")
BUDGET_TEXTS = ("des_capitulo", "des_articulo", "des_concepto")
BUDGET_AMOUNTS = ("credito_inicial", "modificaciones", "credito_total")

TABLE_NAMES = {
    "institutions": "UNIVERSIDAD",
    "expenses": "PRESUPUESTO_GASTOS",
    "revenues": "PRESUPUESTO_INGRESOS",
    "calls": "CONVOCATORIA_AYUDA",
    "grants": "AYUDA",
    "tenders": "LICITACION",
}


def load_institutions(spark: SparkSession, register: DataFrame | None = None,
                      owner_nif: str | None = None, owner_code: str = config.OWNER_CODE) -> DataFrame:
    """Institution dimension: code, tax id and names, stripped, NULL as ''.

    Without a register the single default row (owner code, owner tax id,
    empty names) is produced.
    """
    if register is None:
        return spark.createDataFrame([(owner_code, owner_nif or "", "", "")],
                                     "cod_universidad string, nifoc string, des_universidad string, "
                                     "nombre_corto string")
    return register.select(*[clean_text(c).alias(c) for c in
                             ("cod_universidad", "nifoc", "des_universidad", "nombre_corto")])


def owner_tax_id(institutions_raw: DataFrame, owner_code: str = config.OWNER_CODE) -> str | None:
    """Tax id of the owner institution, read from the (small, keyed) register."""
    row = (institutions_raw.where(clean_code("cod_universidad") == owner_code)
           .select(clean_text("nifoc").alias("nifoc")).first())
    return row["nifoc"] if row else None


def owner_node(institutions_raw: DataFrame, owner_code: str = config.OWNER_CODE) -> tuple[str, str]:
    """(tax id, graph node IRI) of the owner institution."""
    row = (institutions_raw.where(clean_code("cod_universidad") == owner_code)
           .select(clean_text("nifoc").alias("nifoc"),
                   F.coalesce(F.nullif(clean_text("nombre_corto"), F.lit("")),
                              clean_text("cod_universidad")).alias("short")).first())
    if row is None:
        return "", config.UNI + owner_code
    return row["nifoc"], f"{config.UNI}{row['short']}-{row['nifoc']}"


def clean_budget(rows: DataFrame) -> DataFrame:
    """Budget line cleaning shared by expenses and revenues (no ids)."""
    return rows.select(
        clean_code("cod_universidad").alias("cod_universidad"),
        parse_digit_int("anio").alias("anio"),
        *[clean_text(c).alias(c) for c in BUDGET_TEXTS],
        *[parse_eu_amount(c).alias(c) for c in BUDGET_AMOUNTS],
        "src_file", "src_row",
    )


def load_budget(rows: DataFrame, id_col: str) -> DataFrame:
    """Every raw budget row, cleaned, with a dense id in file/row order.

    No filter and no deduplication: repeated rows and all file versions stay.
    """
    numbered = dense_ids(clean_budget(rows), id_col)
    return numbered.select(id_col, "cod_universidad", "anio", *BUDGET_TEXTS, *BUDGET_AMOUNTS, "src_file")


def load_expenses(rows: DataFrame) -> DataFrame:
    return load_budget(rows, "id_gasto")


def load_revenues(rows: DataFrame) -> DataFrame:
    return load_budget(rows, "id_ingreso")


def clean_calls(rows: DataFrame) -> DataFrame:
    """Call rows with the cleaned key, lineage kept."""
    return rows.select(
        clean_text("cod_convocatoria").alias("cod_convocatoria"),
        clean_code("cod_universidad").alias("cod_universidad"),
        clean_text("nombre_convocatoria").alias("nombre_convocatoria"),
        parse_compact_date("fecha_inicio_solicitudes").alias("fecha_inicio_solicitudes"),
        parse_compact_date("fecha_fin_solicitudes").alias("fecha_fin_solicitudes"),
        clean_text("des_categoria").alias("des_categoria"),
        "src_file", "src_row",
    )


def load_calls(rows: DataFrame, with_lineage: bool = False) -> DataFrame:
    """First row per stripped call code ('' is a valid code), by file then row."""
    first = keep_first(clean_calls(rows), ["cod_convocatoria"])
    cols = ["cod_convocatoria", "cod_universidad", "nombre_convocatoria", "fecha_inicio_solicitudes",
            "fecha_fin_solicitudes", "des_categoria"]
    return first.select(*cols, *(["src_file", "src_row"] if with_lineage else []))


def tag_grants(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Grant rows tagged with their rejection reason (NULL when kept)."""
    grants = rows.select(
        clean_code("cod_universidad").alias("cod_universidad"),
        clean_text("cod_convocatoria_ayuda").alias("cod_convocatoria_ayuda"),
        parse_eu_amount("cuantia_total").alias("cuantia_total"),
        "src_file", "src_row",
    )
    return tag_foreign_key(grants, "cod_convocatoria_ayuda", calls, "cod_convocatoria")


def load_grants(rows: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept grants with dense ids, rejected rows with src_file, src_row, reason)."""
    tagged = tag_grants(rows, calls)
    kept = dense_ids(tagged.where(F.col("reason").isNull()), "id_ayuda").select(
        "id_ayuda", "cod_universidad", "cod_convocatoria_ayuda", "cuantia_total",
        F.lit(None).cast("date").alias("fecha_concesion"))
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "src_file", "src_row", "cod_convocatoria_ayuda", "reason")
    return kept, rejected


def owner_tenders(rows: DataFrame, owner_nif: str) -> DataFrame:
    """Raw tender rows whose stripped contracting tax id equals the owner's."""
    return rows.where(strip_ws(F.col("nif_oc")) == F.lit(owner_nif))


def type_tenders(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed tender columns from raw tender rows."""
    return raw.select(
        parse_digit_int("identificador", "bigint").alias("identificador"),
        strip_ws(F.col("nif_oc")).alias("nif_oc"),
        parse_iso_timestamp("primera_publicacion").alias("primera_publicacion"),
        *[parse_eu_amount(c).alias(c) for c in TENDER_AMOUNTS],
        *[clean_text(c).alias(c) for c in TENDER_TEXTS],
        F.lit(None).cast("array<float>").alias("embedding"),
        *(["src_file", "src_row"] if keep_lineage else []),
    )


def load_tenders(rows: DataFrame, owner_nif: str, keep_lineage: bool = False) -> DataFrame:
    """Owner tenders, first row per raw identificador (as written), typed."""
    first = keep_first(owner_tenders(rows, owner_nif), ["identificador"])
    return type_tenders(first, keep_lineage)


def owner_tag(owner_iri: str) -> str:
    """Short lower-case name of the owner, as its node's IRI gives it."""
    return owner_iri[len(config.UNI):].rsplit("-", 1)[0].lower()
