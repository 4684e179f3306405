"""Relational jobs: each takes (spark, source folder) and returns a DataFrame.

The source folder holds the raw tables as `{name}.parquet`: institutions,
expense_rows, revenue_rows, call_rows, grant_rows and tender_rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import config
from civicspark.functions.dates import parse_compact_date, parse_iso_timestamp
from civicspark.functions.numbers import (parse_digit_int, parse_eu_amount, parse_plain_amount,
                                          parse_plain_id)
from civicspark.functions.text import clean_code, clean_text, combine_text, slug, split_first_line
from civicspark.operators import loads, merge, quality, reports
from civicspark.operators.rows import first_half_files, keep_first
from civicspark.session import new_output_dir, read_table
from civicspark.sources import tables as sink


# DuckDB SQL over the raw tables stating what the budget reports return;
# tests compare the Spark jobs with it. WS is the outer white space class.
_WS = r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _budget_lines_sql(table: str, name: str) -> str:
    """CTEs ending in `name`(anio, des_capitulo, credito_total): the budget
    lines of `table` read as the loads read them."""
    return f"""
{name}_raw AS (
  SELECT regexp_replace(anio, '[^0-9]', '', 'g') AS y,
         regexp_replace(coalesce(des_capitulo, ''), '^{_WS}+|{_WS}+$', '', 'g') AS des_capitulo,
         regexp_replace(credito_total, '^{_WS}+|{_WS}+$', '', 'g') AS s
  FROM {table}),
{name}_typed AS (
  SELECT CASE WHEN y <> '' THEN TRY_CAST(y AS INTEGER) END AS anio, des_capitulo, s,
         replace(replace(s, '.', ''), ',', '.') AS r
  FROM {name}_raw),
{name} AS (
  SELECT anio, des_capitulo,
         CASE WHEN s IS NULL OR s = '' OR upper(s) IN ('NA', 'NULL') THEN NULL
              WHEN regexp_full_match(r, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(r AS DECIMAL(19,2)) END AS credito_total
  FROM {name}_typed)"""


_EXPENSES = "WITH" + _budget_lines_sql("expense_rows", "lines")

EXPENSES_BY_YEAR_SQL = _EXPENSES + """
SELECT anio, CAST(sum(credito_total) AS DECIMAL(29,2)) AS total_gastos
FROM lines WHERE anio IS NOT NULL GROUP BY anio ORDER BY anio"""

REVENUES_BY_YEAR_SQL = "WITH" + _budget_lines_sql("revenue_rows", "lines") + """
SELECT anio, CAST(sum(credito_total) AS DECIMAL(29,2)) AS total_ingresos
FROM lines WHERE anio IS NOT NULL GROUP BY anio ORDER BY anio"""

TOP_CHAPTERS_SQL = _EXPENSES + """,
totals AS (
  SELECT des_capitulo, CAST(sum(credito_total) AS DECIMAL(29,2)) AS total
  FROM lines WHERE des_capitulo <> '' GROUP BY des_capitulo)
SELECT des_capitulo, total, CAST(total AS DOUBLE) / 1000000 AS total_millones
FROM totals ORDER BY total DESC NULLS FIRST, des_capitulo LIMIT 10"""

FIRST_YEARS_SUMMARY_SQL = _EXPENSES + """
SELECT anio, count(*) AS registros, CAST(sum(credito_total) AS DECIMAL(29,2)) AS total
FROM lines WHERE anio IS NOT NULL GROUP BY anio ORDER BY anio LIMIT 5"""

# Each side summed on its own per year, then joined: a year present on
# either side, 0 where a side is absent or all NULL.
_BOTH_SIDES = ("WITH" + _budget_lines_sql("expense_rows", "expense_lines") + ","
               + _budget_lines_sql("revenue_rows", "revenue_lines") + """,
g AS (SELECT anio, sum(credito_total) AS t FROM expense_lines WHERE anio IS NOT NULL GROUP BY anio),
i AS (SELECT anio, sum(credito_total) AS t FROM revenue_lines WHERE anio IS NOT NULL GROUP BY anio),
both_sides AS (
  SELECT coalesce(g.anio, i.anio) AS anio,
         CAST(coalesce(g.t, 0) AS DECIMAL(29,2)) AS total_gastos,
         CAST(coalesce(i.t, 0) AS DECIMAL(29,2)) AS total_ingresos
  FROM g FULL OUTER JOIN i ON g.anio = i.anio)""")

BUDGET_BY_YEAR_SQL = _BOTH_SIDES + """
SELECT anio, total_gastos, total_ingresos FROM both_sides ORDER BY anio"""

BUDGET_BALANCE_SQL = _BOTH_SIDES + """
SELECT anio, total_gastos, total_ingresos,
       CAST(total_ingresos - total_gastos AS DECIMAL(30,2)) AS balance
FROM both_sides ORDER BY anio"""

class Inputs:
    """Lazy access to the raw tables of one source folder and the loads
    built from them (each built once per job)."""

    def __init__(self, spark: SparkSession, source: str, owner_code: str = config.OWNER_CODE,
                 owner_nif: str | None = None):
        self.spark, self.source, self.owner_code = spark, source, owner_code
        self._owner_nif = owner_nif
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]

    @property
    def owner_nif(self) -> str:
        if self._owner_nif is None:
            self._owner_nif = loads.owner_tax_id(self.raw("institutions"), self.owner_code) or ""
        return self._owner_nif

    def institutions(self) -> DataFrame:
        return loads.load_institutions(self.spark, self.raw("institutions"))

    def expenses(self) -> DataFrame:
        return loads.load_expenses(self.raw("expense_rows"))

    def revenues(self) -> DataFrame:
        return loads.load_revenues(self.raw("revenue_rows"))

    def expense_lines(self) -> DataFrame:
        """Every cleaned expense row without ids: what the loaded table holds,
        minus the numbering, which sums and counts never need."""
        return loads.clean_budget(self.raw("expense_rows"))

    def revenue_lines(self) -> DataFrame:
        return loads.clean_budget(self.raw("revenue_rows"))

    def calls(self) -> DataFrame:
        return loads.load_calls(self.raw("call_rows"))

    def grants(self) -> DataFrame:
        return loads.load_grants(self.raw("grant_rows"), self.calls())[0]

    def rejected_grants(self) -> DataFrame:
        return loads.load_grants(self.raw("grant_rows"), self.calls())[1]

    def grant_lines(self) -> DataFrame:
        """The kept grants without ids (same rows as `grants()`)."""
        return loads.tag_grants(self.raw("grant_rows"), self.calls()).where(F.col("reason").isNull())

    def tenders(self) -> DataFrame:
        return loads.load_tenders(self.raw("tender_rows"), self.owner_nif)

    def six_tables(self) -> dict[str, DataFrame]:
        return {"UNIVERSIDAD": self.institutions(), "PRESUPUESTO_GASTOS": self.expenses(),
                "PRESUPUESTO_INGRESOS": self.revenues(), "CONVOCATORIA_AYUDA": self.calls(),
                "AYUDA": self.grants(), "LICITACION": self.tenders()}

    def six_counted(self) -> dict[str, DataFrame]:
        """The six tables as far as counting their rows needs: the same rows
        without the dense-id numbering."""
        return {**self.six_tables(), "PRESUPUESTO_GASTOS": self.expense_lines(),
                "PRESUPUESTO_INGRESOS": self.revenue_lines(), "AYUDA": self.grant_lines()}


# Column cleaning jobs -------------------------------------------------------

def clean_text_and_codes(spark, source):
    rows = read_table(spark, source, "expense_rows")
    return rows.select("src_file", "src_row", clean_code("cod_universidad").alias("cod_universidad"),
                       *[clean_text(c).alias(c) for c in loads.BUDGET_TEXTS])


def parse_eu_amounts(spark, source):
    rows = read_table(spark, source, "expense_rows")
    return rows.select("src_file", "src_row", *[parse_eu_amount(c).alias(c) for c in loads.BUDGET_AMOUNTS])


def parse_plain_numbers(spark, source):
    rows = read_table(spark, source, "tender_rows")
    return rows.select("src_file", "src_row",
                       parse_plain_amount(loads.BASE_COL).alias("presupuesto"),
                       parse_plain_amount(loads.AWARDED_COL).alias("importe"),
                       parse_plain_id("identificador").alias("ident"))


def parse_digit_ints(spark, source):
    rows = read_table(spark, source, "expense_rows")
    return rows.select("src_file", "src_row", parse_digit_int("anio").alias("anio"))


def parse_compact_dates(spark, source):
    rows = read_table(spark, source, "call_rows")
    return rows.select("src_file", "src_row",
                       parse_compact_date("fecha_inicio_solicitudes").alias("fecha_inicio_solicitudes"),
                       parse_compact_date("fecha_fin_solicitudes").alias("fecha_fin_solicitudes"))


def parse_timestamps(spark, source):
    rows = read_table(spark, source, "tender_rows")
    return rows.select("src_file", "src_row", parse_iso_timestamp("primera_publicacion").alias("primera_publicacion"))


def slug_keys(spark, source):
    rows = read_table(spark, source, "tender_rows")
    return rows.select("src_file", "src_row", slug("identificador").alias("id_slug"),
                       slug("lote").alias("lote_slug"),
                       slug("identificador_adjudicatario_de_la_licitacion_o_lote").alias("adjudicatario_slug"))


def combine_texts(spark, source):
    rows = read_table(spark, source, "tender_rows")
    return rows.select("src_file", "src_row",
                       combine_text("objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea").alias("text"))


def split_texts(spark, source):
    rows = read_table(spark, source, "doc_rows")
    subject, description = split_first_line("content")
    return rows.select("src_file", "src_row", subject.alias("objeto"), description.alias("descripcion"))


# Table loads ----------------------------------------------------------------

def load_institutions(spark, source):
    return Inputs(spark, source).institutions()


def load_expenses(spark, source):
    """Expenses table, written partitioned by year and read back."""
    df = Inputs(spark, source).expenses()
    path = new_output_dir(spark, "expenses")
    sink.write_table(df, path, ["anio"])
    return spark.read.parquet(path).select(*df.columns)


def load_revenues(spark, source):
    """Revenues table, written partitioned by year and read back."""
    df = Inputs(spark, source).revenues()
    path = new_output_dir(spark, "revenues")
    sink.write_table(df, path, ["anio"])
    return spark.read.parquet(path).select(*df.columns)


def load_calls(spark, source):
    return Inputs(spark, source).calls()


def load_grants(spark, source, rejected_out: str | None = None):
    """Grants whose call exists. The others are written to `rejected_out`, each
    with its file, row and reason."""
    inp = Inputs(spark, source)
    sink.write_table(inp.rejected_grants(), rejected_out or new_output_dir(spark, "rejected-grants"))
    return inp.grants()


def load_tenders(spark, source):
    return Inputs(spark, source).tenders()


def check_constraints(spark, source):
    return quality.check_constraints(Inputs(spark, source).six_tables())


def audit_inputs(inp: Inputs) -> DataFrame:
    call_rows = inp.raw("call_rows")
    calls_kept = keep_first(loads.clean_calls(call_rows), ["cod_convocatoria"]).select("src_file")
    grants_tagged = loads.tag_grants(inp.raw("grant_rows"), inp.calls())
    tender_rows = inp.raw("tender_rows")
    tenders_kept = keep_first(loads.owner_tenders(tender_rows, inp.owner_nif), ["identificador"]).select("src_file")
    return quality.load_audit(call_rows, calls_kept, grants_tagged, tender_rows, inp.owner_nif, tenders_kept)


def load_audit(spark, source):
    return audit_inputs(Inputs(spark, source))


def load_relational_tables(spark, source, root: str | None = None, owner_code: str = config.OWNER_CODE,
                           owner_nif: str | None = None):
    """Whole relational load, published all or nothing.

    Loads the six tables parents first, checks constraints, writes them as a
    new version (with the per-file audit and the rejected grants) and commits the version only when
    no table has a violation. Returns one row per table with its row count,
    its violations and whether the load was published.
    """
    root = root or new_output_dir(spark, "relational")
    inp = Inputs(spark, source, owner_code, owner_nif)
    tables = inp.six_tables()
    version = sink.new_version_id()
    beside = {"AUDIT": audit_inputs(inp), "REJECTED_GRANTS": inp.rejected_grants()}
    paths = sink.write_version({**tables, **beside}, root, version)
    # With its schema, a table without rows can be read as well.
    written = {name: spark.read.schema(df.schema).parquet(paths[name]) for name, df in tables.items()}
    violations = quality.check_constraints(written).groupBy("tabla").agg(F.count(F.lit(1)).alias("v"))
    counts = reports.table_counts(written).replace(quality.TABLE_NAMES, subset=["tabla"])
    status = counts.join(violations, "tabla", "left").select(
        "tabla", "registros", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violaciones"))
    rows = status.collect()
    publish = all(r["violaciones"] == 0 for r in rows)
    if publish:
        sink.commit_version(spark, root, version)
    return spark.createDataFrame([(r["tabla"], r["registros"], r["violaciones"], publish) for r in rows],
                                 "tabla string, registros bigint, violaciones bigint, publicado boolean")


# Reports --------------------------------------------------------------------

def table_counts(spark, source):
    return reports.table_counts(Inputs(spark, source).six_counted())


def expenses_by_year(spark, source):
    return reports.totals_by_year(Inputs(spark, source).expense_lines(), "total_gastos")


def revenues_by_year(spark, source):
    return reports.totals_by_year(Inputs(spark, source).revenue_lines(), "total_ingresos")


def budget_by_year(spark, source):
    inp = Inputs(spark, source)
    return reports.budget_by_year(inp.expense_lines(), inp.revenue_lines())


def budget_balance(spark, source):
    inp = Inputs(spark, source)
    return reports.budget_balance(inp.expense_lines(), inp.revenue_lines())


def balance_by_institution(spark, source):
    inp = Inputs(spark, source)
    return reports.balance_by_institution(inp.expense_lines(), inp.revenue_lines())


def budget_balance_single_version(spark, source):
    inp = Inputs(spark, source)
    return reports.balance_single_version(inp.raw("expense_rows"), inp.raw("revenue_rows"))


def budget_changes_by_chapter(spark, source):
    """Initial credit, modifications and total credit of every chapter, side by side."""
    inp = Inputs(spark, source)
    spent, earned = (reports.changes_by_chapter(lines).select(F.lit(side).alias("lado"), "*")
                     for side, lines in (("gastos", inp.expense_lines()), ("ingresos", inp.revenue_lines())))
    return spent.union(earned)


def top_chapters(spark, source):
    return reports.top_chapters(Inputs(spark, source).expense_lines())


def first_years_summary(spark, source):
    return reports.first_years_summary(Inputs(spark, source).expense_lines())


def grants_by_category(spark, source):
    inp = Inputs(spark, source)
    return reports.grants_by_category(inp.grant_lines(), inp.calls())


def top_grants(spark, source):
    inp = Inputs(spark, source)
    return reports.top_grants(inp.grants(), inp.calls())


def call_grant_coverage(spark, source):
    inp = Inputs(spark, source)
    return reports.call_grant_coverage(inp.calls(), inp.grant_lines())


def grant_histogram(spark, source):
    return reports.grant_histogram(Inputs(spark, source).grant_lines())


def grant_describe(spark, source):
    return reports.grant_describe(Inputs(spark, source).grant_lines())


def grant_describe_approx(spark, source):
    return reports.grant_describe(Inputs(spark, source).grant_lines(), approximate=True)


def top_tenders(spark, source):
    return reports.top_tenders(Inputs(spark, source).tenders())


def tenders_by_result(spark, source):
    return reports.tenders_by_result(Inputs(spark, source).tenders())


def tenders_by_year(spark, source):
    return reports.tenders_by_year(Inputs(spark, source).tenders())


def tender_keyword_search(spark, source):
    return reports.tender_keyword_search(Inputs(spark, source).tenders())


def executive_summary(spark, source):
    inp = Inputs(spark, source)
    return reports.executive_summary(
        reports.table_counts(inp.six_counted()),
        reports.budget_by_year(inp.expense_lines(), inp.revenue_lines()),
        reports.grants_by_category(inp.grant_lines(), inp.calls()),
        reports.tenders_by_result(inp.tenders()))


def top_awardees(spark, source):
    return reports.top_awardees(read_table(spark, source, "tender_rows"))


def duplicate_budget_files(spark, source):
    inp = Inputs(spark, source)
    return reports.duplicate_budget_files(clean_budget_with_file(inp.raw("expense_rows")),
                                          clean_budget_with_file(inp.raw("revenue_rows")))


def clean_budget_with_file(rows: DataFrame) -> DataFrame:
    return loads.clean_budget(rows)


def tender_insert_ignore(spark, source, stored_root: str | None = None):
    """Merge later tender files into a stored table, keeping stored rows.

    The stored table is the load of the first half of tender files (by
    name); the incoming rows are the load of the rest. Only incoming rows
    with a new, non-NULL identificador are appended (the first by file and
    row when several share one); stored rows are never rewritten.
    """
    inp = Inputs(spark, source)
    rows = inp.raw("tender_rows")
    first = first_half_files(rows)
    stored = loads.load_tenders(rows.join(first, "src_file", "left_semi"), inp.owner_nif)
    root = stored_root or new_output_dir(spark, "tenders")
    sink.write_table(stored, root)
    incoming = loads.load_tenders(rows.join(first, "src_file", "left_anti"), inp.owner_nif, keep_lineage=True)
    merge.insert_ignore(spark, root, incoming, "identificador")
    return spark.read.parquet(root).select(
        "identificador", "nif_oc", "primera_publicacion", loads.AWARDED_COL, "objeto_licitacion_o_lote")
