"""Finance reports over the loaded tables.

Every report aggregates before it joins, so no join multiplies rows, and
every top-k has a total order (explicit NULL placement and tie-breakers).
"""

from __future__ import annotations

import math
from decimal import Decimal

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicspark import config
from civicspark.functions.numbers import parse_eu_amount, parse_plain_amount
from civicspark.functions.text import clean_text

MONEY_SUM = "decimal(29,2)"


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per loaded table, largest first, ties by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("registros")).select(F.lit(name).alias("tabla"), "registros")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy(F.desc("registros"), "tabla")


def totals_by_year(budget: DataFrame, total_name: str) -> DataFrame:
    """Sum of credito_total per non-NULL year, in year order."""
    return (budget.where(F.col("anio").isNotNull()).groupBy("anio")
            .agg(F.sum("credito_total").alias(total_name)).orderBy("anio"))


def budget_by_year(expenses: DataFrame, revenues: DataFrame) -> DataFrame:
    """Expense and revenue totals side by side; absent or NULL totals are 0.

    Each side is aggregated first, so the full outer join is one row per
    year on each side.
    """
    g = totals_by_year(expenses, "total_gastos")
    i = totals_by_year(revenues, "total_ingresos")
    zero = F.lit(0).cast(MONEY_SUM)
    return (g.join(i, "anio", "full")
            .select("anio", F.coalesce("total_gastos", zero).alias("total_gastos"),
                    F.coalesce("total_ingresos", zero).alias("total_ingresos"))
            .orderBy("anio"))


def budget_balance(expenses: DataFrame, revenues: DataFrame, inflate_by_join: bool = False) -> DataFrame:
    """Revenue minus expense per year, each side summed on its own.

    With `inflate_by_join` the result reproduces a row-level join on year:
    each side's sum multiplied by the other side's row count in that year,
    computed from the aggregates (the row-level join itself is never built).
    """
    if not inflate_by_join:
        both = budget_by_year(expenses, revenues)
        return both.withColumn("balance", F.col("total_ingresos") - F.col("total_gastos")).orderBy("anio")

    def side(df, name):
        return (df.where(F.col("anio").isNotNull()).groupBy("anio")
                .agg(F.sum("credito_total").alias(name), F.count(F.lit(1)).alias(name + "_n")))

    g, i = side(expenses, "g"), side(revenues, "i")
    both = g.join(i, "anio", "inner")
    zero = F.lit(0).cast(MONEY_SUM)
    tg = F.coalesce(F.col("g") * F.col("i_n"), zero).cast("decimal(38,2)")
    ti = F.coalesce(F.col("i") * F.col("g_n"), zero).cast("decimal(38,2)")
    return both.select("anio", tg.alias("total_gastos"), ti.alias("total_ingresos"),
                       (ti - tg).alias("balance")).orderBy("anio")


def balance_by_institution(expenses: DataFrame, revenues: DataFrame) -> DataFrame:
    """Revenue minus expense per (institution, year), sides summed first."""
    def side(df, name):
        return (df.where(F.col("anio").isNotNull()).groupBy("cod_universidad", "anio")
                .agg(F.sum("credito_total").alias(name)))

    zero = F.lit(0).cast(MONEY_SUM)
    joined = side(expenses, "g").join(side(revenues, "i"), ["cod_universidad", "anio"], "full")
    tg, ti = F.coalesce("g", zero), F.coalesce("i", zero)
    return joined.select("cod_universidad", "anio", tg.alias("total_gastos"), ti.alias("total_ingresos"),
                         (ti - tg).alias("balance"))


def counting_files(rows: DataFrame) -> DataFrame:
    """(editor, ejercicio, src_file): the file that counts for each publisher
    and fiscal year.

    Both are read from the file name. A closing budget counts before a modified
    one, that before an initial one, and among several the largest name.
    """
    escaped = F.replace(F.col("src_file"), F.lit("+"), F.lit("%2B"))  # a plus sign stands for itself
    name = F.lower(F.coalesce(F.try_url_decode(escaped), F.col("src_file")))
    rank = F.when(name.contains("cierre"), 3).when(name.contains("modificado"), 2).when(name.contains("inicial"), 1)
    return (
        rows.where(F.col("src_file").isNotNull()).select("src_file").distinct()
        .groupBy(F.regexp_extract(name, "^([^-_]*)", 1).alias("editor"),
                 F.coalesce(F.nullif(F.regexp_extract(name, "([0-9]{4})", 1), F.lit("")), F.lit("2023")).alias("ejercicio"))
        .agg(F.max(F.struct(F.coalesce(rank, F.lit(0)).alias("rank"), "src_file")).alias("best"))
        .select("editor", "ejercicio", F.col("best.src_file").alias("src_file")))


def version_totals(rows: DataFrame) -> DataFrame:
    """(editor, ejercicio, fichero, total): the file that counts for each
    publisher and fiscal year, and the sum of its totals. Rows that repeat a
    file's row number count once."""
    chosen = counting_files(rows)
    totals = (
        rows.select("src_file", "src_row", parse_eu_amount("credito_total").alias("amount"))
        .join(chosen.select("src_file"), "src_file", "left_semi")
        .groupBy("src_file", "src_row").agg(F.max("amount").alias("amount"))
        .groupBy("src_file").agg(F.sum("amount").alias("total")))
    return chosen.join(totals, "src_file").select(
        "editor", "ejercicio", F.col("src_file").alias("fichero"), F.col("total").cast(MONEY_SUM).alias("total"))


def balance_single_version(expense_rows: DataFrame, revenue_rows: DataFrame) -> DataFrame:
    """Revenue minus expense per publisher and fiscal year, from one file a side."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return version_totals(rows).withColumnsRenamed({"fichero": f"fichero_{name}", "total": f"total_{name}"})

    zero = F.lit(0).cast(MONEY_SUM)
    spent, earned = F.coalesce("total_gastos", zero), F.coalesce("total_ingresos", zero)
    return side(expense_rows, "gastos").join(side(revenue_rows, "ingresos"), ["editor", "ejercicio"], "full").select(
        "editor", "ejercicio", "fichero_gastos", "fichero_ingresos", spent.alias("total_gastos"),
        earned.alias("total_ingresos"), (earned - spent).alias("balance"))


def changes_by_chapter(lines: DataFrame) -> DataFrame:
    """How far each chapter moved during its fiscal year, from the one file that
    counts for each publisher and year.

    `lines` are cleaned budget lines of one side; those that repeat a file's row
    number count once. `variacion` is the change in percent of the initial
    credit, and `descuadradas` counts lines whose total isn't the sum of the
    initial credit and the modifications.
    """
    amounts = ("credito_inicial", "modificaciones", "credito_total")
    once = lines.groupBy("src_file", "src_row").agg(F.min(F.struct("des_capitulo", *amounts)).alias("line")).select("src_file", "line.*")
    off = F.col("credito_total") != F.col("credito_inicial") + F.col("modificaciones")
    sums = once.join(counting_files(lines), "src_file").groupBy("editor", "ejercicio", "des_capitulo").agg(
        F.count(F.lit(1)).alias("partidas"), *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in amounts],
        F.count_if(off).alias("descuadradas"))
    first = F.col("credito_inicial")
    change = F.when(first != 0, 100 * (F.col("credito_total") - first).cast("double") / first.cast("double"))
    return sums.select("editor", "ejercicio", "des_capitulo", "partidas", *amounts, change.alias("variacion"), "descuadradas")


def top_chapters(expenses: DataFrame, k: int = 10) -> DataFrame:
    """Top chapters by summed total (NULL totals first), also in millions."""
    agg = (expenses.where(F.col("des_capitulo") != "").groupBy("des_capitulo")
           .agg(F.sum("credito_total").alias("total")))
    return (agg.orderBy(F.desc_nulls_first("total"), "des_capitulo").limit(k)
            .select("des_capitulo", "total", (F.col("total").cast("double") / 1e6).alias("total_millones")))


def first_years_summary(expenses: DataFrame, years: int | None = 5) -> DataFrame:
    """Row count and total per year for the earliest years."""
    agg = (expenses.where(F.col("anio").isNotNull()).groupBy("anio")
           .agg(F.count(F.lit(1)).alias("registros"), F.sum("credito_total").alias("total")))
    agg = agg.orderBy("anio")
    return agg.limit(years) if years else agg


def grants_with_calls(grants: DataFrame, calls: DataFrame) -> DataFrame:
    """Kept grants joined to their (unique) call."""
    c = calls.withColumnRenamed("cod_universidad", "call_cod_universidad")
    return grants.join(c, grants["cod_convocatoria_ayuda"] == c["cod_convocatoria"], "inner")


def grants_by_category(grants: DataFrame, calls: DataFrame) -> DataFrame:
    """Count (NULL amounts included), sum, mean and max per non-empty category."""
    j = grants_with_calls(grants, calls).where(F.col("des_categoria") != "")
    agg = j.groupBy("des_categoria").agg(
        F.count(F.lit(1)).alias("num_ayudas"), F.sum("cuantia_total").alias("total_cuantia"),
        F.avg("cuantia_total").alias("media_cuantia"), F.max("cuantia_total").alias("max_cuantia"))
    return agg.orderBy(F.desc_nulls_first("total_cuantia"), "des_categoria")


def top_grants(grants: DataFrame, calls: DataFrame, k: int = 10) -> DataFrame:
    j = grants_with_calls(grants, calls).where(F.col("cuantia_total").isNotNull())
    return (j.orderBy(F.desc("cuantia_total"), "id_ayuda").limit(k)
            .select("id_ayuda", "nombre_convocatoria", "des_categoria", "cuantia_total",
                    "fecha_inicio_solicitudes", "fecha_fin_solicitudes"))


def call_grant_coverage(calls: DataFrame, grants: DataFrame) -> DataFrame:
    """Every call with its kept grants' count, total and maximum (0 / NULL if none).

    Grants are aggregated per call code before the join, so a call that
    draws most grants is reduced map-side instead of skewing a join.
    """
    per_call = grants.groupBy("cod_convocatoria_ayuda").agg(
        F.count(F.lit(1)).alias("num_ayudas"), F.sum("cuantia_total").alias("total_cuantia"),
        F.max("cuantia_total").alias("max_cuantia"))
    j = calls.join(per_call, calls["cod_convocatoria"] == per_call["cod_convocatoria_ayuda"], "left")
    return j.select("cod_convocatoria", "des_categoria",
                    F.coalesce("num_ayudas", F.lit(0).cast("bigint")).alias("num_ayudas"),
                    "total_cuantia", "max_cuantia")


def positive_amounts(grants: DataFrame) -> DataFrame:
    return grants.where(F.col("cuantia_total") > 0).select("cuantia_total")


def grant_histogram(grants: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of positive amounts, decided exactly in cents.

    The min and max are one-row scalar subqueries; each amount's bin is an
    integer division on cents, so edge values never fall on the wrong side.
    Empty bins are produced by a right join from the bin range.
    """
    amounts = positive_amounts(grants)
    stats = amounts.agg(F.min("cuantia_total").alias("lo"), F.max("cuantia_total").alias("hi"))
    lo_s = stats.select("lo").scalar()
    hi_s = stats.select("hi").scalar()
    lo0 = F.when(lo_s == hi_s, lo_s - F.lit(Decimal("0.5"))).otherwise(lo_s)
    hi0 = F.when(lo_s == hi_s, hi_s + F.lit(Decimal("0.5"))).otherwise(hi_s)

    def cents(c):
        return (c * 100).cast("decimal(38,0)")

    scaled = amounts.select(((cents(F.col("cuantia_total")) - cents(lo0)) * bins).alias("_num"),
                            (cents(hi0) - cents(lo0)).alias("_den"))
    binned = scaled.select(F.least(F.expr("_num div _den").cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = grants.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (hi0.cast("double") - lo0.cast("double")) / bins
    has_rows = amounts.select(F.count(F.lit(1))).scalar() > 0
    out = all_bins.join(counts, "bin", "left").where(has_rows)
    return out.select(
        "bin",
        (lo0.cast("double") + (F.col("bin") - 1) * width).alias("lo"),
        (lo0.cast("double") + F.col("bin") * width).alias("hi"),
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
    ).orderBy("bin")


def order_statistics(values: DataFrame, places: Sequence[int], steps: int = 4096) -> list[int]:
    """The values at the given places, from 0, if the table were sorted.

    `values` has one column of whole numbers, `value`, without nulls, and is
    read a few times. Each round counts the values in `steps` parts of the range
    that still holds a place, and goes on with the part that does, so no task or
    driver sees more than these counts.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    held = [(low, high, place) for place in places]
    while any(low < high for low, high, _ in held):
        ranges = sorted({(low, high) for low, high, _ in held if low < high})
        widths = [(high - low) // steps + 1 for low, high in ranges]
        inside = [F.when(F.col("value").between(low, high), F.struct(
            F.lit(i).alias("range"), F.call_function("div", F.col("value") - low, F.lit(width)).alias("part")))
            for i, ((low, high), width) in enumerate(zip(ranges, widths))]
        counts = {tuple(r["cell"]): r["count"] for r in values.select(F.explode(F.array(*inside)).alias("cell")).where(
            "cell is not null").groupBy("cell").count().collect()}
        for n, (low, high, place) in enumerate(held):
            if low < high:
                i, part = ranges.index((low, high)), 0
                while place >= counts.get((i, part), 0):
                    place -= counts.get((i, part), 0)
                    part += 1
                low += part * widths[i]
                held[n] = (low, min(high, low + widths[i] - 1), place)
    return [low for low, _, _ in held]


def exact_quartiles(amounts: DataFrame) -> list[float | None]:
    """Quartiles of positive amounts of money, between neighbouring ones."""
    cents = amounts.select((F.col("cuantia_total") * 100).cast("bigint").alias("value")).checkpoint()
    n = cents.count()
    places = [p * (n - 1) for p in (0.25, 0.5, 0.75)]
    if not n:
        return [None] * len(places)
    found = order_statistics(cents, [f(p) for p in places for f in (math.floor, math.ceil)])
    return [(below + (above - below) * (p - math.floor(p))) / 100 for p, below, above in zip(places, found[::2], found[1::2])]


def grant_describe(grants: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of positive amounts.

    Exact quartiles interpolate between order statistics. With `approximate`,
    `percentile_approx` keeps a bounded sketch whose rank error is
    1/accuracy of the count.
    """
    x = F.col("cuantia_total").cast("double")
    if approximate:
        qs = F.percentile_approx(F.col("cuantia_total"), [0.25, 0.5, 0.75], accuracy)
    else:
        qs = F.array(*[F.lit(q).cast("double") for q in exact_quartiles(positive_amounts(grants))])
    agg = positive_amounts(grants).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), qs.alias("q"), F.max(x).alias("max"))
    return agg.select("n", "mean", "std", "min", *[F.col("q")[i].cast("double").alias(name) for i, name in
                                                   enumerate(("q25", "q50", "q75"))], "max")


AWARDED = "importe_adjudicacion_sin_impuestos_licitacion_o_lote"
BASE = "presupuesto_base_sin_impuestos_licitacion_o_lote"


def top_tenders(tenders: DataFrame, k: int = 10) -> DataFrame:
    t = tenders.where(F.col(AWARDED).isNotNull())
    return (t.orderBy(F.desc(AWARDED), "identificador", "objeto_licitacion_o_lote").limit(k)
            .select("identificador", "objeto_licitacion_o_lote", F.col(BASE).alias("presupuesto_base"),
                    F.col(AWARDED).alias("importe_adjudicacion"), "resultado_licitacion_o_lote",
                    "primera_publicacion"))


def tenders_by_result(tenders: DataFrame) -> DataFrame:
    """Count, awarded sum and share (rounded half up to one decimal) per result.

    The share is exact integer arithmetic over the per-result counts; the
    overall count is a window over that small aggregate.
    """
    agg = tenders.groupBy("resultado_licitacion_o_lote").agg(
        F.count(F.lit(1)).alias("num_licitaciones"), F.sum(AWARDED).alias("total_adjudicado"))
    total = F.sum("num_licitaciones").over(Window.partitionBy())
    share = F.floor((F.col("num_licitaciones") * 2000 + total) / (total * 2)) / 10.0
    return (agg.withColumn("share", share.cast("double"))
            .orderBy(F.desc("num_licitaciones"), "resultado_licitacion_o_lote"))


def tenders_by_year(tenders: DataFrame) -> DataFrame:
    t = tenders.where(F.col("primera_publicacion").isNotNull())
    return (t.groupBy(F.year("primera_publicacion").alias("anio"))
            .agg(F.count(F.lit(1)).alias("num_licitaciones"), F.sum(AWARDED).alias("total_adjudicado"))
            .orderBy("anio"))


def tender_keyword_search(tenders: DataFrame, keywords: Sequence[str] = config.TENDER_KEYWORDS,
                          k: int = 10) -> DataFrame:
    """Owner tenders whose lower-cased subject contains any keyword."""
    subject = F.lower(F.col("objeto_licitacion_o_lote"))
    hit = reduce(lambda a, b: a | b, [subject.contains(F.lit(w.lower())) for w in keywords])
    return (tenders.where(hit)
            .orderBy(F.desc_nulls_last(AWARDED), "identificador", "objeto_licitacion_o_lote").limit(k)
            .select("identificador", "objeto_licitacion_o_lote", F.col(AWARDED).alias("importe_adjudicacion"),
                    "resultado_licitacion_o_lote", "primera_publicacion"))


def executive_summary(counts: DataFrame, by_year: DataFrame, by_category: DataFrame,
                      by_result: DataFrame) -> DataFrame:
    """One row built from four small aggregates, each reduced to one row and
    combined positionally (every part has exactly one row)."""
    d38 = "decimal(38,2)"
    a = counts.agg(F.sum("registros").cast("bigint").alias("total_registros"))
    b = by_year.agg(
        F.min("anio").alias("primer_anio"), F.max("anio").alias("ultimo_anio"),
        F.sum("total_gastos").cast(d38).alias("total_gastos"),
        F.sum("total_ingresos").cast(d38).alias("total_ingresos"))
    c = by_category.agg(F.sum("num_ayudas").cast("bigint").alias("num_ayudas"),
                        F.sum("total_cuantia").cast(d38).alias("total_ayudas"))
    d = by_result.agg(F.sum("num_licitaciones").cast("bigint").alias("num_licitaciones"),
                      F.coalesce(F.sum("total_adjudicado"), F.lit(0)).cast(d38).alias("total_adjudicado"))
    one = a.select(
        "total_registros",
        b.select("primer_anio").scalar().alias("primer_anio"),
        b.select("ultimo_anio").scalar().alias("ultimo_anio"),
        b.select("total_gastos").scalar().alias("total_gastos"),
        b.select("total_ingresos").scalar().alias("total_ingresos"),
        c.select("num_ayudas").scalar().alias("num_ayudas"),
        c.select("total_ayudas").scalar().alias("total_ayudas"),
        d.select("num_licitaciones").scalar().alias("num_licitaciones"),
        d.select("total_adjudicado").scalar().alias("total_adjudicado"),
    )
    zero = F.lit(0)
    return one.select(
        "total_registros", "primer_anio", "ultimo_anio",
        (F.col("ultimo_anio") - F.col("primer_anio") + 1).alias("anios"),
        "total_gastos", "total_ingresos",
        (F.coalesce("total_ingresos", zero) - F.coalesce("total_gastos", zero)).cast(d38).alias("balance"),
        F.coalesce("num_ayudas", zero.cast("bigint")).alias("num_ayudas"), "total_ayudas",
        F.try_divide(F.col("total_ayudas").cast("double"), F.col("num_ayudas").cast("double")).alias("media_ayuda"),
        F.coalesce("num_licitaciones", zero.cast("bigint")).alias("num_licitaciones"), "total_adjudicado",
    )


def top_awardees(tender_rows: DataFrame, k: int = 10) -> DataFrame:
    """Awardees with the most tender money over every raw lot row.

    A partial aggregation per awardee; the blank awardee (about a sixth of
    lots) is reduced map-side like any other key.
    """
    amount = F.coalesce(parse_plain_amount(AWARDED, "decimal(38,10)"),
                        parse_eu_amount(AWARDED).cast("decimal(38,10)"))
    agg = (tender_rows.select(clean_text("identificador_adjudicatario_de_la_licitacion_o_lote").alias("awardee"),
                              amount.alias("amount"))
           .groupBy("awardee")
           .agg(F.count(F.lit(1)).alias("num_lotes"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,10)").alias("total_adjudicado")))
    return agg.orderBy(F.desc("total_adjudicado"), "awardee").limit(k)


def duplicate_budget_files(expenses: DataFrame, revenues: DataFrame) -> DataFrame:
    """Institution-years whose lines come from two or more files.

    Distinct files are counted from a (group, file) pre-aggregate, so the
    count needs no per-group set of file names.
    """
    def side(df, name):
        per_file = (df.where(F.col("anio").isNotNull())
                    .groupBy("cod_universidad", "anio", "src_file")
                    .agg(F.count(F.lit(1)).alias("r"), F.sum("credito_total").alias("t")))
        return (per_file.groupBy("cod_universidad", "anio")
                .agg(F.count(F.lit(1)).alias("num_files"), F.sum("r").alias("registros"),
                     F.sum("t").cast(MONEY_SUM).alias("total"))
                .where("num_files >= 2").select(F.lit(name).alias("side"), "*"))

    return side(expenses, "gastos").unionByName(side(revenues, "ingresos"))
