"""Map raw rows, the institution register and the file catalog to triples.

A triple table has the columns s, p, o, o_kind ('iri', 'bnode' or
'literal'), o_datatype, o_lang and o_num (the exact value of numeric
literals). Each mapping builds, per input row, an array of triple structs
(NULL for triples that do not apply) and explodes it with `inline`. What
several triples of a row need is a column of its own, computed once. Budget
lines are first brought together by the subject that they describe. The set
union of all mappings is the graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import config as C
from civicspark.functions.iri import dbpedia_iri, wikidata_iri
from civicspark.functions.numbers import parse_plain_amount
from civicspark.functions.text import clean_code, clean_text, slug, strip_leading_zeros, strip_ws

TRIPLE_COLUMNS = ("s", "p", "o", "o_kind", "o_datatype", "o_lang", "o_num")
TRIPLE_KEY = TRIPLE_COLUMNS[:6]
TRIPLE_DDL = ("s string, p string, o string, o_kind string, o_datatype string, o_lang string, "
              "o_num decimal(28,10)")

TYPE = C.RDF_TYPE
MONETARY_AMOUNT = C.SCHEMA + "MonetaryAmount"
VALUE = C.SCHEMA + "value"
PROVENANCE = C.DCTERMS + "provenance"
DESCRIPTION = C.DCTERMS + "description"
XSD_DECIMAL = C.XSD + "decimal"

# Entity code used in distribution IRIs, per mapped entity.
ENTITY_CODES = {
    "tenders": "licitacion",
    "expenses": "presupuesto_gastos",
    "revenues": "presupuesto_ingresos",
    "calls": "convocatoria_ayuda",
    "grants": "ayuda",
}


def _lit(v) -> Column:
    return F.lit(v).cast("string")


def triple(s, p, o, kind: str = "literal", datatype: str | None = None, lang: str | None = None,
           num: Column | None = None, when: Column | None = None) -> Column:
    """One triple struct; NULL when `when` is false or the object is NULL."""
    s = _lit(s) if isinstance(s, str) else s
    o = _lit(o) if isinstance(o, str) else o
    t = F.struct(s.alias("s"), _lit(p).alias("p"), o.alias("o"), _lit(kind).alias("o_kind"),
                 _lit(datatype).alias("o_datatype"), _lit(lang).alias("o_lang"),
                 (num if num is not None else F.lit(None)).cast("decimal(28,10)").alias("o_num"))
    cond = o.isNotNull() if when is None else (when & o.isNotNull())
    return F.when(cond, t)


def explode_triples(df: DataFrame, structs: list[Column], keep: Sequence[str] = (),
                    lists: Sequence[Column] = ()) -> DataFrame:
    """Rows to triples: one array per row, NULL entries dropped, inlined.
    Columns of the rows named in `keep` go with each triple, and `lists` are
    further arrays of triples."""
    arr = F.array(*structs)
    if lists:
        arr = F.flatten(F.array(arr, *lists))
    return df.select(*keep, F.inline(F.filter(arr, lambda x: x.isNotNull())))


def decimal_lexical(num: Column) -> Column:
    """Canonical xsd:decimal text: no trailing zeros, at least one fraction
    digit ('1000.0', '1234.56', '-0.5')."""
    text = num.cast("string")
    trimmed = F.rtrim(text, F.lit("0"))
    full = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(num == 0, F.lit("0.0")).otherwise(full)


def blank_label(predicate: str) -> Column:
    """Deterministic blank node: hash of file, row and predicate."""
    key = F.concat_ws("|", F.col("src_file"), F.col("src_row").cast("string"), F.lit(predicate))
    return F.concat(F.lit("_:b"), F.substring(F.sha2(key, 256), 1, 32))


def with_amounts(rows: DataFrame, amounts: dict[str, str]) -> DataFrame:
    """Add a column for each of `amounts` (predicate: column of the rows): its
    exact value and blank node, NULL when the text is not a plain dot-decimal
    number."""
    parsed = rows.withColumns({f"_{c}_value": parse_plain_amount(F.col(c)) for c in amounts.values()})
    return parsed.withColumns({f"_{c}": F.when(F.col(f"_{c}_value").isNotNull(), F.struct(
        F.col(f"_{c}_value").alias("value"), blank_label(p).alias("node"))) for p, c in amounts.items()})


def amount_node(subject: Column, predicate: str, amount: Column) -> list[Column]:
    """A MonetaryAmount blank node with its exact value, linked from subject.
    Nothing is emitted when `amount`, a column of `with_amounts`, is NULL."""
    node, value = amount["node"], amount["value"]
    return [
        triple(node, TYPE, MONETARY_AMOUNT, "iri", when=node.isNotNull()),
        triple(node, VALUE, decimal_lexical(value), "literal", XSD_DECIMAL, num=value),
        triple(subject, predicate, node, "bnode"),
    ]


def fiscal_year_of(name: Column) -> Column:
    """First run of four digits in a file name, else '2023'."""
    return F.coalesce(F.nullif(F.regexp_extract(name, r"([0-9]{4})", 1), F.lit("")), F.lit("2023"))


def distribution_iri(entity: str, path: Column) -> Column:
    """The distribution of a file, by the year in its name without folders."""
    name = F.substring_index(path, "/", -1)
    return F.concat(F.lit(C.DATA + "distribucion-" + ENTITY_CODES[entity] + "-"), fiscal_year_of(name))


def raw_text(c: str) -> Column:
    """Literal text as written, NULL as ''."""
    return F.coalesce(F.col(c), F.lit(""))


# Row mappings ---------------------------------------------------------------

def tender_triples(rows: DataFrame, owner_nif: str, owner_iri: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw tender lot row (any owner) to up to 15 triples."""
    base, awarded = "presupuesto_base_sin_impuestos_licitacion_o_lote", "importe_adjudicacion_sin_impuestos_licitacion_o_lote"
    rows = with_amounts(rows, {C.SCHEMA + "estimatedCost": base, C.SCHEMA + "amount": awarded}).withColumns({
        "_lot": F.concat(F.lit(C.DATA + "licitacion-"), slug("identificador"), F.lit("-"), slug("lote")),
        "_awardee": F.concat(F.lit(C.UNI + "empresa-"), slug("identificador_adjudicatario_de_la_licitacion_o_lote"))})
    lot, awardee = F.col("_lot"), F.col("_awardee")
    is_owner = strip_ws(F.col("nif_oc")) == F.lit(owner_nif)
    structs = [
        triple(lot, TYPE, C.ONT + "Licitacion", "iri"),
        triple(lot, DESCRIPTION, raw_text("objeto_licitacion_o_lote")),
        triple(lot, C.SCHEMA + "url", F.col("link_licitacion"), "iri"),
        triple(lot, C.ONT + "financiacionEuropea", raw_text("descripcion_de_la_financiacion_europea")),
        *amount_node(lot, C.SCHEMA + "estimatedCost", F.col(f"_{base}")),
        *amount_node(lot, C.SCHEMA + "amount", F.col(f"_{awarded}")),
        triple(lot, C.SCHEMA + "tenderer", owner_iri, "iri", when=F.coalesce(is_owner, F.lit(False))),
        triple(awardee, TYPE, C.ONT + "Organizacion", "iri"),
        triple(awardee, C.SCHEMA + "name", raw_text("adjudicatario_licitacion_o_lote")),
        triple(lot, C.SCHEMA + "awardee", awardee, "iri"),
        triple(lot, PROVENANCE, distribution_iri("tenders", F.col("src_file")), "iri"),
    ]
    return explode_triples(rows, structs, keep)


def _owner_link(predicate: str, owner_code: str, owner_iri: str, subject: Column) -> Column:
    return triple(subject, predicate, owner_iri, "iri", when=clean_code("cod_universidad") == F.lit(owner_code))


def _budget_triples(rows: DataFrame, entity: str, name: str, kind: str, amounts: dict[str, str], owner_predicate: str,
                    owner_code: str, owner_iri: str, keep: Sequence[str]) -> DataFrame:
    """Distinct triples of budget lines, all amounts of a line or none.

    A subject is named by year, budget code and row number, so lines of several
    files can share one. These lines are grouped before they are mapped: there
    are far fewer lines than triples, and a group has at most one of each file.
    Lines equal in src_file and src_row are copies.
    """
    lines = with_amounts(rows, amounts)
    parsed = [F.col(f"_{c}") for c in amounts.values()]
    lines = lines.select(
        *keep, F.concat(raw_text("anio"), F.lit("-"), slug("cod_partida"), F.lit("-"), F.col("src_row").cast("string")).alias("_key"),
        F.struct(raw_text("des_capitulo").alias("chapter"), raw_text("des_articulo").alias("article"),
                 raw_text("des_concepto").alias("concept"), distribution_iri(entity, F.col("src_file")).alias("source"),
                 (clean_code("cod_universidad") == F.lit(owner_code)).alias("own")).alias("_line"),
        F.when(reduce(Column.__and__, [a.isNotNull() for a in parsed]), F.struct(*parsed)).alias("_amounts"))
    subjects = lines.groupBy(*keep, "_key").agg(F.collect_set("_line").alias("_lines"), F.collect_set("_amounts").alias("_amounts")).select(
        *keep, F.concat(F.lit(f"{C.DATA}{name}-"), "_key").alias("_subject"), "_lines", "_amounts")

    e, line = F.col("_subject"), F.col("_lines")

    def each(field: str, predicate: str, kind: str) -> Column:
        return F.transform(F.array_distinct(line[field]), lambda v: triple(e, predicate, v, kind))

    lists = [each("chapter", C.ONT + "capitulo", "literal"), each("article", C.ONT + "articulo", "literal"),
             each("concept", DESCRIPTION, "literal"), each("source", PROVENANCE, "iri")]
    lists.append(F.flatten(F.transform("_amounts", lambda a: F.array(
        *[t for p, c in amounts.items() for t in amount_node(e, p, a[f"_{c}"])]))))
    own = triple(e, owner_predicate, owner_iri, "iri", when=F.array_contains(line["own"], True))
    return explode_triples(subjects, [triple(e, TYPE, kind, "iri"), own], keep, lists)


def expense_triples(rows: DataFrame, owner_code: str, owner_iri: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw expense line to up to 12 triples, each once; both amounts or neither."""
    return _budget_triples(rows, "expenses", "gasto", C.ONT + "PartidaGasto", {
        C.ONT + "creditoInicial": "credito_inicial", C.SCHEMA + "amount": "credito_total"}, C.SCHEMA + "customer",
        owner_code, owner_iri, keep)


def revenue_triples(rows: DataFrame, owner_code: str, owner_iri: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw revenue line to up to 9 triples, each once."""
    return _budget_triples(rows, "revenues", "ingreso", C.ONT + "PartidaIngreso", {C.SCHEMA + "amount": "credito_total"},
                           C.SCHEMA + "provider", owner_code, owner_iri, keep)


def call_iri(code: Column) -> Column:
    return F.concat(F.lit(C.DATA + "convocatoria-"), slug(code))


def call_triples(rows: DataFrame, owner_code: str, owner_iri: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw call row to up to 7 triples; dates only when written with '-'."""
    rows, c = rows.withColumn("_call", call_iri(F.col("cod_convocatoria"))), F.col("_call")

    def dated(col: str) -> Column:
        v = F.col(col)
        return v.isNotNull() & (v != "") & v.contains("-")

    structs = [
        triple(c, TYPE, C.ONT + "ConvocatoriaAyuda", "iri"),
        triple(c, C.SCHEMA + "name", raw_text("nombre_convocatoria")),
        triple(c, DESCRIPTION, raw_text("des_categoria")),
        triple(c, C.SCHEMA + "validFrom", F.col("fecha_inicio_solicitudes"), "literal", C.XSD + "date",
               when=dated("fecha_inicio_solicitudes")),
        triple(c, C.SCHEMA + "validThrough", F.col("fecha_fin_solicitudes"), "literal", C.XSD + "date",
               when=dated("fecha_fin_solicitudes")),
        _owner_link(C.SCHEMA + "provider", owner_code, owner_iri, c),
        triple(c, PROVENANCE, distribution_iri("calls", F.col("src_file")), "iri"),
    ]
    return explode_triples(rows, structs, keep)


def grant_triples(rows: DataFrame, owner_code: str, owner_iri: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw grant row to up to 7 triples; the call is not checked."""
    rows = with_amounts(rows, {C.SCHEMA + "amount": "cuantia_total"})
    g = F.concat(F.lit(C.DATA + "ayuda-"), raw_text("anio"), F.lit("-"), F.col("src_row").cast("string"))
    structs = [
        triple(g, TYPE, C.ONT + "AyudaConcedida", "iri"),
        *amount_node(g, C.SCHEMA + "amount", F.col("_cuantia_total")),
        _owner_link(C.SCHEMA + "provider", owner_code, owner_iri, g),
        triple(g, C.ONT + "convocatoriaAsociada", call_iri(F.col("cod_convocatoria_ayuda")), "iri"),
        triple(g, PROVENANCE, distribution_iri("grants", F.col("src_file")), "iri"),
    ]
    return explode_triples(rows, structs, keep)


# Metadata -------------------------------------------------------------------

def institution_iri(short_name: Column, code: Column, nif: Column) -> Column:
    name = F.coalesce(F.nullif(clean_text(short_name), F.lit("")), clean_text(code))
    return F.concat(F.lit(C.UNI), name, F.lit("-"), clean_text(nif))


def institution_triples(register: DataFrame, wikidata_default: str | None = None,
                        dbpedia_default: str | None = None) -> DataFrame:
    """Each institution as an ont:Universidad node with up to 6 triples."""
    node = institution_iri(F.col("nombre_corto"), F.col("cod_universidad"), F.col("nifoc"))
    structs = [
        triple(node, TYPE, C.ONT + "Universidad", "iri"),
        triple(node, C.SCHEMA + "name", clean_text("des_universidad")),
        triple(node, C.DCTERMS + "identifier", strip_leading_zeros(clean_text("cod_universidad"))),
        triple(node, C.SCHEMA + "vatID", clean_text("nifoc")),
        triple(node, C.OWL + "sameAs", wikidata_iri("wikidata", wikidata_default), "iri"),
        triple(node, C.OWL + "sameAs", dbpedia_iri("dbpedia", dbpedia_default), "iri"),
    ]
    return explode_triples(register, structs).distinct()


def dcat_triples(catalog: DataFrame, owner_iri: str) -> DataFrame:
    """Each catalogued file as a dcat:Dataset and its dcat:Distribution.

    Files sharing entity and fiscal year share both nodes (set semantics).
    """
    code = F.col("entity_code")
    ds = F.concat(F.lit(C.DATA), F.col("dataset_id"))
    dist = F.concat(F.lit(C.DATA + "distribucion-"), code, F.lit("-"), F.col("fiscal_year"))
    structs = [
        triple(ds, TYPE, C.DCAT + "Dataset", "iri"),
        triple(ds, C.DCTERMS + "title", F.col("title")),
        triple(ds, C.DCTERMS + "description", F.col("description")),
        triple(ds, C.DCTERMS + "publisher", owner_iri, "iri"),
        triple(ds, C.DCAT + "distribution", dist, "iri"),
        triple(dist, TYPE, C.DCAT + "Distribution", "iri"),
        triple(dist, C.DCTERMS + "title", F.col("path")),
        triple(dist, C.DCAT + "mediaType", "text/csv"),
        triple(dist, C.DCAT + "downloadURL", F.col("file_name"), "iri"),
        triple(dist, C.ONT + "añoFiscal", F.col("fiscal_year"), "literal", C.XSD + "gYear"),
    ]
    base = explode_triples(catalog, structs)
    keywords = catalog.select(ds.alias("s"), F.explode("keywords").alias("o")).select(
        "s", _lit(C.DCAT + "keyword").alias("p"), "o", _lit("literal").alias("o_kind"),
        _lit(None).alias("o_datatype"), _lit(None).alias("o_lang"), F.lit(None).cast("decimal(28,10)").alias("o_num"))
    return base.unionByName(keywords).distinct()


# The ontology: header, seven classes, and six properties (four with domain
# and range). Objects are IRIs except the Spanish label.
ONTOLOGY = [
    (C.ONT, TYPE, C.OWL + "Ontology", "iri", None, None),
    (C.ONT, C.RDFS + "label", "Ontología del Proyecto de Universidades", "literal", None, "es"),
    (C.ONT + "Universidad", TYPE, C.OWL + "Class", "iri", None, None),
    (C.ONT + "Universidad", C.OWL + "equivalentClass", C.SCHEMA + "University", "iri", None, None),
    (C.ONT + "Organizacion", TYPE, C.OWL + "Class", "iri", None, None),
    (C.ONT + "Organizacion", C.OWL + "equivalentClass", C.SCHEMA + "Organization", "iri", None, None),
    (C.ONT + "Licitacion", TYPE, C.OWL + "Class", "iri", None, None),
    (C.ONT + "Licitacion", C.OWL + "equivalentClass", C.SCHEMA + "Tender", "iri", None, None),
    (C.ONT + "ConvocatoriaAyuda", TYPE, C.OWL + "Class", "iri", None, None),
    (C.ONT + "ConvocatoriaAyuda", C.OWL + "equivalentClass", C.SCHEMA + "Grant", "iri", None, None),
    (C.ONT + "AyudaConcedida", TYPE, C.OWL + "Class", "iri", None, None),
    (C.ONT + "AyudaConcedida", C.RDFS + "subClassOf", C.SCHEMA + "MonetaryGrant", "iri", None, None),
    (C.ONT + "PartidaGasto", TYPE, C.OWL + "Class", "iri", None, None),
    (C.ONT + "PartidaIngreso", TYPE, C.OWL + "Class", "iri", None, None),
    (C.ONT + "financiacionEuropea", TYPE, C.OWL + "DatatypeProperty", "iri", None, None),
    (C.ONT + "financiacionEuropea", C.RDFS + "domain", C.ONT + "Licitacion", "iri", None, None),
    (C.ONT + "financiacionEuropea", C.RDFS + "range", C.XSD + "string", "iri", None, None),
    (C.ONT + "añoFiscal", TYPE, C.OWL + "DatatypeProperty", "iri", None, None),
    (C.ONT + "añoFiscal", C.RDFS + "domain", C.DCAT + "Distribution", "iri", None, None),
    (C.ONT + "añoFiscal", C.RDFS + "range", C.XSD + "gYear", "iri", None, None),
    (C.ONT + "capitulo", TYPE, C.OWL + "DatatypeProperty", "iri", None, None),
    (C.ONT + "articulo", TYPE, C.OWL + "DatatypeProperty", "iri", None, None),
    (C.ONT + "creditoInicial", TYPE, C.OWL + "DatatypeProperty", "iri", None, None),
    (C.ONT + "creditoInicial", C.RDFS + "domain", C.ONT + "PartidaGasto", "iri", None, None),
    (C.ONT + "creditoInicial", C.RDFS + "range", C.SCHEMA + "MonetaryAmount", "iri", None, None),
    (C.ONT + "convocatoriaAsociada", TYPE, C.OWL + "ObjectProperty", "iri", None, None),
    (C.ONT + "convocatoriaAsociada", C.RDFS + "domain", C.ONT + "AyudaConcedida", "iri", None, None),
    (C.ONT + "convocatoriaAsociada", C.RDFS + "range", C.ONT + "ConvocatoriaAyuda", "iri", None, None),
]


def ontology_triples(spark: SparkSession, vocabulary: list[tuple] | None = None) -> DataFrame:
    """The ontology (a fixed 28-triple vocabulary unless another is given)."""
    rows = [(*t, None) for t in (vocabulary or ONTOLOGY)]
    return spark.createDataFrame(rows, TRIPLE_DDL)


# What a user's vocabulary table may say of a term.
TERM_TYPES = {"class": "Class", "data": "DatatypeProperty", "object": "ObjectProperty", "ontology": "Ontology"}
TERM_LINKS = {"subclass_of": C.RDFS + "subClassOf", "equivalent_to": C.OWL + "equivalentClass",
              "domain": C.RDFS + "domain", "range": C.RDFS + "range"}
TERM_PREFIXES = {"schema:": C.SCHEMA, "dcat:": C.DCAT, "xsd:": C.XSD}


def term_iri(name: Column) -> Column:
    """IRI of a vocabulary name: known prefixes expand, others are own names."""
    iri = F.concat(F.lit(C.ONT), name)
    for prefix, namespace in TERM_PREFIXES.items():
        iri = F.when(name.startswith(prefix), F.concat(
            F.lit(namespace), F.substring(name, len(prefix) + 1, 1 << 30))).otherwise(iri)
    return iri


def vocabulary_triples(terms: DataFrame) -> DataFrame:
    """The triples of a vocabulary table: each row's type, links and label.

    An empty `term` is the vocabulary itself. Values are stripped, and NULL or
    empty ones give no triple.
    """
    def value(column: str) -> Column:
        return F.nullif(strip_ws(F.col(column)), F.lit(""))

    term = term_iri(F.coalesce(value("term"), F.lit("")))
    kinds = F.create_map(*[F.lit(x) for kind, name in TERM_TYPES.items() for x in (kind, C.OWL + name)])
    structs = [triple(term, TYPE, F.try_element_at(kinds, value("kind")), "iri"),
               *[triple(term, link, term_iri(value(column)), "iri") for column, link in TERM_LINKS.items()],
               triple(term, C.RDFS + "label", value("label"), lang="es")]
    return explode_triples(terms, structs)


def undefined_terms(triples: DataFrame) -> DataFrame:
    """Own names that a vocabulary refers to but never gives a type."""
    named = triples.where((F.col("o_kind") == "iri") & F.col("o").startswith(C.ONT)).select(F.col("o").alias("term"))
    return named.distinct().join(triples.where(F.col("p") == TYPE).select(F.col("s").alias("term")), "term", "left_anti")


def union_graph(parts: list[DataFrame]) -> DataFrame:
    """Set union of triple tables (NULL-safe on every key column)."""
    return reduce(DataFrame.unionByName, [p.select(*TRIPLE_COLUMNS) for p in parts]).dropDuplicates(list(TRIPLE_KEY))


def predicate_key(p: Column) -> Column:
    """ASCII folder key of a predicate (its local name), used to partition
    a stored graph so that predicate filters prune whole folders."""
    return F.regexp_replace(F.substring_index(F.substring_index(p, "#", -1), "/", -1), "[^A-Za-z0-9]", "_")
