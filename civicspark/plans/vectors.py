"""Vector jobs: embed the owner's tenders, search them, ingest documents.
Each public job takes (spark, source folder)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import config as C
from civicspark.functions.numbers import parse_document_id
from civicspark.functions.text import combine_text, split_first_line
from civicspark.functions.vectors import codepoint_embedding, l2_distance, vector_literal
from civicspark.operators import loads
from civicspark.operators import vectors as V
from civicspark.plans.relational import Inputs
from civicspark.session import new_output_dir, path_exists, read_table, table_state
from civicspark.sources import tables as sink

CORPUS_COLUMNS = ["identificador", "nif_oc", "objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea",
                  "embedding"]

# Folders of the indexes trained in this session.
_INDEXES: dict[tuple, str] = {}


def tender_corpus(spark: SparkSession, source: str, dim: int = C.CODEPOINT_DIM) -> DataFrame:
    """The owner's loaded tenders with the code-point embedding of their
    combined text; src_file and src_row identify each row."""
    inp = Inputs(spark, source)
    tenders = loads.load_tenders(inp.raw("tender_rows"), inp.owner_nif, keep_lineage=True).drop("embedding")
    text = combine_text("objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea")
    return V.embed_codepoints(tenders, text, dim)


def embed_codepoints(spark, source, dim: int = C.CODEPOINT_DIM):
    rows = read_table(spark, source, "doc_rows")
    return V.embed_codepoints(rows.select("src_file", "src_row", "content"), F.col("content"), dim).select(
        "src_file", "src_row", "embedding")


def embed_tender_corpus(spark, source, dim: int = C.CODEPOINT_DIM, out: str | None = None):
    """Write the embedded tenders table (encoder and dimension recorded on
    the column) and return it."""
    corpus = tender_corpus(spark, source, dim)
    path = out or new_output_dir(spark, "tenders-embedded")
    sink.write_table(corpus, path)
    stored = spark.read.parquet(path)
    V.require_encoder(stored, C.CODEPOINT_ENCODER, dim)
    return stored.select(*CORPUS_COLUMNS)


def embed_with_model(spark, source, dim: int = 256, encoder_factory=None, encoder_name: str = "char-trigram-hash"):
    """Owner tenders embedded by a caller-supplied encoder (default: a
    model-free hashing encoder)."""
    inp = Inputs(spark, source)
    tenders = inp.tenders().drop("embedding")
    factory = encoder_factory or (lambda: V.hashing_encoder(dim))
    text = combine_text("objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea")
    return V.embed_with_model(tenders, text, factory, encoder_name, dim).select(*CORPUS_COLUMNS)


def vector_literals(spark, source, dim: int = C.CODEPOINT_DIM):
    corpus = tender_corpus(spark, source, dim)
    return corpus.select("identificador", vector_literal("embedding").alias("literal"))


def align_embedding_column(spark, source, dim: int = 64):
    """Migrate the embedded tenders to dimension `dim` (a real change, so
    every vector is reset)."""
    corpus = tender_corpus(spark, source)
    return V.align_embedding_column(corpus, dim).select("identificador", "embedding")


def _default_query(spark: SparkSession, source: str) -> str:
    """The earliest logged non-empty search text."""
    row = (read_table(spark, source, "search_requests")
           .where(F.trim(F.col("query_text")) != "").orderBy("request_id").select("query_text").first())
    return row["query_text"] if row else ""


def knn_exact(spark, source, q: str | None = None, k: int = 5, dim: int = C.CODEPOINT_DIM):
    corpus = tender_corpus(spark, source, dim)
    V.require_encoder(corpus, C.CODEPOINT_ENCODER, dim)
    q = q if q is not None else _default_query(spark, source)
    res = V.knn_exact(corpus, codepoint_embedding(F.lit(q), dim), k)
    return res.select(*CORPUS_COLUMNS[:-1], "distance")


def _requests(spark: SparkSession, source: str, dim: int) -> DataFrame:
    req = read_table(spark, source, "search_requests")
    return V.embed_codepoints(req, F.col("query_text"), dim, "query").select("request_id", "query", "k")


def write_index(spark: SparkSession, source: str, lists: int, root: str) -> None:
    """Train an index; write its centroids, and the tenders by list."""
    centroids, assigned = V.ivf_build(tender_corpus(spark, source), lists)
    sink.write_table(centroids, f"{root}/centroids")
    # Few files per list, and several tasks for a large one.
    rows = assigned.select(*CORPUS_COLUMNS, "list_id").hint("rebalance", "list_id")
    sink.write_table(rows, f"{root}/vectors", ["list_id"])


def ivf_index(spark: SparkSession, source: str, lists: int = 100) -> tuple[DataFrame, DataFrame]:
    """(centroids, tenders with their list) of the stored index, trained on
    first use in this session and again after one of its tables has changed."""
    key = (spark.sparkContext.applicationId, source, lists,
           *[table_state(spark, source, name) for name in ("tender_rows", "institutions")])
    if key not in _INDEXES:
        root = new_output_dir(spark, "ivf")
        write_index(spark, source, lists, root)
        _INDEXES[key] = root
    rows = ", ".join(f"{name} {kind}" for name, kind in (
        ("identificador", "bigint"), ("nif_oc", "string"), ("objeto_licitacion_o_lote", "string"),
        ("descripcion_de_la_financiacion_europea", "string"), ("embedding", "array<float>"), ("list_id", "int")))
    return (spark.read.schema("list_id int, centroid array<double>").parquet(f"{_INDEXES[key]}/centroids"),
            spark.read.schema(rows).parquet(f"{_INDEXES[key]}/vectors"))


def ivf_build(spark, source, lists: int = 100):
    """The list of every tender in the stored index."""
    return ivf_index(spark, source, lists)[1].select("identificador", "list_id")


def knn_ivf(spark, source, q: str | None = None, k: int = 5, probes: int = 1, lists: int = 100):
    centroids, assigned = ivf_index(spark, source, lists)
    q = q if q is not None else _default_query(spark, source)
    res = V.knn_ivf(assigned, centroids, codepoint_embedding(F.lit(q), C.CODEPOINT_DIM), k, probes)
    return res.select(*CORPUS_COLUMNS[:-1], "distance")


def search_vectors(spark, source, default_k: int = 5):
    """Every search request's vector and how many neighbours it wants."""
    return _requests(spark, source, C.CODEPOINT_DIM).withColumn("k", F.coalesce("k", F.lit(default_k)))


def knn_batch_exact(spark, source, default_k: int = 5):
    return V.knn_blocks(search_vectors(spark, source, default_k), tender_corpus(spark, source), C.CODEPOINT_DIM)


def knn_batch_ivf(spark, source, probes: int = 1, lists: int = 100):
    centroids, assigned = ivf_index(spark, source, lists)
    res = V.knn_batch(_requests(spark, source, C.CODEPOINT_DIM), assigned, centroids, probes=probes)
    return res.select("request_id", "rank", "identificador", "distance")


def similar_tender_pairs(spark, source, threshold: float = 0.05):
    return V.similar_pairs(tender_corpus(spark, source), threshold)


def search_then_lookup(spark, source):
    """Each request's single nearest tender row (exact).

    The search finds its id and distance. Several tenders can share an id; of
    those the nearest is taken, then the first by file and row.
    """
    asked = _requests(spark, source, C.CODEPOINT_DIM).withColumn("k", F.lit(1))
    tenders = tender_corpus(spark, source)
    best = V.knn_blocks(asked, tenders, C.CODEPOINT_DIM).withColumnRenamed("identificador", "found")
    same_id = asked.join(best, "request_id").join(tenders, F.col("found").eqNullSafe(F.col("identificador")))
    shown = ["identificador", "objeto_licitacion_o_lote", loads.AWARDED_COL, "resultado_licitacion_o_lote"]
    hits = same_id.groupBy("request_id").agg(F.min_by(
        F.struct("distance", *shown), F.struct(l2_distance("embedding", "query"), "src_file", "src_row")).alias("hit"))
    return asked.select("request_id").join(hits, "request_id", "left").select(
        "request_id", "hit.identificador", "hit.distance", *[f"hit.{name}" for name in shown[1:]])


@dataclass(frozen=True)
class Encoder:
    """A caller's text encoder. `load()` runs once per task and returns a
    function from texts to a matrix with a row of `dim` numbers for each."""

    name: str
    dim: int
    load: Callable[[], Callable[[list[str]], np.ndarray]]

    def embed(self, rows: DataFrame, text: Column, column: str = "embedding") -> DataFrame:
        return V.embed_with_model(rows, text, self.load, self.name, self.dim, column)


CHARACTER_COUNTS = Encoder("character-counts", 384, lambda: V.character_encoder(384))


def search_with_encoder(spark, source, encoder: Encoder = CHARACTER_COUNTS, default_k: int = 5,
                        corpus: str | None = None):
    """The tenders nearest each search request by a caller's encoder.

    `corpus` is a table embedded before; another encoder or dimension than the
    one recorded there is an error. Without it, the owner's tenders are embedded.
    """
    if corpus is None:
        corpus = new_output_dir(spark, "encoded-tenders")
        text = combine_text("objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea")
        tenders = Inputs(spark, source).tenders().select("identificador", text.alias("text"))
        sink.write_table(encoder.embed(tenders, F.col("text")), corpus)
    stored = spark.read.parquet(corpus)
    V.require_encoder(stored, encoder.name, encoder.dim)
    asked = read_table(spark, source, "search_requests").select(
        "request_id", F.coalesce("query_text", F.lit("")).alias("text"), F.coalesce("k", F.lit(default_k)).alias("k"))
    return V.knn_blocks(encoder.embed(asked.distinct(), F.col("text"), "query"), stored, encoder.dim)


def ingest_rows(rows: DataFrame, text: Column, id_col: str,
                embed: Callable[[DataFrame, Column], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(ingested rows, rejected rows): ids checked, text split and embedded."""
    tagged = rows.select("src_file", "src_row", F.col(id_col).alias("id"), parse_document_id(F.col(id_col)).alias("_id"),
                         F.coalesce(text, F.lit("")).alias("_content"))
    subject, description = split_first_line("_content")
    ok = embed(tagged.where(F.col("_id").isNotNull()), F.col("_content")).select(
        F.col("_id").alias("identificador"), subject.alias("objeto_licitacion_o_lote"),
        description.alias("descripcion_de_la_financiacion_europea"), "embedding")
    return ok, tagged.where(F.col("_id").isNull()).select("src_file", "src_row", "id")


def require_columns(rows: DataFrame, *names: str) -> None:
    missing = [c for c in names if c not in rows.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")


def ingest_with_encoder(spark, source, encoder: Encoder = CHARACTER_COUNTS, id_col: str = "identificador",
                        text_col: str | None = None, table: str | None = None):
    """Append tender rows, embedded by a caller's encoder, to `table`.

    Without `text_col` a row's text is its subject and funding text joined.
    Rows without a valid id go to a table of rejects. Missing columns are an
    error before anything is written; without rows nothing is written.
    """
    rows = read_table(spark, source, "tender_rows")
    joined = ("objeto_licitacion_o_lote", "descripcion_de_la_financiacion_europea")
    require_columns(rows, id_col, *([text_col] if text_col else joined))
    text = F.col(text_col) if text_col else combine_text(*joined)
    ok, rejected = ingest_rows(rows, text, id_col, encoder.embed)
    if rows.isEmpty():
        return ok
    table = table or new_output_dir(spark, "ingested-tenders")
    if path_exists(spark, table):
        V.require_encoder(spark.read.parquet(table), encoder.name, encoder.dim)
    sink.write_table(rejected, new_output_dir(spark, "rejected-tenders"))
    ok.write.mode("append").parquet(table)
    return ok


def ingest_documents(spark, source, text_col: str = "content", id_col: str = "id", dim: int = C.CODEPOINT_DIM,
                     table: str | None = None):
    """Append ingested document rows to the embedded tenders at `table`, which
    are loaded and embedded first where there are none.

    Missing columns are an error before anything is written; without rows
    nothing is written.
    """
    rows = read_table(spark, source, "doc_rows")
    require_columns(rows, text_col, id_col)
    ok, rejected = ingest_rows(rows, F.col(text_col), id_col, lambda df, text: V.embed_codepoints(df, text, dim))
    if rows.isEmpty():
        return ok
    root = new_output_dir(spark, "ingest")
    table = table or f"{root}/tenders"
    if not path_exists(spark, table):
        embed_tender_corpus(spark, source, dim, out=table)
    stored = spark.read.parquet(table)
    V.require_encoder(stored, C.CODEPOINT_ENCODER, dim)
    sink.write_table(rejected, f"{root}/rejected")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema if f.name not in ok.columns]
    ok.select(*ok.columns, *missing).select(*stored.columns).write.mode("append").parquet(table)
    return ok
