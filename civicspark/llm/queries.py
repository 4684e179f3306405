"""Jobs over the corpus tables `documents`, `labels`, `pages` and `embeddings`.

Each takes the session and the folder of the tables. Jobs that need token ids
also take the path of a vocabulary of byte ranks, by default the 50k one in the
folder that `TOKENIZER_DIR` names, and that of a piece model where they compare two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import (
    alignment, extraction, inner_products, jaccard, mixing, packing, phrases, quality_classifier, quality_rules, scoring,
    secret_scan, token_counts)
from civicspark.session import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"

# Steps that a unit of a vector's components is cut into before they are multiplied.
VECTOR_STEPS = 64

LARGEST_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mix_report(spark: SparkSession, source: str) -> DataFrame:
    """How many words the mix takes of each document."""
    mixed = mixing.mix_sources(read_table(spark, source, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    texts = extraction.extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules per document."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    model = quality_rules.fit_quality_model(docs, read_table(spark, source, "labels"))
    return quality_rules.apply_quality_rules(docs, model).select(
        "doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines",
        "rules.n_repeat_words", "rules.base_failed", "rules.kept", "rules.quality")


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts by format, and places."""
    found = read_table(spark, source, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s"))

    def count(kind: int) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, secret_scan.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("s", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("s")).alias("spans"))


def section_tokens(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(
        read_table(spark, source, "documents"), vocabulary or default_vocabulary())


def packed_sequences(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Where the pieces of each document lie in the packed sequences."""
    pieces = packing.pack_documents(read_table(spark, source, "documents"), vocabulary or default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document by the online classifier.

    A third of the ids is held out of the fit, so that its accuracy can be
    measured there.
    """
    docs = read_table(spark, source, "documents")
    held_out = fold(3) == 1
    model = quality_classifier.fit_quality_classifier(docs, read_table(spark, source, "labels"), ~held_out)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share four fifths of their shingles."""
    return jaccard.link_documents(read_table(spark, source, "documents"))


def language_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log probability of every text, by the byte model and by word counts.

    A seventh of the ids is held out of the training.
    """
    docs = read_table(spark, source, "documents").select("doc_id", "text", (fold(7) != 2).alias("learn"))
    return scoring.score_documents(docs).select(
        "doc_id", F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "n_bytes")


def aligned_tokens(spark: SparkSession, source: str, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """How two tokenizers cut every text, and how usual their matches are."""
    return alignment.align_tokenizers(
        read_table(spark, source, "documents"), vocabulary or default_vocabulary(),
        pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), hashed=True
    ).withColumnRenamed("groups", "groups_sha256")


def whole_steps(vector: Column, steps: int = VECTOR_STEPS) -> Column:
    """Every component in whole steps; null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * steps)))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 vectors with the largest inner products, for every 20th id."""
    vectors = read_table(spark, source, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return inner_products.largest_products(vectors, F.col("vec_id") % 20 == 0)


def collocations(spark: SparkSession, source: str) -> DataFrame:
    """The phrases that stick together most in each language."""
    return phrases.find_phrases(read_table(spark, source, "documents"))
