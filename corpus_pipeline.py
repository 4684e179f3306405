"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the one before it kept, and the
folder of the corpus tables. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import jaccard, mixing, packing, quality_rules, secret_scan
from civicspark.llm.queries import default_vocabulary
from civicspark.session import new_output_dir, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality_rules.fit_quality_model(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
    return quality_rules.apply_quality_rules(docs, model).where("rules.kept").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Rows are told apart by their place in the stored table, so different texts
    under one id, or without any, are documents of their own. A row with an id
    goes first. `docs` must give its rows in the same order whenever it is read,
    as a stored table does.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = jaccard.link_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    firsts = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(order)["_row"].alias("_row")).select("_row")
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace every secret in the texts; `n_chars` follows."""
    text = F.col("text")
    clean = docs.withColumn("text", secret_scan.redact(text, secret_scan.secret_spans(text)))
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    copies = F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))).alias("copy")
    return mixing.mix_sources(docs).where("mix.copies > 0").select(*docs.columns, copies).drop("copy")


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of the documents, packed into sequences."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_quality),
    ("similar documents", drop_similar),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to `documents`, each stored before the next begins."""
    folder, docs = new_output_dir(spark, "corpus"), read_table(spark, source, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
