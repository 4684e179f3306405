"""Documents beside the next document, and fingerprints of their versions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicspark.llm import fingerprints

# Null ids come after all others, under a number that no bigint has.
NO_ID = Decimal(-2**63 - 1)


def _next_keys(docs: DataFrame) -> DataFrame:
    """Each key, the characters of its longest text, and the next key in
    falling order (after the last, the first). Keys are sorted in ranges; only
    each range's ends meet in one task."""
    ranges = (docs.groupBy("key").agg(F.max(F.char_length("text")).alias("longest"))
              .repartitionByRange(F.desc("key")).withColumn("part", F.spark_partition_id()).checkpoint())
    ends = ranges.groupBy("part").agg(F.max("key").alias("first"))
    following = F.lead("first").over(Window.orderBy("part"))
    ends = ends.select("part", F.coalesce(following, F.max("first").over(Window.partitionBy())).alias("after"))
    inside = F.lead("key").over(Window.partitionBy("part").orderBy(F.desc("key")))
    return ranges.withColumn("inside", inside).join(ends, "part").select(
        F.col("key").alias("asker"), "longest", F.coalesce("inside", "after").alias("next_key"))


def beside_next(docs: DataFrame, parts: int) -> DataFrame:
    """Every document with the beginning and the fingerprint of the next one.

    The next document is that of the next smaller id; after the smallest
    comes the largest, and a single document is its own next one. Returns a row
    per row of `docs` with doc_id, text, n_chars (its code points), `part` (one
    `parts`-th of them, rounded down), next_start (as many code points from the
    beginning of the next text, or all of it) and next_paragraphs (digests).

    Null texts count as empty. Null ids count as one id below all others. Of
    several rows with one id, the first text in order is the next one of others,
    and all of them have the same next document. Other columns are ignored.
    """
    # Both joins read `docs` dealt by key, so Spark shuffles the texts once.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(NO_ID)).alias("key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    before = F.lag(F.lit(1)).over(Window.partitionBy("key").orderBy("text"))
    lenders = docs.withColumn("before", before).where("before IS NULL")
    lent = lenders.join(_next_keys(docs), F.col("key") == F.col("next_key")).select(
        "asker", F.substr("text", F.lit(1), _part(F.col("longest"), parts)).alias("start"),
        fingerprints.paragraphs(fingerprints.fingerprint(F.col("text"))).alias("next_paragraphs"))
    n_chars = F.char_length("text")
    return docs.join(lent, F.col("key") == F.col("asker")).select(
        F.when(F.col("key") != F.lit(NO_ID), F.col("key").cast("bigint")).alias("doc_id"), "text",
        n_chars.cast("bigint").alias("n_chars"), _part(n_chars, parts).alias("part"),
        F.substr("start", F.lit(1), _part(n_chars, parts)).alias("next_start"), "next_paragraphs")


def _part(n_chars: Column, parts: int) -> Column:
    return F.floor(n_chars / parts).cast("int")


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of `text` and of `edited`, and how alike they are.

    Takes rows of `beside_next` with a column `edited`, another version of the
    text. near_edited is the likeness of the two versions, near_next that of the
    text and the next document, both from 0 to 1.
    """
    own, edited = (fingerprints.fingerprint(F.col(name)) for name in ("text", "edited"))
    both = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), own.alias("fingerprint"),
                       edited.alias("edited_fingerprint"), "next_paragraphs")
    both = both.withColumn("mine", fingerprints.paragraphs(F.col("fingerprint")))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("mine"), fingerprints.paragraphs(F.col("edited_fingerprint"))).alias("near_edited"),
        fingerprints.likeness(F.col("mine"), F.col("next_paragraphs")).alias("near_next"))
