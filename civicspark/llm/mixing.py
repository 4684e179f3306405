"""Mixing of sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 20

# Documents of one source, size class and block are numbered together.
BLOCKS = 64
_KEYS = ("_no_source", "_source", "_class", "_block")


def word_count(text: Column) -> Column:
    """Words of a text, as bigint; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds `target` to rows of (_no_source, _source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    `share` times the sum of all sizes. A target stops at `max_repeats` times
    its source's size; what is above it goes to the others by weight. Sources
    are filled in order of cap per weight: those whose cap lies below the
    common level stop there, and the rest share what remains.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("_no_source", "_source")) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    filling = Window.orderBy("_fill", "_no_source", "_source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    levels = (
        weighed.withColumn("_fill", cap / F.col("_weight"))
        .withColumn("_rest", share * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_rest") / F.col("_open"))
        .withColumn("_place", F.row_number().over(filling)))
    free = F.when(F.col("_fill") > F.col("_level"), F.struct("_place", "_level"))
    level = F.min(free).over(everything)["_level"]
    return levels.withColumn("target", F.least(cap, F.coalesce(level * F.col("_weight"), cap))).select(
        *sizes.columns, "target")


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Within a source every document is expected equally often, target over
    size. Documents are ordered from long to short; the running sum of their
    expected copies starts at one random offset per source, and a document is
    taken once for each whole number that the sum passes. So the copies of any
    stretch of similar lengths, and with them the words, stay within one of
    what is expected.

    The running sum is a document's number times a constant. Numbers come from
    counts per source, size class and hash block, and a window inside each
    block, so a source with a third of all rows is numbered by many tasks.

    Adds a struct column `mix` (size, source_size, target, copies) to every
    row. A null source is a source of its own, a null text has size 0, repeated
    rows count each, and a source without words has target 0 and no copies.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"])
    size = F.col("_size")
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1)))) - 5))
    sized = (
        docs.withColumn("_size", word_count(F.col("text")))
        .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("_no_source", F.col("source").isNull())
        .withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
        .withColumn("_class", F.floor(size / step) * step)
        .withColumn("_block", F.pmod("_key", F.lit(BLOCKS))))

    groups = sized.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_words"))
    groups = groups.checkpoint()
    sources = source_targets(
        groups.groupBy("_no_source", "_source").agg(F.sum("_words").alias("source_size")),
        weights, share, max_repeats)
    ahead = (Window.partitionBy("_no_source", "_source").orderBy(F.desc("_class"), "_block")
             .rowsBetween(Window.unboundedPreceding, -1))
    places = groups.withColumn("_ahead", F.coalesce(F.sum("_rows").over(ahead), F.lit(0))).join(
        sources, ["_no_source", "_source"]).select(*_KEYS, "_ahead", "source_size", "target")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_no_source", "_source"), F.lit(1 << 20)) / float(1 << 20)
    number = F.col("_ahead") + F.row_number().over(Window.partitionBy(*_KEYS).orderBy("_key"))
    numbered = sized.join(places, list(_KEYS)).withColumn("_number", number)
    copies = F.floor(F.col("_number") * expected + offset) - F.floor((F.col("_number") - 1) * expected + offset)
    return numbered.select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
        size.alias("size"), "source_size", F.col("target").cast("double").alias("target"),
        copies.cast("bigint").alias("copies")).alias("mix"))
