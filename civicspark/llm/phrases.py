"""Phrases whose words occur together more often than apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicspark.operators.rows import broadcast_if_small
from civicspark.session import new_output_dir

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase is dropped if a longer one has this share, in percent, of its occurrences.
COVERED_PERCENT = 80
SCALE = 2_000_000

# Bytes of text in a block, and phrases that a task counts at a time.
BLOCK_BYTES, BATCH_PHRASES = 1 << 22, 1 << 20
# Ids on each side of a tile of pairs, and the share of its cells from which it is counted densely.
TILE, DENSE = 1024, 0.25
# Bits of the filter that tells most rare phrases from frequent ones, whatever the number of either.
FILTER_BITS = 1 << 27
# Groups that each language is split into before its best phrases are ranked.
SALTS = 64

# Every break between pieces becomes a full stop, which no word holds.
_BREAK = b"."
_LETTERS = bytes(ord(_BREAK) if chr(c) in ".,;:!?\n\v\f\r" else ord(" ") if c == 9 else c + 32 if 65 <= c <= 90 else c
                 for c in range(256))

_WORDS = "block bigint, lang string, words array<string>, counts array<bigint>, codes binary"
_UNITS = "block bigint, units binary"
_PAIRS = "first bigint, n bigint"
_LONGER = "first bigint, last bigint, n bigint"


def packed(ids: np.ndarray) -> bytes:
    """A sequence of 32-bit ids, with one 0 for each run of them: first the lower
    halves of all ids and then the upper ones, which compress well."""
    ids = ids[(ids > 0) | np.append(True, ids[:-1] > 0)[:len(ids)]]
    return ids.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "<u2").reshape(2, -1).T).view("<u4").ravel()


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language: distinct words, and each word's place
    among them. Place 0 is the break between pieces."""
    number = TaskContext.get().partitionId() << 32

    def block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        plain = _BREAK.join([b"", *texts]).translate(_LETTERS).replace(_BREAK, b" . ")
        coded = pa.array(plain.split(), pa.binary()).dictionary_encode()
        codes = coded.indices.to_numpy()
        counts = np.bincount(codes, minlength=len(coded.dictionary))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([lang]),
             pa.ListArray.from_arrays(pa.array([0, len(counts) - 1], pa.int32()), coded.dictionary[1:].cast(pa.string())),
             pa.array([counts[1:]], pa.list_(pa.int64())), pa.array([packed(codes)], pa.binary())],
            ["block", "lang", "words", "counts", "codes"])

    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, cell in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = cell.as_buffer()
            if text is None:
                continue
            held.setdefault(lang, []).append(text.to_pybytes())
            sizes[lang] += len(text)
            # The largest goes first where many languages together hold too much.
            while sizes[lang] >= BLOCK_BYTES or sizes.total() >= 4 * BLOCK_BYTES:
                name, _ = sizes.most_common(1)[0]
                yield block(name, held.pop(name))
                del sizes[name]
                number += 1
    for name, texts in held.items():
        yield block(name, texts)
        number += 1


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids, as a * 2**32 + b, and their counts.

    Ids are ranks by frequency, so most pairs fall into few tiles of the plane
    of pairs. Full tiles are counted in an array with a cell for each pair; the
    pairs of all others are sorted and counted as they come.
    """
    width = int(b.max(initial=0)) // TILE + 1
    tile = a.astype(np.int64) // TILE * width + b // TILE
    tiles, sizes = np.unique(tile, return_counts=True)
    full, parts = tiles[sizes >= DENSE * TILE * TILE], []
    for number in full.tolist():
        inside = tile == number
        cells = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        parts.append(((number // width * TILE + used // TILE) << 32 | number % width * TILE + used % TILE, cells[used]))
    rest = np.isin(tile, full, invert=True)
    parts.append(np.unique(a[rest].astype(np.int64) << 32 | b[rest], return_counts=True))
    return tuple(np.concatenate(column) for column in zip(*parts))


def neighbours(ids: np.ndarray) -> np.ndarray:
    """Places of a sequence where a unit is followed by one."""
    return np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in count_pairs(*(np.concatenate(side) for side in zip(*held)))], ["first", "n"])

    held, size = [], 0
    for batch in batches:
        for cell in batch.column("units"):
            units = unpacked(cell.as_py())
            at = neighbours(units)
            held.append((units[at], units[at + 1]))
            size += len(at)
            if size >= BATCH_PHRASES:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def filter_place(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The bit in the filter of each phrase, given by its first and last pair of words."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.astype(np.uint64)
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(65 - FILTER_BITS.bit_length())).astype(np.int64)


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bytes with a bit set for every phrase.

    They are put together from bitmaps of fixed size, so the filter has
    `FILTER_BITS` whatever the number of phrases.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(filter_place(*(c.to_numpy() for c in batch.columns)) + 1)], ["place"])

    maps = phrases.select("first", "last").mapInArrow(places, "place bigint").groupBy(
        F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    out = np.zeros((FILTER_BITS >> 15, 1 << 12), dtype=np.uint8)
    for row in maps.toLocalIterator():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.ravel()


def longer_phrases(units: np.ndarray, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last pair of each phrase of `size` words, 3 or more, in a
    sequence of ids, where both phrases a word shorter may be frequent."""
    pairs = units[:-1].astype(np.int64) << 32 | units[1:]
    shorter = (units[:-1] > 0) & (units[1:] > 0)  # whether a phrase a word shorter begins at a place
    for _ in range(size - 3):
        shorter = shorter[:-1] & shorter[1:]
    at = np.flatnonzero(shorter)
    place = filter_place(pairs[at], pairs[at + size - 3])
    shorter[at] = bits[place >> 3] >> (place & 7).astype(np.uint8) & 1
    at = np.flatnonzero(shorter[:-1] & shorter[1:])
    return pairs[at], pairs[at + size - 2]


def _counted_phrases(size: int, bits: np.ndarray):
    """Counts phrases of `size` words, 3 or more, that may be frequent."""
    def counted(held: list) -> pa.RecordBatch:
        first, last = (np.concatenate(side) for side in zip(*held))
        pairs, code = np.unique(np.concatenate([first, last]), return_inverse=True)
        both, n = np.unique(code[:len(first)] << 32 | code[len(first):], return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (pairs[both >> 32], pairs[both & 0xFFFFFFFF], n)], ["first", "last", "n"])

    def counted_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for cell in batch.column("units"):
                held.append(longer_phrases(unpacked(cell.as_py()), size, bits))
                count += len(held[-1][0])
                if count >= BATCH_PHRASES:
                    yield counted(held)
                    held, count = [], 0
        if held:
            yield counted(held)
    return counted_phrases


def _named(blocks: pa.Table, ids: pa.Table) -> pa.Table:
    """A block's sequence of ids, 0 for breaks and what is rare."""
    if not blocks.num_rows or not ids.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "units": pa.array([], pa.binary())})
    codes = unpacked(blocks["codes"][0].as_py())
    names = np.zeros(int(codes.max(initial=0)) + 1, dtype=np.uint32)
    names[ids["code"].to_numpy()] = ids["id"].to_numpy()
    return pa.table({"block": blocks["block"], "units": [packed(names[codes])]})


def find_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of 2 to 4 words that stick together most, per language.

    Texts are lower-cased (A-Z), cut into pieces at `.,;:!?` and line breaks,
    and into words at spaces and tabs. A phrase with at least `min_count`
    occurrences, `a`, is cut in two where its parts, with `l` and `r`
    occurrences, give the lowest floor(2000000 * a / (l + r)), its score. Phrases
    that a longer one covers (four of five occurrences) are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score of
    each language's first `top`. Documents without a language count as `und`.
    Null and empty texts have no words, repeated rows count each, other columns
    are ignored, and an empty table gives no rows.

    Words get their rank by frequency as id, in which texts are written down.
    Only distinct words of each block of texts are joined with their ids, so
    frequent ones cost a row per block. Neighbouring ids are counted in tiles of
    the plane of pairs. A longer phrase is counted where both phrases a word
    shorter may be frequent, which a filter of fixed size tells.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "phrases")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Readers hold a row group's blocks at once, so row groups stay small.
        table.write.options(**{"compression": "zstd", "parquet.block.size": 1 << 24}).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def ranked(words: DataFrame) -> DataFrame:
        """Frequent words with their rank by frequency from 1 as `id`."""
        order = [F.desc("n"), "lang", "word"]
        frequent = stored(words.where(F.col("n") >= min_count), "frequent-words")  # read twice, to find ranges
        placed = stored(frequent.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
            "place", F.monotonically_increasing_id()), "ranked-words")
        part = F.shiftright("place", 33)
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
        starts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size")).select(
            "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
        rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
        return placed.join(F.broadcast(starts), part == F.col("part")).withColumn("id", F.when(
            rank < 1 << 32, rank).otherwise(F.raise_error(F.lit("more than 4 billion frequent words")).cast("bigint"))
        ).drop("place", "part", "start")

    lang = F.coalesce("lang", F.lit("und"))
    blocks = stored(docs.select(lang, F.col("text").cast("binary")).mapInArrow(_words_of, _WORDS), "words")
    asked = blocks.select(F.col("block").alias("asked"), "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "asked", "lang", (F.col("pos") + 1).alias("code"), F.col("col.words").alias("word"), F.col("col.counts").alias("n"))
    totals = blocks.select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, n: s + n).alias("n")).groupBy(
        "lang").agg(F.sum("n").alias("n"))
    words = ranked(asked.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    ids = asked.drop("n").join(broadcast_if_small(words.select("lang", "word", "id")), ["lang", "word"]).select("asked", "code", "id")

    units = stored(blocks.select("block", "codes").groupBy("block").cogroup(ids.groupBy("asked")).applyInArrow(
        _named, _UNITS), "units")

    # `left` and `right` hold, for every cut of a phrase, how often its parts occur.
    none = F.array().cast("array<bigint>")
    shorter = words.select(F.array("id").alias("ids"), "lang", "n", F.array("word").alias("words"), none.alias("left"), none.alias("right"))
    found, frequent = [], None
    for size in range(2, MAX_WORDS + 1):
        if frequent is None:
            counts = units.mapInArrow(_counted_pairs, _PAIRS).groupBy("first").agg(F.sum("n").alias("n")).withColumn("last", F.col("first"))
        else:
            counts = units.mapInArrow(_counted_phrases(size, phrase_filter(frequent)), _LONGER).groupBy(
                "first", "last").agg(F.sum("n").alias("n"))
        frequent = stored(counts.where(F.col("n") >= min_count), f"frequent-{size}")
        places = [half for pair in ("first", "last") for half in (F.shiftright(pair, 32), F.col(pair).bitwiseAND(0xFFFFFFFF))]
        phrases = frequent.select("n", F.array(*places[:2], *places[6 - size:]).alias("ids")).withColumns(
            {"a": F.slice("ids", 1, size - 1), "b": F.slice("ids", 2, size - 1)})
        a, b = (shorter.select([F.col(c).alias(f"{side}_{c}") for c in shorter.columns]) for side in "ab")
        longer = stored(phrases.join(a, F.col("a") == F.col("a_ids")).join(b, F.col("b") == F.col("b_ids")).select(
            "ids", "a", "b", F.col("a_lang").alias("lang"), "n",
            F.concat("a_words", F.slice("b_words", -1, 1)).alias("words"),
            F.concat("a_left", F.array("a_n")).alias("left"), F.concat(F.array("b_n"), "b_right").alias("right")), f"phrases-{size}")
        found.append(longer)
        shorter = longer.drop("a", "b")

    kept = []
    for phrases, longer in zip(found, [*found[1:], None]):
        if longer is not None:
            # A phrase that a much longer one covers is covered by one a word longer, too.
            around = longer.select(F.explode(F.array("a", "b")).alias("inner"), F.col("n").alias("outer")).groupBy(
                "inner").agg(F.max("outer").alias("outer"))
            phrases = phrases.join(around, F.col("ids") == F.col("inner"), "left").where(
                F.coalesce(F.col("outer") * 100 < F.col("n") * COVERED_PERCENT, F.lit(True)))
        kept.append(phrases.select("lang", "words", F.col("n").alias("a"), "left", "right"))
    every = kept[0]
    for more in kept[1:]:
        every = every.union(more)
    cuts = F.transform(F.arrays_zip("left", "right"), lambda c, k: F.struct(
        F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                        c["left"].cast("decimal(20,0)") + c["right"]).alias("score"),
        k.alias("cut"), c["left"].alias("l"), c["right"].alias("r")))
    scored = every.select("lang", F.array_join("words", " ").alias("phrase"), "a", F.array_min(cuts).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(
        F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
