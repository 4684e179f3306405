"""A stored word index of texts, and ranked search in it."""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.operators.rows import broadcast_if_small
from civicspark.sources.upkeep import KeyedTable

WORD, MARK = regex.compile(r"[\p{L}\p{Nd}]+"), regex.compile(r"\p{M}+")

# How fast repetition of a word saturates, and how much long texts are discounted.
SATURATION, LENGTH_SHARE = 1.2, 0.75

# Most texts, and requests, that one task scores.
TEXT_BLOCK, REQUEST_BLOCK = 65536, 16384


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits, in lower case and without accents."""
    text = (text or "").lower()
    return WORD.findall(text if text.isascii() else MARK.sub("", unicodedata.normalize("NFD", text)))


def word_counts(column: str) -> Column:
    """The distinct words of a text and how often each occurs."""
    @F.pandas_udf("array<struct<word:string,times:int>>")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"word": w, "times": n} for w, n in Counter(words_of(text)).items()])

    return count(column)


def _best_texts(asked: pa.Table, entries: pa.Table) -> pa.Table:
    """query, most, id and score of the `most` best of these texts per query.

    asked: query, most, word; entries: word, row_key, id, weight. A text's score
    is the sum of its weights of the words asked for, rounded to six decimals.
    """
    schema = pa.schema([("query", pa.int64()), ("most", pa.int32()), ("id", pa.int64()), ("score", pa.float64())])
    if not asked.num_rows or not entries.num_rows:
        return schema.empty_table()
    entries, asked = entries.sort_by("word"), asked.sort_by("query")
    words = entries["word"].combine_chunks().dictionary_encode()
    bounds = np.searchsorted(words.indices.to_numpy(), np.arange(len(words.dictionary) + 1))
    place = {word: slice(*bounds[i:i + 2]) for i, word in enumerate(words.dictionary.to_pylist())}
    texts = entries["row_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    weights, last = entries["weight"].to_numpy(), np.iinfo(np.int64).max
    ids = np.empty(texts.max() + 1, dtype=np.int64)
    ids[texts] = entries["id"].fill_null(last).to_numpy()

    queries, most, names = asked["query"].to_numpy(), asked["most"].to_numpy(), asked["word"].to_pylist()
    starts, found = np.flatnonzero(np.diff(queries, prepend=queries[0] - 1)), []
    for first, end in zip(starts, [*starts[1:], len(names)]):
        own = [place[word] for word in names[first:end] if word in place]
        if own:
            total = np.bincount(np.concatenate([texts[w] for w in own]), np.concatenate([weights[w] for w in own]))
            near = np.flatnonzero(total)
            score, k = np.round(total[near], 6), most[first]
            if k < len(near):
                chosen = score >= np.partition(score, len(near) - k)[len(near) - k]
                near, score = near[chosen], score[chosen]
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), queries[first]), np.full(len(best), k), ids[near[best]], score[best]))
    if not found:
        return schema.empty_table()
    query, k, id_, score = map(np.concatenate, zip(*found))
    return pa.Table.from_arrays([pa.array(query), pa.array(k, pa.int32()), pa.array(id_, mask=id_ == last), pa.array(score)], schema=schema)


class WordIndex:
    """How often each word occurs in each text, stored at `root` by word.

    A search reads the buckets of the words that it asks for and, as they are
    sorted, few other words there. `texts` holds each text's number of words.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.texts = KeyedTable(spark, f"{root}/texts", "row_key string, id bigint, length int", ["row_key"])
        self.words = KeyedTable(spark, f"{root}/words", "word string, row_key string, id bigint, times int, length int", ["word"])

    def build(self, rows: DataFrame) -> None:
        """Index `rows` (row_key, id, text) in place of what was there."""
        length = F.aggregate("counts", F.lit(0), lambda n, c: n + c["times"])
        counted = rows.select("row_key", "id", word_counts("text").alias("counts")).select("*", length.alias("length")).checkpoint()
        self.texts.replace(counted, range(self.texts.buckets), "texts")
        self.words.replace(counted.select("row_key", "id", "length", F.inline("counts")), range(self.words.buckets), "words")

    def search(self, requests: DataFrame) -> DataFrame:
        """request_id, rank, id and score of the k texts that match the words of
        each request (request_id, text, k) best; ties by id.

        A word counts more the fewer texts have it (BM25). Texts without any of
        the words don't match. Requests with the same words are answered once.
        Their words go to the index, whose entries are dealt by text into groups
        of bounded size. Each group keeps its own best texts per request, so the
        many texts that share a frequent word are never listed for each request.
        """
        asked = requests.where("k > 0").select("request_id", "k", F.array_sort(F.transform(
            word_counts("text"), lambda c: c["word"])).alias("words")).checkpoint()
        queries = asked.groupBy("words").agg(F.max("k").cast("int").alias("most")).withColumn(
            "query", F.monotonically_increasing_id()).checkpoint()
        each = queries.select("query", "most", F.explode("words").alias("word"))
        entries = self.words.read(self.words.touched(each)).join(broadcast_if_small(each.select("word").distinct()), "word", "left_semi")
        texts, words = self.texts.read().agg(F.count(F.lit(1)), F.sum("length")).first()
        having = entries.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
        rarity = F.log(1 + (texts - F.col("having") + 0.5) / (F.col("having") + 0.5))
        times, average = F.col("times"), (words or 0) / max(texts, 1) or 1.0
        weight = rarity * (SATURATION + 1) * times / (
            times + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("length") / average)

        def copies(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        sides = max(1, -(-queries.count() // REQUEST_BLOCK))
        parts = max(1, -(-texts // TEXT_BLOCK), min(asked.sparkSession.sparkContext.defaultParallelism, texts // 1024))
        dealt = entries.join(broadcast_if_small(having), "word").select(
            "word", "row_key", "id", weight.alias("weight"), F.pmod(F.xxhash64("row_key"), F.lit(parts)).cast("int").alias("part"),
            copies(sides).alias("side"))
        wanted = each.withColumn("side", F.pmod("query", F.lit(sides)).cast("int")).withColumn("part", copies(parts))
        scores = wanted.groupBy("part", "side").cogroup(dealt.groupBy("part", "side")).applyInArrow(
            _best_texts, "query bigint, most int, id bigint, score double")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        best = scores.withColumn("rank", rank).where("rank <= most")
        return asked.join(queries.select("words", "query"), "words").join(best, "query").where("rank <= k").select(
            "request_id", "rank", "id", "score")
