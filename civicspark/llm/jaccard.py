"""Similarity join of documents on the Jaccard similarity of word shingles.

A size-aware, heavy-light set join. Two sets link when they share at least 80 %
of all their shingles. Most documents share too little with the whole corpus to
link with anything, and leave early:

1. Sets that are equal form a class, and one document stands for it.
2. Any two linked sets share enough of their smallest hashes, so a document
   whose smallest hashes are too seldom found elsewhere has no link.
3. Of the others, whole sets are counted. Those with too few repeated shingles
   leave. Shingles are ordered from rare to frequent.
4. Small sets list every pair among their rarest shingles, of which linked sets
   share one; large sets list single shingles. The bound between small and
   large is where the estimated number of comparisons is least.
5. Documents that meet in lists, directly or through others, form a family.
   Families are compared exactly, each in a task. Too large ones are compared
   list by list and block by block instead.

All steps keep every possible link; only the order of work depends on the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.exchange import SHARD_KEYS, joined, repeated_keys, requests
from civicspark.llm.texts import blocks, mix, shingle_sets
from civicspark.operators.components import connected_components
from civicspark.operators.rows import broadcast_if_small
from civicspark.session import new_output_dir

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_BYTES = 3 << 20
SMALL_LIMIT = 64
FAMILY_DOCS = 3000
_EXTRA = 10  # of a hundred shingles, so many more are looked at in step 2

_BLOCKS = "block bigint, doc_id binary, n binary, digest binary, keys binary, sizes binary"


def least_overlap(n):
    """Fewest shingles that a set of n shares with any set it links to."""
    return (n * PERCENT + 99) // 100


def _looked_at(n: int) -> tuple[int, int]:
    """How many of a set's smallest hashes step 2 looks at, and how many of
    them a linked set must share."""
    shared = min(int(least_overlap(n)), n * _EXTRA // 100 + 1)
    return n - int(least_overlap(n)) + shared, shared


def text_sets(texts: pa.Array) -> list[np.ndarray]:
    """Shingles of every text. Texts are hashed in parts, since hashing takes
    many times the memory of what is hashed."""
    return [s for part in blocks(texts, lower=True) for s in shingle_sets(part, SHINGLE_WORDS)]


def _set_blocks(docs: DataFrame, whole: bool) -> DataFrame:
    """Blocks of documents with their shingles: all, or those step 2 needs."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for block in blocks(batch.column(1), max_bytes=BLOCK_BYTES):
                sets = text_sets(batch.column(1).slice(block.first, len(block)))
                kept = sets if whole else [s[:_looked_at(len(s))[0]] for s in sets]
                row = (number, ids[block.first:block.first + len(block)].tobytes(),
                       np.array([len(s) for s in sets], "<i4").tobytes(),
                       b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets),
                       np.concatenate(kept).tobytes(), np.array([len(s) for s in kept], "<i4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0]], pa.int64()), *[pa.array([v], pa.binary()) for v in row[1:]]],
                    ["block", "doc_id", "n", "digest", "keys", "sizes"])
                number += 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null").mapInArrow(cut, _BLOCKS)


def _distinct_sets(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's keys, counting equal sets once."""
    sizes = np.frombuffer(row["sizes"], "<i4")
    digests = np.frombuffer(row["digest"], "V16")
    first = np.zeros(len(sizes), dtype=bool)
    first[np.unique(digests, return_index=True)[1]] = True
    return np.unique(np.frombuffer(row["keys"], "<u8")[np.repeat(first, sizes)], return_counts=True)


def _with_counts(table: DataFrame, shards: int, each, schema: str) -> DataFrame:
    """`each` block row with its keys that occur at least twice, and how often."""
    counted = repeated_keys(requests(table.select("block", "digest", "keys", "sizes"), shards, _distinct_sets))

    def meet(rows: pa.Table, found: pa.Table) -> pa.Table:
        keys, counts = joined(found["keys"], "<u8")[0], joined(found["counts"], "<u4")[0]
        order = np.argsort(keys)
        return each({n: rows[n][0].as_py() for n in rows.column_names}, keys[order], counts[order])

    return table.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(meet, schema)


def _look_up(own: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(own), dtype=np.int64)
    place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
    return np.where(keys[place] == own, counts[place], 0).astype(np.int64)


def _possible(row: dict, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Step 2: documents with enough repeated hashes among the smallest."""
    ids, n, sizes = (np.frombuffer(row[c], t) for c, t in (("doc_id", "<i8"), ("n", "<i4"), ("sizes", "<i4")))
    text = np.repeat(np.arange(len(ids)), sizes)
    shared = np.bincount(text[_look_up(np.frombuffer(row["keys"], "<u8"), keys, counts) > 0], minlength=len(ids))
    wanted = np.array([_looked_at(int(k))[1] for k in n])
    return pa.table({"doc_id": ids[(shared >= wanted) & (n > 0)]})


_LIVE = "doc_id bigint, n int, keys binary, rare int, small_cost bigint, large_cost bigint"


def _live(row: dict, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Step 3: documents with enough repeated shingles, from rare to frequent.

    `rare` is how many of the repeated shingles a linked set must share one
    of. The costs are the documents met in lists of pairs, and of shingles.
    """
    ids, sizes = np.frombuffer(row["doc_id"], "<i8"), np.frombuffer(row["sizes"], "<i4")
    own = np.frombuffer(row["keys"], "<u8")
    found = _look_up(own, keys, counts)
    out, start = [], 0
    for doc_id, n in zip(ids.tolist(), sizes.tolist()):
        mine, often = own[start:start + n], found[start:start + n]
        start += n
        repeated = np.flatnonzero(often)
        least = int(least_overlap(n))
        if len(repeated) >= least > 0:
            repeated = repeated[np.lexsort((mine[repeated], often[repeated]))]
            rare = len(repeated) - least + 1
            met = often[repeated]
            pairs = int((met[:rare + 1] * np.arange(len(met[:rare + 1]) - 1, -1, -1)).sum())
            out.append((doc_id, n, mine[repeated].tobytes(), rare, pairs, int(met[:rare].sum())))
    return pa.table([pa.array(c, t) for c, t in zip(
        list(zip(*out)) or [[]] * 6, (pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int64()))],
        names=["doc_id", "n", "keys", "rare", "small_cost", "large_cost"])


def small_bound(live: DataFrame) -> int:
    """Step 4: the largest small set, so that the fewest documents are met."""
    costs = live.where(F.col("n") <= SMALL_LIMIT).groupBy("n").agg(
        F.sum(F.col("small_cost") - F.col("large_cost")).alias("more")).orderBy("n").collect()  # at most 64 rows
    best, total, least = 0, 0, 0
    for row in costs:
        total += row["more"]
        if total < least:
            best, least = row["n"], total
    return best


def _lists(live: DataFrame, bound: int) -> DataFrame:
    """Step 4: (key, doc_id) of every list that a document stands in."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [np.zeros(0, dtype=np.uint64)], []
            for doc_id, n, raw, rare in zip(*(batch.column(i).to_pylist() for i in range(4))):
                own = np.frombuffer(raw, "<u8")
                if n <= bound:
                    first, second = np.triu_indices(min(len(own), rare + 1), 1)
                    keys.append(mix(own[first] + mix(own[second]) + mix(own[second] + mix(own[first]))))
                    ids.append(np.full(len(first), doc_id))
                if 100 * n >= PERCENT * (bound + 1):  # may link with a large set
                    keys.append(own[:rare])
                    ids.append(np.full(rare, doc_id))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)),
                 pa.array(np.concatenate(ids) if ids else [], pa.int64())], ["key", "doc_id"])

    return live.select("doc_id", "n", "keys", "rare").mapInArrow(write, "key bigint, doc_id bigint")


def compare(ids: np.ndarray, n: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Step 5: the smallest linked id of every set, directly or through others.

    Each set is compared with the later ones it isn't joined with yet, so a
    group of near copies takes few comparisons.
    """
    order = np.argsort(ids)
    ids, n, sets = ids[order], n[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    group = np.arange(len(ids))
    mark = np.zeros(place.max() + 1 if len(place) else 1, dtype=bool)
    total = np.zeros(len(place) + 1, dtype=np.int64)
    for i in range(len(ids) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        own = place[ends[i] - sizes[i]:ends[i]]
        mark[own] = True
        rest = ends[i]
        np.cumsum(mark[place[rest:]], out=total[1:len(place) - rest + 1])
        shared = total[ends[i + 1:] - rest] - total[ends[i + 1:] - sizes[i + 1:] - rest]
        mark[own] = False
        linked = np.flatnonzero(100 * shared >= PERCENT * (n[i] + n[i + 1:] - shared)) + i + 1
        joined_groups = np.unique(np.append(group[linked], group[i]))
        if len(joined_groups) > 1:
            group[np.isin(group, joined_groups)] = joined_groups[0]
    out = np.empty(len(ids), dtype=np.int64)
    out[order] = ids[group]
    return out


def _compared(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(k, "<u8") for k in table["keys"].to_pylist()]
    return pa.table({"a": ids, "b": compare(ids, table["n"].to_numpy().astype(np.int64), sets)})


def _large_family_links(lists: DataFrame, members: DataFrame) -> DataFrame:
    """Links in families too large for a task: each list is cut into blocks,
    and every two blocks are compared in a task."""
    inside = lists.join(members.select("doc_id"), "doc_id")
    parts = inside.groupBy("key").agg(F.ceil(F.count(F.lit(1)) * 2 / FAMILY_DOCS).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = inside.join(parts, "key").withColumn("mine", mine).select("*", other.alias("other")).select(
        "key", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"), "doc_id")
    return met.join(members, "doc_id").groupBy("key", "x", "y").applyInArrow(
        lambda table: _compared(table), "a bigint, b bigint").where("a <> b").distinct()


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs`.

    Words are lower-cased (A-Z) and split at white space. A text's set is its
    distinct runs of five words, or its whole word sequence if it has fewer;
    a null text or one without words has none, and links with nothing.
    `component_id` is the smallest doc_id that links reach. Rows without an id
    get no component and link with nothing; repeated ids count as one document
    per distinct text, and their components join. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "similar")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def shards(table: DataFrame) -> int:
        return 1 + (table.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // (8 * SHARD_KEYS)

    first = stored(_set_blocks(docs, whole=False), "smallest")
    every = first.select("doc_id", "n", "digest").mapInArrow(_unpacked, "doc_id bigint, n int, digest binary")
    every = stored(every, "sets")
    classes = every.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    possible = _with_counts(first, shards(first), _possible, "doc_id bigint")
    chosen = stored(possible.distinct().join(classes.select(F.col("first").alias("doc_id")), "doc_id"), "possible")

    whole = stored(_set_blocks(docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id"), True), "whole")
    live = stored(_with_counts(whole, shards(whole), _live, _LIVE), "live")
    lists = stored(_lists(live, small_bound(live)), "lists")
    heads = lists.groupBy("key").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("size"))
    meets = lists.join(heads.where("size > 1"), "key").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    families = connected_components(meets.distinct()).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = live.select("doc_id", "n", "keys").join(families.join(sizes, "family"), "doc_id")
    links = stored(members.where(F.col("size") <= FAMILY_DOCS).groupBy("family").applyInArrow(
        lambda table: _compared(table), "a bigint, b bigint"), "links")
    large = families.join(sizes.where(F.col("size") > FAMILY_DOCS), "family")
    if large.limit(1).count():
        apart = _large_family_links(lists, live.select("doc_id", "n", "keys").join(large.select("doc_id"), "doc_id"))
        links = links.union(connected_components(apart))

    joined_classes = classes.join(links, classes["first"] == links["a"], "left").select(
        "digest", F.coalesce("b", "first").alias("component_id"))
    out = every.join(joined_classes, "digest", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    unnamed = _set_blocks(docs.where("doc_id is null").select(F.lit(0).alias("doc_id"), "text"), whole=False)
    none = F.lit(None).cast("bigint")
    return out.union(unnamed.select("doc_id", "n", "digest").mapInArrow(
        _unpacked, "doc_id bigint, n int, digest binary").select(none, F.col("n").cast("bigint"), none))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, n, digests in zip(*(c.to_pylist() for c in batch.columns)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(ids, "<i8")), pa.array(np.frombuffer(n, "<i4")),
                 pa.array([digests[i:i + 16] for i in range(0, len(digests), 16)], pa.binary())],
                ["doc_id", "n", "digest"])
