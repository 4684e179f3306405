"""Embeddings and nearest-neighbour search over a vector column.

* Embedding: the code-point encoder is a native expression; model encoders
  run as an iterator pandas UDF that loads the model once per task.
* The vector column records its encoder and dimension in field metadata,
  so a search with another encoder or dimension is rejected.
* Exact search for one query is a scan with a top-k. Batches of queries meet
  the corpus in matrix products, group by group.
* Approximate search reads only the nearest lists of an inverted-file index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicspark import config
from civicspark.functions.vectors import codepoint_values, l2_distance, unit_scaled

META_KEY = "embedding"


def with_vector_metadata(df: DataFrame, column: str, encoder: str, dim: int) -> DataFrame:
    """Record the encoder name and dimension on the vector column."""
    return df.withMetadata(column, {META_KEY: {"encoder": encoder, "dim": dim}})


def vector_metadata(df: DataFrame, column: str = "embedding") -> dict:
    return dict(df.schema[column].metadata.get(META_KEY, {}))


def require_encoder(df: DataFrame, encoder: str, dim: int, column: str = "embedding") -> None:
    """Raise when the column was built by another encoder or dimension."""
    meta = vector_metadata(df, column)
    if meta.get("encoder") != encoder or meta.get("dim") != dim:
        raise ValueError(f"vector column holds {meta or 'no recorded encoder'}, "
                         f"not encoder {encoder!r} with dimension {dim}")


def embed_codepoints(df: DataFrame, text: Column, dim: int = config.CODEPOINT_DIM,
                     column: str = "embedding") -> DataFrame:
    """Add the code-point embedding of `text`. The text, the raw code points
    and the scaled vector are staged as columns, so each is computed once
    per row (Catalyst does not re-inline non-trivial expressions)."""
    staged = (df.withColumn("_text", F.coalesce(text, F.lit("")))
              .withColumn("_cp", codepoint_values(F.col("_text"), dim))
              .withColumn(column, unit_scaled(F.col("_cp"))).drop("_text", "_cp"))
    return with_vector_metadata(staged, column, config.CODEPOINT_ENCODER, dim)


def hashing_encoder(dim: int) -> Callable[[list[str]], np.ndarray]:
    """A model-free sentence encoder: character trigram counts hashed into
    `dim` buckets, L2-normalised. Stands in where no trained model exists."""
    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for i, t in enumerate(texts):
            padded = f"  {t.lower()} "
            for j in range(len(padded) - 2):
                h = int.from_bytes(padded[j:j + 3].encode("utf-8"), "little")
                out[i, (h * 0x9E3779B97F4A7C15 >> 7) % dim] += 1.0
            n = np.linalg.norm(out[i])
            if n > 0:
                out[i] /= n
        return out
    return encode


def character_encoder(dim: int) -> Callable[[list[str]], np.ndarray]:
    """A stand-in encoder that counts characters by code point modulo `dim`."""
    def encode(texts: list[str]) -> np.ndarray:
        points = [np.frombuffer(t.encode("utf-32-le"), "<u4") % dim for t in texts]
        return np.array([np.bincount(p, minlength=dim) for p in points], dtype=np.float32).reshape(len(texts), dim)
    return encode


def embed_with_model(df: DataFrame, text: Column, encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]],
                     encoder_name: str, dim: int, column: str = "embedding") -> DataFrame:
    """Distributed batch inference with a caller-supplied encoder.

    `encoder_factory()` runs once per task (the model loads once, not per
    batch); each Arrow batch of texts is encoded in one call.
    """
    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder_factory()
        for texts in batches:
            vecs = model(texts.fillna("").tolist())
            if vecs.shape[1] != dim:
                raise ValueError(f"encoder returned dimension {vecs.shape[1]}, expected {dim}")
            yield pd.Series(list(vecs.astype(np.float32)))

    out = df.withColumn(column, encode(text))
    return with_vector_metadata(out, column, encoder_name, dim)


def align_embedding_column(df: DataFrame, dim: int, encoder: str = config.CODEPOINT_ENCODER,
                           column: str = "embedding") -> DataFrame:
    """Add the column (all NULL) when absent; reset every vector to NULL only
    when the recorded dimension differs from `dim`; record `dim`."""
    if column not in df.columns:
        out = df.withColumn(column, F.lit(None).cast("array<float>"))
        return with_vector_metadata(out, column, encoder, dim)
    meta = vector_metadata(df, column)
    if meta.get("dim") == dim:
        return df
    out = df.withColumn(column, F.lit(None).cast("array<float>"))
    return with_vector_metadata(out, column, meta.get("encoder", encoder), dim)


# Exact search ----------------------------------------------------------------

def knn_exact(corpus: DataFrame, query: Column, k: int = 5, id_col: str = "identificador",
              column: str = "embedding") -> DataFrame:
    """The k rows nearest the query vector; NULL vectors sort last."""
    d = l2_distance(F.col(column), query)
    return (corpus.withColumn("distance", d)
            .orderBy(F.asc_nulls_last("distance"), id_col).limit(k))


# Most rows of the corpus, and queries, that one group of a batch search compares.
CORPUS_BLOCK, REQUEST_BLOCK = 32768, 16384

# Values of a distance matrix that a task holds at a time.
_MATRIX_VALUES = 1 << 22


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    matrix = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(values.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vector dimensions differ")
    return matrix.reshape(table.num_rows, -1)


def nearest_in_block(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int,
                     rough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the k nearest vectors, ties by id.

    `rough` holds squared distances from a matrix product. They only choose
    whom to measure exactly, with a margin for their rounding.
    """
    near = np.arange(len(rough))
    if k < len(rough):
        margin = 1e-9 * (1 + np.abs(rough).max() + float(query @ query))
        near = np.flatnonzero(rough <= np.partition(rough, k - 1)[k - 1] + margin)
    exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[near], exact))[:k]
    return near[best], exact[best]


def _nearest_in_groups(queries: DataFrame, rows: DataFrame, keys: list[str], id_col: str, column: str) -> DataFrame:
    """Per query (asked, query, most) its nearest rows of the groups that it is in.

    Queries and rows that share `keys` meet in matrix products. Each group keeps
    its own best for the final ranking. NULL ids come last in ties.
    """
    last = np.iinfo(np.int64).max
    schema = pa.schema([("asked", pa.int64()), ("most", pa.int32()), (id_col, pa.int64()), ("distance", pa.float64())])

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not asked.num_rows or not stored.num_rows:
            return schema.empty_table()
        vectors, wanted = _matrix(stored, column), _matrix(asked, "query")
        if vectors.shape[1] != wanted.shape[1]:
            raise ValueError("vector dimensions differ")
        ids = stored[id_col].fill_null(last).to_numpy()
        most, lengths, best = asked["most"].to_numpy(), (vectors ** 2).sum(axis=1), []
        size = max(1, _MATRIX_VALUES // len(vectors))
        for first in range(0, len(wanted), size):
            part = wanted[first:first + size]
            rough = (part ** 2).sum(axis=1)[:, None] + lengths - 2 * part @ vectors.T
            best += [nearest_in_block(vectors, ids, query, k, own) for k, query, own in zip(most[first:], part, rough)]
        counts = [len(places) for places, _ in best]
        found = ids[np.concatenate([places for places, _ in best])]
        return pa.Table.from_arrays(
            [pa.array(np.repeat(asked["asked"].to_numpy(), counts)), pa.array(np.repeat(most, counts)),
             pa.array(found, mask=found == last), pa.array(np.concatenate([d for _, d in best]))], schema=schema)

    stored = rows.select(*keys, F.col(id_col).cast("bigint"), column)
    found = queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        compare, f"asked bigint, most int, {id_col} bigint, distance double")
    order = Window.partitionBy("asked").orderBy("distance", F.asc_nulls_last(id_col))
    return found.withColumn("rank", F.row_number().over(order)).where("rank <= most")


def _answer_once(requests: DataFrame, id_col: str, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of `search` for every request, where equal queries are searched once.
    Requests without a vector, or with a k of 0 or less, get no rows."""
    asked = requests.where(F.col("query").isNotNull() & (F.col("k") > 0)).select("request_id", "query", "k").checkpoint()
    queries = asked.groupBy("query").agg(F.max("k").cast("int").alias("most")).withColumn(
        "asked", F.monotonically_increasing_id()).checkpoint()
    return asked.join(queries.select("query", "asked"), "query").drop("query").join(search(queries), "asked").where(
        "rank <= k").select("request_id", "rank", id_col, "distance")


def knn_blocks(requests: DataFrame, corpus: DataFrame, dim: int, id_col: str = "identificador",
               column: str = "embedding") -> DataFrame:
    """Per request (request_id, query, k) its k nearest rows of the corpus.

    Exact. The corpus and the queries are dealt into groups of bounded size, and
    every two groups meet in one task. So the rows that are copied grow with the
    number of groups on the other side, not with that of its rows.
    """
    rows = corpus.where(F.col(column).isNotNull()).select(id_col, column).checkpoint()
    if not rows.where(F.size(column) != dim).isEmpty():
        raise ValueError(f"vectors do not all have dimension {dim}")
    # Small corpora are dealt to all tasks, too.
    size = rows.count()
    parts = max(-(-size // CORPUS_BLOCK), min(rows.sparkSession.sparkContext.defaultParallelism, -(-size // 1024)), 1)

    def search(queries: DataFrame) -> DataFrame:
        sides = max(1, -(-queries.count() // REQUEST_BLOCK))

        def dealt(table: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
            number = F.monotonically_increasing_id()
            return table.withColumn(own, F.pmod(number, F.lit(count)).cast("int")).withColumn(
                other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

        return _nearest_in_groups(dealt(queries, "_side", sides, "_part", parts), dealt(rows, "_part", parts, "_side", sides),
                                  ["_part", "_side"], id_col, column)

    return _answer_once(requests, id_col, search)


# Inverted-file index -----------------------------------------------------------

def _nearest_centers(x: np.ndarray, ids: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the nearest center of each vector, ties to the smaller id, and
    the distance to it."""
    best, distances = [], []
    size = max(1, _MATRIX_VALUES // max(1, len(ids)))
    for first in range(0, len(x), size):
        part = x[first:first + size]
        rough = (part * part).sum(axis=1)[:, None] + (centers * centers).sum(axis=1) - 2 * part @ centers.T
        near = rough.argmin(axis=1)
        close = (rough <= rough.min(axis=1, keepdims=True) + 1e-9 * (1 + np.abs(rough).max())).sum(axis=1)
        for i in np.flatnonzero(close > 1):
            near[i] = nearest_in_block(centers, ids, part[i], 1, rough[i])[0][0]
        best.append(near)
        distances.append(np.sqrt(((part - centers[near]) ** 2).sum(axis=1)))
    return np.concatenate(best), np.concatenate(distances)


def _nearest_lists(centroids: DataFrame, count: int | None = 1) -> Callable[[Column], Column]:
    """A function from a vector column to its `count` nearest lists (None:
    all), ties to the smaller one.

    Centroids go to every task. They are as many as the index has lists, a
    parameter, whatever the size of the corpus.
    """
    rows = centroids.orderBy("list_id").collect()
    ids = np.array([r["list_id"] for r in rows], dtype=np.int64)
    centers = np.array([r["centroid"] for r in rows], dtype=np.float64)
    count = len(ids) if count is None else min(count, len(ids))

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        if count <= 0 or not len(vectors):
            return pd.Series([[]] * len(vectors))
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        if count == 1:
            return pd.Series(list(ids[_nearest_centers(x, ids, centers)[0]][:, None]))
        return pd.Series([ids[nearest_in_block(centers, ids, v, count, ((centers - v) ** 2).sum(axis=1))[0]] for v in x])

    return nearest


def _packed_points(points: DataFrame, column: str) -> DataFrame:
    """Vectors and weights as matrices, a row for each Arrow batch."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix, weights = _matrix(pa.Table.from_batches([batch]), column), batch.column("weight").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([matrix.astype("<f4").tobytes()], pa.binary()), pa.array([weights.tobytes()], pa.binary())],
                    ["matrix", "weights"])

    return points.select(column, "weight").mapInArrow(pack, "matrix binary, weights binary")


# Most vectors near a border between lists that a training step settles by itself.
BORDER_VECTORS = 32768


class _Step(NamedTuple):
    """What a pass over all vectors tells of some centers.

    `sums` and `members` are those of the vectors that keep their nearest center
    while no center moves by `reach` times its own rate. The others are few:
    `vectors` and `weights`.
    """

    sums: np.ndarray
    members: np.ndarray
    cost: float
    reach: float
    vectors: np.ndarray
    weights: np.ndarray


def _nearest_members(packed: DataFrame, ids: np.ndarray, centers: np.ndarray, rates: np.ndarray, share: int) -> _Step:
    """Place all vectors at their nearest centers; every task returns sums per
    center and the `share` vectors that centers moving at these rates could
    first take over."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members, cost, reach = np.zeros_like(centers), np.zeros(len(ids)), 0.0, math.inf
        border = np.zeros((0, centers.shape[1])), np.zeros(0), np.zeros(0), np.zeros(0, dtype=np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            weights = np.frombuffer(row["weights"])
            x = np.frombuffer(row["matrix"], "<f4").reshape(len(weights), -1).astype(np.float64)
            best, distance = _nearest_centers(x, ids, centers)
            cost += float(weights @ distance ** 2)
            squares = (x * x).sum(axis=1)[:, None] + (centers * centers).sum(axis=1) - 2 * x @ centers.T
            # How much farther each other center is, less what rounding can add.
            farther = np.sqrt(np.maximum(squares - 1e-9 * (1 + squares.max()), 0)) - distance[:, None]
            farther /= rates[best][:, None] + rates
            farther[np.arange(len(x)), best] = np.inf
            slack = farther.min(axis=1)
            x, weights, slack, best = (np.concatenate(pair) for pair in zip(border, (x, weights, slack, best)))
            order = np.argsort(slack, kind="stable")
            near, far = order[:share], order[share:]
            border = x[near], weights[near], slack[near], best[near]
            if len(far):
                reach = min(reach, float(slack[far[0]]))
                members += np.bincount(best[far], weights[far], len(ids))
                for i in np.unique(best[far]):
                    own = far[best[far] == i]
                    sums[i] += weights[own] @ x[own]
        yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (
            sums, members, np.array([cost, reach]), border[0], border[1])], ["sums", "members", "totals", "vectors", "weights"])

    rows = packed.mapInArrow(place, "sums binary, members binary, totals binary, vectors binary, weights binary").collect()
    parts = {name: [np.frombuffer(row[name]) for row in rows] for name in ("sums", "members", "totals", "vectors", "weights")}
    totals = np.array(parts["totals"])
    return _Step(sum(parts["sums"]).reshape(centers.shape), sum(parts["members"]), math.fsum(totals[:, 0]), totals[:, 1].min(),
                 np.concatenate(parts["vectors"]).reshape(-1, centers.shape[1]), np.concatenate(parts["weights"]))


def _settled(packed: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Move centers to the means of their nearest vectors until nothing changes.

    Most of these moves are small and change only vectors near a border between
    two lists. So after a pass over all vectors the moves go on with those alone,
    for as long as no other vector can have got another nearest center. The
    result is the same as if each move had looked at all vectors.
    """
    cost, rates = math.inf, np.ones(len(centers))
    share = -(-BORDER_VECTORS // packed.rdd.getNumPartitions())
    while True:
        ids, start = np.array(sorted(centers), dtype=np.int64), np.array([centers[i] for i in sorted(centers)], dtype=np.float64)
        step = _nearest_members(packed, ids, start, rates, share)
        if step.cost >= cost:
            return centers
        cost, points, before = step.cost, start, None
        while True:
            best = _nearest_centers(step.vectors, ids, points)[0]
            if before is not None and (best == before).all():
                return centers
            members, sums = step.members + np.bincount(best, step.weights, len(ids)), step.sums.copy()
            for i in np.unique(best):
                sums[i] += step.weights[best == i] @ step.vectors[best == i]
            # A list that has lost all its vectors is left out.
            centers = {int(i): total / n for i, total, n in zip(ids, sums, members) if n > 0}
            if len(centers) < len(ids):
                rates = np.ones(len(centers))
                break
            before, points = best, np.array(list(centers.values()))
            moved = np.sqrt(((points - start) ** 2).sum(axis=1))
            if (moved >= step.reach * rates).any():
                # What has moved most is likely to go on.
                rates = np.maximum(moved / moved.max(), 0.3)
                break


def ivf_build(corpus: DataFrame, lists: int = 100, seed: int = 42, max_iter: int = 20, starts: int = 3,
              column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """(centroids(list_id, centroid), rows of the corpus with their list_id).

    k-means from several random starts, of which the tightest is kept: a poor
    start can leave most vectors in one list. Its steps go on until the lists
    get no tighter, so every vector's list is its nearest centroid (ties to
    the smaller list) and every centroid the mean of its vectors. `lists` is
    capped at the number of distinct vectors; NULL vectors are left out.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark, schema = corpus.sparkSession, "list_id int, centroid array<double>"
    vecs = corpus.where(F.col(column).isNotNull()).checkpoint()
    # Equal vectors are placed once, with their number as weight.
    points = vecs.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    features = points.select("weight", array_to_vector(F.col(column)).alias("features")).cache()
    k = min(lists, points.count())
    if k > 1:
        models = [KMeans(k=k, seed=seed + i, maxIter=max_iter, initMode="random", weightCol="weight").fit(features)
                  for i in range(starts)]
        centers = dict(enumerate(min(models, key=lambda m: m.summary.trainingCost).clusterCenters()))
    else:
        centers = {i: np.array(row[column], dtype=np.float64) for i, row in enumerate(points.take(k))}
    features.unpersist()
    if k > 1:
        centers = _settled(_packed_points(points, column).checkpoint(), centers)
    centroids = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in sorted(centers.items())], schema)
    return centroids, vecs.withColumn("list_id", _nearest_lists(centroids)(F.col(column))[0])


# Most rows of one list joined in one group; a larger list is split into
# hash blocks, and each request probing it is copied once per block.
BLOCK_ROWS = 50_000


def knn_ivf(assigned: DataFrame, centroids: DataFrame, query: Column, k: int = 5, probes: int = 1,
            id_col: str = "identificador", column: str = "embedding") -> DataFrame:
    """Exact distances over the rows of the `probes` lists nearest the query.

    The lists are known before the search starts, so a table partitioned by
    `list_id` is read in their folders only.
    """
    near = centroids.orderBy(l2_distance(F.col("centroid"), query), "list_id").limit(probes).select("list_id").collect()
    return knn_exact(assigned.where(F.col("list_id").isin([row["list_id"] for row in near])), query, k, id_col, column)


def knn_batch(requests: DataFrame, assigned: DataFrame, centroids: DataFrame, default_k: int = 5,
              probes: int | None = 1, id_col: str = "identificador", column: str = "embedding",
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per request (request_id, query, k), the k nearest rows of its `probes`
    nearest lists; with None of all lists, which is exact.

    Lists larger than `block_rows` are searched in hash blocks. Each block keeps
    its own k best before the ranking per request, so a hot list is spread
    over many tasks and few of its rows are shuffled again.
    """
    # One row per list, so the table is as small as the index has lists.
    blocks = F.broadcast(assigned.groupBy("list_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_blocks")))
    rows = assigned.join(blocks, "list_id").withColumn(
        "_block", F.pmod(F.xxhash64(id_col, column), F.col("_blocks")).cast("int")).drop("_blocks")

    def search(queries: DataFrame) -> DataFrame:
        placed = queries.withColumn("list_id", F.explode(_nearest_lists(centroids, probes)(F.col("query"))))
        placed = placed.join(blocks, "list_id").withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
        return _nearest_in_groups(placed, rows, ["list_id", "_block"], id_col, column)

    return _answer_once(requests.withColumn("k", F.coalesce("k", F.lit(default_k))), id_col, search)


# Vectors of one block of the search for similar pairs.
PAIR_BLOCK = 16384


def _within(a: np.ndarray, b: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the rows of `a` and `b` that lie within the threshold, with a
    margin for rounding, a few million at a time. With `same` each pair once."""
    lengths, size = (b * b).sum(axis=1), max(1, _MATRIX_VALUES // max(1, len(b)))
    for first in range(0, len(a), size):
        part = a[first:first + size]
        own = (part * part).sum(axis=1)
        margin = threshold * threshold * (1 + 1e-9) + 1e-12 * (own.max() + lengths.max())
        x, y = np.nonzero(part @ (-2 * b.T) + lengths <= (margin - own)[:, None])
        x += first
        yield (x[x < y], y[x < y]) if same else (x, y)


def _close_vectors(points: DataFrame, threshold: float) -> DataFrame:
    """Pairs (_v, _w) of points (_v, _x) that may lie within the threshold.

    The points are cut into blocks by their first coordinate. Two blocks meet in
    a matrix product unless these coordinates lie too far apart.
    """
    count = max(1, -(-points.count() // PAIR_BLOCK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if found:
            table = pa.Table.from_batches(found)
            x = _matrix(table, "_x")
            yield pa.RecordBatch.from_pydict({
                "block": [TaskContext.get().partitionId()], "low": [x[:, 0].min()], "high": [x[:, 0].max()],
                "ids": [table["_v"].to_numpy().tobytes()], "points": [x.tobytes()]}, schema=pa.schema([
                    ("block", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("ids", pa.binary()), ("points", pa.binary())]))

    blocks = points.repartitionByRange(count, F.col("_x")[0], "_v").mapInArrow(
        pack, "block int, low double, high double, ids binary, points binary").checkpoint()
    # A row per block, whatever the number of its points.
    spans = blocks.select("block", "low", "high")
    a, b = spans.toDF("a", "a_low", "a_high"), F.broadcast(spans.toDF("b", "b_low", "b_high"))
    reach = F.lit(threshold * (1 + 1e-9)) + F.lit(1e-12) * (F.abs("a_high") + F.abs("b_low"))
    meetings = a.join(b, (F.col("a") <= F.col("b")) & (F.col("b_low") - F.col("a_high") <= reach)).select(
        "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["points"]).reshape(len(row["ids"]) // 8, -1))
                 for batch in batches for row in batch.to_pylist()]
        (ids, x), (others, y) = sides[0], sides[-1]
        for left, right in _within(x, y, threshold, len(sides) == 1):
            yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(others[right])], ["_v", "_w"])

    return blocks.drop("low", "high").join(F.broadcast(meetings), "block").groupBy("a", "b").applyInArrow(
        compare, "_v bigint, _w bigint")


def similar_pairs(corpus: DataFrame, threshold: float = 0.05, id_col: str = "identificador",
                  column: str = "embedding", bound_dims: int = 16) -> DataFrame:
    """Pairs of rows with different ids whose vectors lie within `threshold`.

    Equal vectors are compared once: pairs are found between distinct vectors and
    then between the rows that have them.

    Vectors are projected onto the corpus's first principal components
    (orthonormal directions). The distance between two projections is a lower
    bound of the true one. Projections are compared in matrix products, block by
    block; the exact distance decides on the few pairs that they leave.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector, vector_to_array

    # Materialized once: the PCA fit and all joins read them.
    rows = corpus.where(F.col(column).isNotNull()).select(id_col, column).distinct().checkpoint()
    vecs = rows.select(column).distinct().withColumn("_v", F.monotonically_increasing_id()).checkpoint()
    first = vecs.select(F.size(column).alias("n")).first()
    if first is None:
        return vecs.sparkSession.createDataFrame([], f"id_a {dict(rows.dtypes)[id_col]}, "
                                                     f"id_b {dict(rows.dtypes)[id_col]}, distance double")
    feats = vecs.withColumn("_f", array_to_vector(F.col(column)))
    pca = PCA(k=max(1, min(bound_dims, first["n"])), inputCol="_f", outputCol="_p").fit(feats)
    pairs = _close_vectors(pca.transform(feats).select("_v", vector_to_array("_p").alias("_x")), threshold)
    close = pairs.join(vecs.withColumnRenamed(column, "va"), "_v").join(
        vecs.select(F.col("_v").alias("_w"), F.col(column).alias("vb")), "_w").select(
        "_v", "_w", l2_distance("va", "vb").alias("distance")).where(F.col("distance") <= F.lit(threshold))

    members = rows.join(vecs, column).select(id_col, "_v")
    a, b = members.withColumnRenamed(id_col, "a"), members.select(F.col(id_col).alias("b"), F.col("_v").alias("_w"))
    equal = a.join(b, F.col("_v") == F.col("_w")).where("a < b").select("a", "b", F.lit(0.0).alias("distance"))
    found = equal.union(close.join(a, "_v").join(b, "_w").where("a <> b").select("a", "b", "distance"))
    return found.groupBy(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b")).agg(
        F.min("distance").alias("distance"))
