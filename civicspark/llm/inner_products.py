"""Exact search for the largest inner products, by distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicspark.session import new_output_dir

# Rows that are looked at to choose pivots, and most pivots.
SAMPLE_ROWS, MAX_PIVOTS = 2048, 256
# Annuli around each pivot, rows that each should have, and most rows of a part of one.
RINGS, RING_ROWS, PART_ROWS = 4, 2048, 4096
# How many annuli each query has seen after the first steps; the last step goes on to the bound.
EXPANSIONS = (2, 12)
# Vectors whose squared length reaches this could have products beyond 64 bits.
LONGEST = 2.0 ** 62

_NO_ID = np.iinfo(np.int64).max
_LEAST = np.iinfo(np.int64).min
_PART = "cell bigint, ids binary, vectors binary, queries binary"
_ASKED = "asking bigint, cell_first bigint, cell_last bigint, places binary, asked_ids binary, asked_vectors binary, floors binary"
_FOUND = "query bigint, query_id bigint, vec_id bigint, score bigint"


def _matrix(cells: pa.Array, dim: int) -> np.ndarray:
    """Lists of integers as rows of a matrix, filled up with zeros."""
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    sizes, values = np.diff(cells.offsets.to_numpy()), cells.flatten().to_numpy(zero_copy_only=False)
    if (sizes == dim).all():
        return values.reshape(-1, dim)
    out = np.zeros((len(cells), dim), dtype=np.int64)
    out[np.arange(dim) < sizes[:, None]] = values
    return out


def _stored(matrix: np.ndarray) -> bytes:
    small = not matrix.size or np.abs(matrix).max() < 1 << 15
    return matrix.astype("<i2" if small else "<i8").tobytes()


def _loaded(data: bytes, rows: int, dim: int) -> np.ndarray:
    return np.frombuffer(data, "<i8" if len(data) == 8 * rows * dim else "<i2").reshape(rows, dim)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` rows, each the farthest from those before it."""
    sample = sample.astype(np.float64)
    chosen, far = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    return np.stack([np.sqrt(((vectors - pivot) ** 2).sum(axis=1)) for pivot in pivots], axis=1)


def product_bounds(queries: np.ndarray, pivots: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """What no product of a query with a vector of each annulus exceeds.

    `rings` has rows (pivot, nearest, farthest, longest vector). A vector at
    distance r from its pivot is at least |d - r| from a query at distance d,
    and twice the product is the sum of both squared lengths less that
    distance squared. It also exceeds the pivot's own product by at most r
    times the query's length. A little is added for rounding.
    """
    pivot, near, far, longest = rings[:, 0].astype(int), rings[:, 1], rings[:, 2], rings[:, 3]
    squares = (queries ** 2).sum(axis=1)[:, None]
    away = distances(queries, pivots)[:, pivot]
    gap = np.maximum(0, np.maximum(away - far, near - away))
    by_distance = (squares + longest ** 2 - gap ** 2) / 2
    by_pivot = (queries @ pivots.T)[:, pivot] + np.sqrt(squares) * far
    return np.minimum(by_distance, by_pivot) + 1e-9 * (squares + longest ** 2 + away ** 2) + 1e-6


def best_products(queries: np.ndarray, vectors: np.ndarray, floors: np.ndarray, k: int,
                  own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, product) of each query's k largest products that reach
    its floor, ties to the vector that comes first. `own` excludes one vector
    per query."""
    longest = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (queries, vectors)]
    exact = np.float64 if longest[0] * longest[1] < 2.0 ** 52 else np.int64
    products = (queries.astype(exact) @ vectors.astype(exact).T).astype(np.int64)
    if own is not None:
        products[np.arange(len(queries)), own] = _LEAST
    if k < len(vectors):
        floors = np.maximum(floors, np.partition(products, len(vectors) - k, axis=1)[:, len(vectors) - k])
    query, vector = np.nonzero(products >= np.maximum(floors, _LEAST + 1)[:, None])
    score = products[query, vector]
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], vector[kept], score[kept]


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20,
                     expansions: Sequence[int] = EXPANSIONS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k largest inner
    products with the other rows, ties to the smaller vec_id.

    `vectors` has `vec_id` and `vector`, a list of whole numbers; `is_query`
    says which rows ask. Exact. Every vector is keyed by its nearest pivot and
    its distance to it, and stored in annuli around the pivots. Queries visit
    the most promising annuli first and stop where the triangle inequality
    shows that no further one can hold a product as large as their k-th best.

    Null vectors, those with null elements and those of a squared length of
    2**62 or more take no part; shorter ones count as filled up with zeros. A
    row never meets itself, but repeated rows meet each other. Rows without an
    id come last in ties. With fewer than k other rows, all are returned; an
    empty table gives no rows. Other columns are ignored.

    Large annuli are cut into parts of a few thousand rows, so a task compares
    two small matrices whatever the size of an annulus. Pivots are chosen from
    a sample of bounded size; they affect only the speed.
    """
    spark = vectors.sparkSession
    folder = new_output_dir(spark, "products")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    v = F.col("vector").cast("array<bigint>")
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), v.alias("vector"), length.alias("length"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("length") < LONGEST ** 0.5)
    n, dim = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    dim = max(dim, 1)
    sample = rows.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toArrow()["vector"]
    pivots = choose_pivots(_matrix(sample, dim), min(MAX_PIVOTS, -(-n // (RINGS * RING_ROWS))))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            away = distances(_matrix(batch.column("vector"), dim).astype(np.float64), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(away.min(axis=1)),
                 pa.array(np.arange(row, row + batch.num_rows))], [*batch.schema.names, "pivot", "distance", "row"])
            row += batch.num_rows

    index = stored(rows.mapInArrow(keyed, "vec_id bigint, vector array<bigint>, length double, asks boolean, "
                                          "pivot int, distance double, row bigint"), "keyed")
    # A few rows per pivot, so these tables are as small as the number of pivots.
    edges = F.broadcast(index.groupBy("pivot").agg(F.percentile_approx(
        "distance", [i / RINGS for i in range(1, RINGS)], 1000).alias("edges")))
    index = index.join(edges, "pivot").withColumn("ring", F.size(F.filter("edges", lambda e: e < F.col("distance"))))
    parts = F.ceil(F.count(F.lit(1)) / PART_ROWS)
    rings = index.groupBy("pivot", "ring").agg(
        F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("length").alias("longest"),
        parts.alias("parts")).withColumn("last", F.sum("parts").over(Window.orderBy("pivot", "ring"))).collect()
    bounds = np.array([[r["pivot"], r["near"], r["far"], r["longest"]] for r in rings])
    cells = np.array([[r["last"] - r["parts"], r["last"] - 1] for r in rings])
    firsts = F.broadcast(spark.createDataFrame(
        [(r["pivot"], r["ring"], r["last"] - r["parts"], r["parts"]) for r in rings],
        "pivot int, ring int, first bigint, parts bigint"))

    def packed(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        return pa.table({
            "cell": table["cell"][:1], "ids": [ids[order].astype("<i8").tobytes()],
            "vectors": [_stored(_matrix(table["vector"], dim)[order])],
            "queries": [np.flatnonzero(table["asks"].to_numpy()[order]).astype("<i4").tobytes()]})

    annuli = stored(index.join(firsts, ["pivot", "ring"]).select(
        "vec_id", "vector", "asks", (F.col("first") + F.pmod(F.xxhash64("row"), "parts")).alias("cell")
    ).groupBy("cell").applyInArrow(packed, _PART), "annuli")

    def step(first: int, last: int | None):
        """Sends the queries of a part to their next annuli within the bound."""
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    places, ids = np.frombuffer(row["queries"], "<i4"), np.frombuffer(row["ids"], "<i8")
                    asked = _loaded(row["vectors"], len(ids), dim)[places]
                    floors = np.full(len(ids), _LEAST)
                    for reached in row["floors"] or ():
                        floors[reached["place"]] = reached["floor"]
                    floors = floors[places]
                    most = product_bounds(asked.astype(np.float64), pivots, bounds)
                    turn = np.argsort(np.argsort(-most, axis=1, kind="stable"), axis=1)
                    wanted = (most >= floors[:, None]) & (turn >= first) & (turn < (last or len(rings)))
                    to = np.flatnonzero(wanted.any(axis=0))
                    who = [np.flatnonzero(wanted[:, ring]) for ring in to]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["cell"]] * len(to), pa.int64()), pa.array(cells[to, 0]), pa.array(cells[to, 1]),
                        pa.array([places[w].tobytes() for w in who], pa.binary()),
                        pa.array([ids[places[w]].tobytes() for w in who], pa.binary()),
                        pa.array([_stored(asked[w]) for w in who], pa.binary()),
                        pa.array([floors[w].tobytes() for w in who], pa.binary())],
                        [c.split()[0] for c in _ASKED.split(", ")])
        return ask

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, places, asked = (np.frombuffer(row[name], kind) for name, kind in (
                    ("ids", "<i8"), ("places", "<i4"), ("asked_ids", "<i8")))
                query, vector, score = best_products(
                    _loaded(row["asked_vectors"], len(places), dim), _loaded(row["vectors"], len(ids), dim),
                    np.frombuffer(row["floors"], "<i8"), k, places if row["asking"] == row["cell"] else None)
                found = ids[vector]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((row["asking"] << 32) + places[query].astype(np.int64)), pa.array(asked[query]),
                     pa.array(found, mask=found == _NO_ID), pa.array(score)], [c.split()[0] for c in _FOUND.split(", ")])

    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    asking = annuli.where(F.octet_length("queries") > 0)
    floors = spark.createDataFrame([], "at bigint, floors array<struct<place:int,floor:bigint>>")
    best = spark.createDataFrame([], _FOUND + ", rank int")
    steps = [*(s for s in expansions if s < len(rings)), None]
    for number, (first, last) in enumerate(zip([0, *steps], steps)):
        asked = asking.join(floors, asking["cell"] == floors["at"], "left").select(
            "cell", "ids", "vectors", "queries", "floors").mapInArrow(step(first, last), _ASKED)
        met = asked.withColumn("cell", F.explode(F.sequence("cell_first", "cell_last"))).drop(
            "cell_first", "cell_last").join(annuli.drop("queries"), "cell")
        found = met.mapInArrow(compare, _FOUND).union(best.drop("rank"))
        best = stored(found.withColumn("rank", ranked).where(F.col("rank") <= k), f"best-{number}")
        floors = best.where(F.col("rank") == k).groupBy(F.shiftright("query", 32).alias("at")).agg(F.collect_list(
            F.struct(F.col("query").bitwiseAND(0xFFFFFFFF).cast("int").alias("place"), F.col("score").alias("floor"))).alias("floors"))
    return best.select("query_id", "rank", "vec_id", "score")
