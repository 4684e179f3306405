"""A compressed vector index that later rows are inserted into."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.functions.vectors import l2_distance
from civicspark.session import path_exists
from civicspark.sources.upkeep import KeyedTable

# Vectors that the index is trained on at most, and its rounds of averaging.
TRAIN_ROWS, ROUNDS = 20_000, 12
LISTS, PIECE, CODES = 32, 4, 256
# Lists that a request looks into, and candidates that are measured exactly for each row it wants.
PROBES, WIDEN = 10, 12
# Rows and requests that a task compares at a time.
ROW_BLOCK, REQUEST_BLOCK = 8192, 512
# Blocks of rows, and of requests, of one list that meet in the same task.
ROW_BLOCKS, REQUEST_BLOCKS = 8, 16


def centres(points: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """Up to `count` centres of the points, each the mean of those nearest it."""
    distinct = np.unique(points, axis=0)
    chosen = distinct[np.random.default_rng(seed).permutation(len(distinct))[:count]].astype(np.float64)
    for _ in range(ROUNDS if len(chosen) < len(distinct) else 0):
        near = nearest(points, chosen)
        sizes = np.bincount(near, minlength=len(chosen))
        sums = np.stack([np.bincount(near, weights=column, minlength=len(chosen)) for column in points.T], axis=1)
        chosen = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], chosen)
    return chosen


def nearest(points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return ((chosen ** 2).sum(axis=1) - 2 * points @ chosen.T).argmin(axis=1)


def nearest_codes(codes: np.ndarray, pieces: list[np.ndarray], points: np.ndarray, counts: list[int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each point the places of its nearest codes, as many as `counts` says,
    and the squared distances to what they stand for. Ties go to the first.

    A matrix product chooses whom to measure, with a margin for its rounding.
    """
    typical = np.concatenate([piece[codes[:, p]] for p, piece in enumerate(pieces)], axis=1)
    lengths = (typical ** 2).sum(axis=1)
    found, distances = [], []
    for point, count, rough in zip(points, counts, lengths - 2 * points @ typical.T):
        near = np.arange(len(rough))
        if count < len(rough):
            margin = 1e-9 * (1 + np.abs(rough).max() + float(point @ point))
            near = np.flatnonzero(rough <= np.partition(rough, count - 1)[count - 1] + margin)
        # Added up one by one, so that equal codes are equally far.
        away = np.cumsum((typical[near] - point) ** 2, axis=1)[:, -1]
        best = np.argsort(away, kind="stable")[:count]
        found.append(near[best])
        distances.append(away[best])
    return found, distances


class CompressedIndex:
    """Vectors in lists around centres, each with a code of a byte per `PIECE`
    dimensions, stored at `root`.

    A code names, for each piece of the vector's way from its centre, the most
    similar of 256 typical ones. Searches compare codes, and measure only the
    best candidates by their whole vectors, which lie in a column of their own.
    Centres and typical pieces come from a sample of at most `TRAIN_ROWS` rows;
    all rows are indexed. Later rows are coded alike and written to their lists.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "row_key string"):
        self.spark, self.root, self.key = spark, root, key.split()[0]
        self.rows = KeyedTable(spark, f"{root}/rows", f"{key}, id bigint, list_id int, code binary, embedding array<float>", ["list_id"])
        if path_exists(spark, f"{root}/trained/_SUCCESS"):
            self._load()

    def _load(self) -> None:
        trained = self.spark.read.parquet(f"{self.root}/trained").orderBy("piece", "number").collect()
        tables = [np.array([r["centre"] for r in trained if r["piece"] == p]) for p in range(-1, trained[-1]["piece"] + 1)]
        self.lists, self.pieces = tables[0], tables[1:]

    def train(self, rows: DataFrame) -> None:
        """Choose the centres from rows with an `embedding`; needs one at least."""
        sample = rows.where("embedding is not null").select("embedding").orderBy(F.xxhash64("embedding")).limit(TRAIN_ROWS)
        points = np.array([r["embedding"] for r in sample.collect()], dtype=np.float64)
        lists = centres(points, LISTS)
        ways = points - lists[nearest(points, lists)]
        tables = [lists, *(centres(ways[:, d:d + PIECE], CODES) for d in range(0, points.shape[1], PIECE))]
        self.spark.createDataFrame(
            [(p - 1, n, centre.tolist()) for p, table in enumerate(tables) for n, centre in enumerate(table)],
            "piece int, number int, centre array<double>").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/trained")
        self._load()

    def insert(self, label: str, rows: DataFrame) -> None:
        """Add rows (their key, id and embedding). Rows without a vector are
        left out. A label is inserted once, repeating it changes nothing."""
        if label in self.rows.labels:
            return
        lists, pieces = self.lists, self.pieces

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                near = nearest(points, lists)
                ways = points - lists[near]
                codes = np.stack([nearest(ways[:, i * PIECE:(i + 1) * PIECE], piece) for i, piece in enumerate(pieces)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(near.astype(np.int32)),
                     pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), batch.column(2)],
                    [*batch.schema.names[:2], "list_id", "code", "embedding"])

        new = rows.where("embedding is not null").select(self.key, "id", "embedding").mapInArrow(
            coded, self.rows.read([]).schema).checkpoint()
        touched = self.rows.touched(new)
        self.rows.replace(self.rows.read(touched).union(new), touched, label)

    def _meetings(self, asked: DataFrame, probes: int, widen: int) -> DataFrame:
        """Blocks of the rows of each list with blocks of the requests that look into it.

        A large list is dealt to several tasks: each takes some of its rows and
        some of its requests.
        """
        key, lists, stored = self.key, self.lists, self.rows.read()
        sizes = np.zeros(len(lists), dtype=np.int64)
        for row in stored.groupBy("list_id").count().collect():  # a row per list
            sizes[row["list_id"]] = row["count"]
        asked_parts = 1 + asked.count() * probes // (REQUEST_BLOCK * len(lists))

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = batch.column("query").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                order = np.argsort((lists ** 2).sum(axis=1) - 2 * points @ lists.T, axis=1)
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                wanted = (np.arange(len(lists)) < probes) | (before < widen * batch.column("k").to_numpy()[:, None])
                request, place = np.nonzero(wanted & (sizes[order] > 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(order[request, place].astype(np.int32)), *(c.take(pa.array(request)) for c in batch.columns)],
                    ["list_id", *batch.schema.names])

        row_parts = sizes // ROW_BLOCK + 1
        row_sides, asked_sides = -(-row_parts // ROW_BLOCKS), -(-asked_parts // REQUEST_BLOCKS)

        def of_list(numbers: np.ndarray) -> Column:
            return F.create_map(*[F.lit(int(x)) for pair in enumerate(numbers) for x in pair])[F.col("list_id")]

        sides, tasks = ["list_id", "row_side", "asked_side"], int(row_sides.sum()) * asked_sides
        blocks = stored.groupBy("list_id", F.pmod(F.xxhash64(key), of_list(row_parts)).alias("part")).agg(
            F.collect_list(F.struct(key, "code")).alias("rows")).select(
            "list_id", F.pmod("part", of_list(row_sides)).cast("int").alias("row_side"),
            F.explode(F.sequence(F.lit(0), F.lit(asked_sides - 1))).alias("asked_side"), "rows")
        groups = asked.mapInArrow(sent, "list_id int, request_id bigint, k int, query array<float>").groupBy(
            "list_id", F.pmod(F.xxhash64("request_id"), F.lit(asked_parts)).alias("part")).agg(
            F.collect_list(F.struct("request_id", "k", "query")).alias("asking")).select(
            "list_id", F.explode(F.sequence(F.lit(0), of_list(row_sides) - 1)).alias("row_side"),
            F.pmod("part", F.lit(asked_sides)).cast("int").alias("asked_side"), "asking")
        return blocks.repartition(tasks, *sides).join(groups.repartition(tasks, *sides), sides).select("list_id", "rows", "asking")

    def search(self, requests: DataFrame, probes: int = PROBES, widen: int = WIDEN) -> DataFrame:
        """request_id, rank, id and distance of nearly the k nearest rows of
        each request (request_id, query, k), ties by id.

        Each request looks into its nearest lists, `probes` at least and as many
        as hold `widen` rows for each that it wants, so it gets k rows wherever
        there are as many. Distances are exact.
        """
        lists, pieces, stored = self.lists, self.pieces, self.rows.read()
        asked = requests.where("k > 0 and query is not null").select("request_id", F.col("k").cast("int"), F.col("query").cast("array<float>"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    near, rows, asking = (batch.column(name)[i] for name in ("list_id", "rows", "asking"))
                    rows, asking = rows.values, asking.values
                    codes = np.frombuffer(b"".join(rows.field("code").to_pylist()), np.uint8).reshape(len(rows), -1)
                    points = asking.field("query").flatten().to_numpy().reshape(len(asking), -1) - lists[near.as_py()]
                    found, rough = nearest_codes(codes, pieces, points, [widen * k for k in asking.field("k").to_pylist()])
                    request = np.repeat(np.arange(len(asking)), [len(f) for f in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(request), near.as_py(), dtype=np.int32)), asking.field("request_id").take(pa.array(request)),
                         rows.field(key).take(pa.array(np.concatenate(found))), pa.array(np.concatenate(rough))],
                        ["list_id", "request_id", key, "rough"])

        key, kind = self.key, dict(stored.dtypes)[self.key]
        rough = self._meetings(asked, probes, widen).mapInArrow(compare, f"list_id int, request_id bigint, {key} {kind}, rough double")
        place = F.row_number().over(Window.partitionBy("request_id").orderBy("rough", key))
        chosen = rough.withColumn("place", place).join(asked, "request_id").where(F.col("place") <= widen * F.col("k"))
        exact = chosen.join(stored.select("list_id", key, "id", "embedding"), ["list_id", key]).select(
            "request_id", "k", "id", l2_distance("embedding", "query").alias("distance"))
        rank = F.row_number().over(Window.partitionBy("request_id").orderBy("distance", F.asc_nulls_last("id")))
        return exact.withColumn("rank", rank).where("rank <= k").select("request_id", "rank", "id", "distance")
