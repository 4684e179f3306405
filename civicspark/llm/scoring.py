"""Language-model scores by context-tree weighting over bytes.

The model predicts each byte as eight binary decisions. Every decision, given
the bits before it, has a tree of contexts of 0 to 5 bytes: the two bytes before,
the last byte of an accented letter, which tells languages apart, and two bytes
more. Each context has a Krichevsky-Trofimov estimate from its own counts, and
weights that follow from how well it and its longer contexts explain the training
text mix the estimates of all depths.

Counts are gathered over the whole corpus and the tree is cut by its two nearest
bytes, so no task holds more than a part of it. Texts are scored in the blocks
that asked for their runs of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.exchange import SHARD_KEYS, joined, requests, split, summed
from civicspark.llm.texts import BLOCK_BYTES as PART_BYTES
from civicspark.llm.texts import Block
from civicspark.session import new_output_dir

DEPTH = 5
BLOCK_BYTES = 8 << 20

_NEAR = DEPTH - 1  # context bytes that lie right before the scored one
_PAD = b"\n" * _NEAR
_END_WORD = np.uint64(1)
_LOG_HALF = np.log(0.5)
_NO_COUNTS = np.zeros(0, dtype=np.int64)
_BLOCKS = "block bigint, doc_id binary, learn binary, sizes binary, data binary"
SCORES = ("doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double, n_bytes bigint")


def normal_form(text: str | None) -> bytes:
    """What is scored: words in lower case (A-Z), a space between, a line end."""
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def _text_blocks(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []

        def block() -> pa.RecordBatch:
            ids, learn, texts = zip(*held)
            data = pa.compress(b"".join(_PAD + t for t in texts), codec="zstd", asbytes=True)
            sizes = np.array([len(t) + _NEAR for t in texts], "<i8")
            cells = [np.array(ids, "<i8").tobytes(), np.array(learn, "?").tobytes(), sizes.tobytes(), data]
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), *[pa.array([c], pa.binary()) for c in cells]],
                ["block", "doc_id", "learn", "sizes", "data"])

        size = 0
        for batch in batches:
            for doc_id, learn, text in zip(*(batch.column(i) for i in range(3))):
                held.append((doc_id.as_py(), learn.as_py(), normal_form(text.as_py())))
                size += len(held[-1][2])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return docs.mapInArrow(cut, _BLOCKS)


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a block, where each text begins with its padding, and which
    texts are learned from."""
    sizes = np.frombuffer(row["sizes"], "<i8")
    data = pa.decompress(row["data"], decompressed_size=int(sizes.sum()), codec="zstd", asbytes=True)
    return np.frombuffer(data, np.uint8), np.concatenate(([0], np.cumsum(sizes))), np.frombuffer(row["learn"], "?")


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each scored byte its key, the context from the top of the tree down
    and then the byte itself, and its text."""
    n = len(data)
    marks = np.where((data >= 0x80) & (data < 0xC0) | (data == 10), np.arange(n, dtype=np.int32), 0)
    accent = data[np.maximum.accumulate(marks)]
    accent = np.where(accent < 0x80, 0, accent)[_NEAR - 1:n - 1]
    keys = np.zeros(n - _NEAR, dtype=np.uint64)
    for part in (data[_NEAR - 1:n - 1], data[_NEAR - 2:n - 2], accent, data[_NEAR - 3:n - 3],
                 data[_NEAR - 4:n - 4], data[_NEAR:]):
        keys <<= np.uint64(8)
        keys |= part
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    scored = np.ones(n, dtype=bool)
    for j in range(_NEAR):
        scored[offsets[:-1] + j] = False
    return keys[scored[_NEAR:]], text[scored]


def _counted(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each occurs where `learn` holds."""
    def distinct(values):
        values = np.sort(values)
        at = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
        return values[at], np.diff(np.append(at, len(values)))

    every, _ = distinct(keys)
    learned, counts = distinct(keys[learn])
    out = np.zeros(len(every), dtype=np.int64)
    out[np.searchsorted(every, learned)] = counts
    return every, out


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end for each text, and their texts."""
    n, first = len(offsets) - 1, 0
    words, counts = [np.full(n, _END_WORD)], np.zeros(n, dtype=np.int64)
    while first < n:  # a part at a time, as hashing takes many times the text's memory
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_BYTES, side="right")) - 1)
        part = Block(first, data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first])
        starts, ends, at = part.words()
        words.append(part.hashes(starts, ends))
        counts[first:stop] = np.diff(at)
        first = stop
    return np.concatenate(words), np.concatenate((np.arange(n), np.repeat(np.arange(n), counts)))


def _run_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    data, offsets, learn = _open(row)
    keys, text = byte_runs(data, offsets)
    return _counted(keys, learn[text])


def _word_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    data, offsets, learn = _open(row)
    words, text = _words(data, offsets)
    return _counted(words, learn[text])


def _distinct(keys: np.ndarray) -> np.ndarray:
    return _counted(keys, np.zeros(len(keys), dtype=bool))[0]


def _run_keys(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return _distinct(byte_runs(*_open(row)[:2])[0]), _NO_COUNTS


def _word_keys(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return _distinct(_words(*_open(row)[:2])[0]), _NO_COUNTS


def _totals(asked: DataFrame) -> DataFrame:
    """(shard, keys, counts): each key once, with its count in all blocks."""
    def add(table: pa.Table) -> pa.Table:
        keys, counts, _ = summed(joined(table["keys"], "<u8")[0], joined(table["counts"], "<u4")[0])
        return pa.table({"shard": table["shard"][:1], "keys": pa.array([keys.tobytes()], pa.binary()),
                         "counts": pa.array([counts.astype("<i8").tobytes()], pa.binary())})

    return asked.groupBy("shard").applyInArrow(add, "shard int, keys binary, counts binary")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of at least 0.5."""
    low = np.ones_like(x)
    for j in range(8):
        low *= np.where(x < 1e6, x + j, 1.0)
    y = np.where(x < 1e6, x + 8, x)
    tail = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + tail - np.log(low)


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level:
    """All decisions at one context depth.

    A node is a context and the bits already known of the next byte, with a
    leading one. `one` is the estimate of the next bit being one, `stop` the
    weight of this estimate against those of longer contexts, and `weighted`
    the log probability of the node's bits under the mixture.
    """

    def __init__(self, nodes, zeros, ones, longer: np.ndarray | None):
        own = kt_log_probability(zeros, ones)
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        self.weighted = own if longer is None else _LOG_HALF + np.logaddexp(own, longer)
        self.stop = np.ones(len(nodes)) if longer is None else np.exp(_LOG_HALF + own - self.weighted)
        self.one = (ones + 0.5) / (zeros + ones + 1.0)


def _nodes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes below the sorted keys (a context, then a byte), with bit counts."""
    parts = []
    context, byte = keys >> np.uint64(8) << np.uint64(8), keys & np.uint64(255)
    for bit in range(8):
        node = context | (byte | np.uint64(256)) >> np.uint64(8 - bit)
        begins = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64) * counts
        ones = np.add.reduceat(one, begins)
        parts.append((node[begins], np.add.reduceat(counts, begins) - ones, ones))
    nodes, zeros, ones = map(np.concatenate, zip(*parts))
    order = np.argsort(nodes)
    return nodes[order], zeros[order], ones[order]


def tree_levels(keys: np.ndarray, counts: np.ndarray, least: int = 2) -> dict[int, Level]:
    """Levels from `DEPTH` down to `least`, for sorted distinct keys."""
    keys, counts = keys[counts > 0], counts[counts > 0]
    levels: dict[int, Level] = {}
    for depth in range(DEPTH, least - 1, -1) if len(keys) else ():
        nodes, zeros, ones = _nodes(keys, counts)
        longer = None
        if depth < DEPTH:
            child = levels[depth + 1]
            parent = child.nodes >> np.uint64(16) << np.uint64(8) | child.nodes & np.uint64(255)
            longer = np.bincount(np.searchsorted(nodes, parent), weights=child.weighted, minlength=len(nodes))
        levels[depth] = Level(nodes, zeros, ones, longer)
        keys, counts, _ = summed(keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255), counts)
    return levels


def _mixed(one: np.ndarray, node: np.ndarray, level: Level) -> np.ndarray:
    """Mix a level's estimates into those of longer contexts (nan: unseen).

    The longest context seen in training keeps the weight of unseen ones.
    """
    place = np.minimum(np.searchsorted(level.nodes, node), len(level.nodes) - 1)
    seen = level.nodes[place] == node
    stop = np.where(np.isnan(one), 1.0, level.stop[place])
    return np.where(seen, stop * level.one[place] + (1 - stop) * np.nan_to_num(one), one)


def log10_probabilities(keys: np.ndarray, levels: dict[int, Level]) -> np.ndarray:
    """Log probability of each sorted key's byte after its context."""
    total = np.zeros(len(keys))
    byte = keys & np.uint64(255)
    for bit in range(8):
        node = keys >> np.uint64(8) << np.uint64(8) | (byte | np.uint64(256)) >> np.uint64(8 - bit)
        begins = np.concatenate(([True], node[1:] != node[:-1]))
        at, own = node[begins], np.full(int(begins.sum()), np.nan)
        for depth in range(DEPTH, -1, -1):
            if depth in levels:
                context = at >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(8)
                own = _mixed(own, context | at & np.uint64(255), levels[depth])
        one = np.where(np.isnan(own), 0.5, own)[np.cumsum(begins) - 1]
        total += np.log10(np.where(byte >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
    return total


def _top_levels(parts: DataFrame) -> dict[int, Level]:
    """Levels 1 and 0 of the whole tree, from sums over its parts.

    They have 65,536 nodes at most, whatever the corpus.
    """
    def sums(table: pa.Table) -> pa.Table:
        keys, counts = joined(table["keys"], "<u8")[0], joined(table["counts"], "<i8")[0]
        order = np.argsort(keys)
        levels = tree_levels(keys[order], counts[order])
        if not levels:
            return pa.table({"node": pa.array([], pa.int64()), "zeros": pa.array([], pa.int64()),
                             "ones": pa.array([], pa.int64()), "longer": pa.array([], pa.float64())})
        two = levels[2]
        nodes, place = np.unique(two.nodes >> np.uint64(16) << np.uint64(8) | two.nodes & np.uint64(255), return_inverse=True)
        zeros, ones, longer = (np.bincount(place, weights=v, minlength=len(nodes))
                               for v in (two.zeros, two.ones, two.weighted))
        return pa.table({"node": nodes.astype(np.int64), "zeros": zeros.astype(np.int64),
                         "ones": ones.astype(np.int64), "longer": longer})

    rows = parts.groupBy("part").applyInArrow(sums, "node bigint, zeros bigint, ones bigint, longer double").groupBy(
        "node").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("longer").alias("longer"))
    found = rows.toPandas().sort_values("node")
    if found.empty:
        return {}
    one = Level(found["node"].to_numpy(np.uint64), found["zeros"].to_numpy(), found["ones"].to_numpy(), found["longer"].to_numpy())
    nodes, place = np.unique(one.nodes & np.uint64(255), return_inverse=True)
    zeros, ones, longer = (np.bincount(place, weights=v, minlength=len(nodes)) for v in (one.zeros, one.ones, one.weighted))
    return {1: one, 0: Level(nodes, zeros, ones, longer)}


def _by_context(totals: DataFrame, parts: int) -> DataFrame:
    """The counts dealt anew, so that keys with the same two nearest context
    bytes lie in one part."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                keys, counts = np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8")
                near = keys >> np.uint64(8 * (DEPTH - 1))
                order = np.argsort(split_part := near * np.uint64(2654435761) % np.uint64(parts), kind="stable")
                at = np.searchsorted(split_part[order], np.arange(parts + 1))
                full = [p for p in range(parts) if at[p + 1] > at[p]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(full, pa.int32()),
                    pa.array([keys[order[at[p]:at[p + 1]]].tobytes() for p in full], pa.binary()),
                    pa.array([counts[order[at[p]:at[p + 1]]].tobytes() for p in full], pa.binary())],
                    ["part", "keys", "counts"])

    return totals.mapInArrow(deal, "part int, keys binary, counts binary")


def _values(parts: DataFrame, top: dict[int, Level], shards: int) -> DataFrame:
    """(shard, keys, found): the log probability of every run of bytes."""
    def evaluate(table: pa.Table) -> pa.Table:
        keys, counts = joined(table["keys"], "<u8")[0], joined(table["counts"], "<i8")[0]
        order = np.argsort(keys)
        keys = keys[order]
        values = log10_probabilities(keys, tree_levels(keys, counts[order]) | top)
        order, at = split(keys, shards)
        return pa.table({
            "shard": pa.array(range(shards), pa.int32()),
            "keys": pa.array([keys[order[at[s]:at[s + 1]]].tobytes() for s in range(shards)], pa.binary()),
            "found": pa.array([values[order[at[s]:at[s + 1]]].astype("<f8").tobytes() for s in range(shards)], pa.binary())})

    return parts.groupBy("part").applyInArrow(evaluate, "shard int, keys binary, found binary")


def _answers(asked: DataFrame, values: DataFrame, kind: str, cell: str) -> DataFrame:
    """(block, kind, shard, found): the value of each key that a block asked for."""
    def answer(asking: pa.Table, known: pa.Table) -> pa.Table:
        keys, found = joined(known["keys"], "<u8")[0], joined(known["found"], "<f8")[0]
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        return pa.table({
            "block": asking["block"], "kind": pa.array([kind] * asking.num_rows), "shard": asking["shard"],
            "found": pa.array([found[np.searchsorted(keys, np.frombuffer(k, "<u8"))].astype(cell).tobytes()
                               for k in asking["keys"].to_pylist()], pa.binary())})

    return asked.groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(
        answer, "block bigint, kind string, shard int, found binary")


def _in_key_order(found: pa.Table, kind: str, cell: str, keys: np.ndarray, shards: int) -> np.ndarray:
    cells = sorted((s, f) for k, s, f in zip(*(found[c].to_pylist() for c in ("kind", "shard", "found"))) if k == kind)
    out = np.empty(len(keys))
    out[split(keys, shards)[0]] = np.frombuffer(b"".join(f for _, f in cells), cell)
    return out


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text of `docs` (doc_id, text, learn).

    The model and the word counts learn from the rows where `learn` is true.
    Texts are scored in their normal form. Returns the columns of `SCORES`:
    `score` is the model's log10 probability of the text, `base_score` that of
    its tokens (words and one end) by their smoothed frequencies, `n_known`
    the tokens seen in training. Null texts count as empty; repeated rows are
    scored each; null ids are kept as null; without rows to learn from, every bit has
    probability one half.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "scores")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Ids travel as numbers beside the texts; a null one gets a mark of its own.
    null_id = -(1 << 63)
    texts = stored(_text_blocks(docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(null_id)), F.coalesce("learn", F.lit(False)), "text")), "texts")
    size = texts.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    run_shards, word_shards = 1 + size * 320_000 // SHARD_KEYS, 1 + size * 150_000 // SHARD_KEYS

    runs = stored(_totals(requests(texts, run_shards, _run_counts)), "runs")
    words = stored(_totals(requests(texts, word_shards, _word_counts)), "words")
    distinct = runs.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    parts = _by_context(runs, 1 + distinct // (8 * SHARD_KEYS // 4))
    values = _values(parts, _top_levels(parts), run_shards)

    def as_found(table: pa.Table) -> pa.Table:
        counts = np.concatenate([np.frombuffer(c, "<i8") for c in table["counts"].to_pylist()])
        return pa.table({"tokens": [int(counts.sum())], "kinds": [int((counts > 0).sum())]})

    seen = words.groupBy("shard").applyInArrow(as_found, "tokens bigint, kinds bigint").agg(
        F.sum("tokens"), F.sum("kinds")).first()
    tokens, kinds = seen[0] or 0, seen[1] or 0
    word_values = words.mapInArrow(_as_doubles, "shard int, keys binary, found binary")
    found = _answers(requests(texts, run_shards, _run_keys), values, "run", "<f4").union(
        _answers(requests(texts, word_shards, _word_keys), word_values, "word", "<f8"))

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: rows[name][0].as_py() for name in rows.column_names}
        data, offsets, learn = _open(row)
        n = len(learn)
        keys, text = byte_runs(data, offsets)
        n_bytes = np.bincount(text, minlength=n)
        distinct = _distinct(keys)
        logs = _in_key_order(found, "run", "<f4", distinct, run_shards)
        scores = np.zeros(n)
        ends = np.cumsum(n_bytes)
        for i in range(n):  # sorted keys are found faster
            own = np.sort(keys[ends[i] - n_bytes[i]:ends[i]])
            scores[i] = logs[np.searchsorted(distinct, own)].sum()
        words, text = _words(data, offsets)
        distinct, place = np.unique(words, return_inverse=True)
        counts = _in_key_order(found, "word", "<f8", distinct, word_shards)[place]
        base = np.log10((counts + 1) / (tokens + kinds + 1))
        ids = np.frombuffer(row["doc_id"], "<i8")
        return pa.table({
            "doc_id": pa.array(ids, mask=ids == null_id), "n_tokens": np.bincount(text, minlength=n),
            "n_known": np.bincount(text[counts > 0], minlength=n), "train_tokens": np.full(n, tokens),
            "base_score": np.bincount(text, weights=base, minlength=n), "score": scores, "n_bytes": n_bytes})

    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, SCORES)


def _as_doubles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.frombuffer(c, "<i8").astype("<f8").tobytes() for c in batch.column("counts").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("shard"), batch.column("keys"), pa.array(counts, pa.binary())], ["shard", "keys", "found"])
