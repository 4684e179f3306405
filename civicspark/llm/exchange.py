"""Counts of keys over a corpus, returned to the blocks that hold them.

A table of blocks holds a few megabytes of documents per row. Each block asks
once for each of its distinct 64-bit keys, so a key that every document holds
costs one request per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHARD_KEYS = 1_500_000

REQUESTS = "shard int, block bigint, keys binary, counts binary"
_REQUESTS = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key, evenly dealt whatever the keys' pattern."""
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)


def split(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that groups sorted keys by shard, and where each shard begins."""
    shard = shard_of(keys, shards)
    return np.argsort(shard, kind="stable"), np.searchsorted(np.sort(shard), np.arange(shards + 1))


def requests(blocks: DataFrame, shards: int,
             keys_of: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """A row for each block and shard with the block's keys and counts there.

    `keys_of` gets a block's row and returns its sorted distinct keys and
    their counts in the block, or no counts where none are asked for.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                keys, counts = keys_of(row)
                order, at = split(keys, shards)
                keys, counts = keys[order], (counts[order] if len(counts) else counts).astype("<u4")
                full = [s for s in range(shards) if at[s + 1] > at[s]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(full, pa.int32()), pa.array([row["block"]] * len(full), pa.int64()),
                    pa.array([keys[at[s]:at[s + 1]].tobytes() for s in full], pa.binary()),
                    pa.array([counts[at[s]:at[s + 1]].tobytes() for s in full], pa.binary())], schema=_REQUESTS)

    return blocks.mapInArrow(ask, REQUESTS)


def joined(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays in a binary column as one, and where each begins."""
    cells = column.to_pylist()
    sizes = [len(c) // np.dtype(kind).itemsize for c in cells]
    return np.frombuffer(b"".join(cells), dtype=kind), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their summed counts, and each entry's place in them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64), place


def repeated_keys(asked: DataFrame) -> DataFrame:
    """(block, keys, counts) of the keys whose counts add up to two or more."""
    def answer(table: pa.Table) -> pa.Table:
        keys, at = joined(table["keys"], "<u8")
        _, totals, place = summed(keys, joined(table["counts"], "<u4")[0])
        totals = totals[place]
        wanted = totals >= 2
        rows = range(table.num_rows)
        return pa.table({
            "block": table["block"],
            "keys": pa.array([keys[at[i]:at[i + 1]][wanted[at[i]:at[i + 1]]].tobytes() for i in rows], pa.binary()),
            "counts": pa.array([totals[at[i]:at[i + 1]][wanted[at[i]:at[i + 1]]].astype("<u4").tobytes()
                                for i in rows], pa.binary())})

    return asked.groupBy("shard").applyInArrow(answer, "block bigint, keys binary, counts binary")
