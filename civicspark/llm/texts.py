"""Vectorised text helpers for Arrow batches: words, word hashes, shingles.

All helpers see texts as UTF-8 bytes. A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; these are
single bytes in UTF-8, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOL = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """`base` to the powers 0 to at least n, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have


class Block:
    """Consecutive texts of a batch as one byte array.

    `first` is the row of the first text; text i spans
    `data[offsets[i]:offsets[i + 1]]`.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and per text the index of its
        first word (with one more entry for the end)."""
        n = len(self.data)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.offsets), dtype=np.int64)
        solid = ~SPACE[self.data]
        edge = np.ones(n + 1, dtype=bool)
        edge[1:-1] = ~solid[:-1]
        edge[self.offsets] = True
        starts = np.flatnonzero(solid & edge[:-1])
        edge[1:-1] = ~solid[1:]
        edge[self.offsets] = True
        ends = np.flatnonzero(solid & edge[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span, the same wherever the span lies."""
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_SYMBOL[self.data] * _power(_BASE, n)[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * _power(_INVERSE, n)[starts])


def blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False,
           max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about `max_bytes`; null is empty.

    Texts are never cut: one longer than `max_bytes` is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1)
        stop = min(stop, n)
        part = data[bounds[row]:bounds[stop]]
        yield Block(row, LOWER[part] if lower else part, bounds[row:stop + 1] - bounds[row])
        row = stop


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `size` words.

    A text with fewer words, but at least one, has its whole word sequence as
    the only shingle; a text without words has none.
    """
    starts, ends, at = block.words()
    words = block.hashes(starts, ends)
    factors = _power(_BASE, size)[1:size + 1]
    runs = max(0, len(words) - size + 1)
    shingles = np.zeros(runs, dtype=np.uint64)
    for j in range(size):
        shingles += words[j:j + runs] * factors[j]
    shingles = mix(shingles)
    for i in range(len(block)):
        a, b = at[i], at[i + 1]
        if b - a >= size:
            own = np.sort(shingles[a:b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            few = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([few], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
