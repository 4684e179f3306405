"""Harmonic packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
END_ID = 0
EMIT_PIECES = 20_000
CLASSES = 16
MAX_WAITING = 8  # sequences of a worker that wait for a piece of just the missing length

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Sequence:
    __slots__ = ("pieces", "free")

    def __init__(self, capacity: int):
        self.pieces: list[tuple] = []
        self.free = capacity


class Packer:
    """Fills sequences of one worker.

    A document's rest after its whole sequences is of class k if k of its
    length fit into a sequence, but k + 1 don't. A sequence of class k takes
    k - 1 rests (one in the first class) and is then completed by a piece cut
    from a later document to the length that is missing, which is at least
    a k-th of the capacity. Rests of a 16th or less share the last class, whose
    sequences take as many as leave room for such a piece. So nothing is padded,
    and only documents that are short themselves make short pieces. Where no
    document is long enough to be cut, sequences that wait take whole ones.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.shortest = max(1, capacity // CLASSES)
        self.open: dict[int, Sequence] = {}
        self.waiting: list[Sequence] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """ids: four bytes each."""
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            left = tokens - start
            if self._is_cut(left, self.capacity):
                sequence, length = Sequence(self.capacity), self.capacity
            else:
                sequence, length = self._place(left)
            sequence.pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], tokens))
            sequence.free -= length
            start += length
            if not sequence.free:
                self._close(sequence.pieces)

    def _is_cut(self, left: int, length: int) -> bool:
        """Whether a piece of some length can be cut off without a short rest."""
        return left == length or left >= length + self.shortest

    def _place(self, left: int) -> tuple[Sequence, int]:
        """The sequence for the next piece of a document, and the piece's length."""
        for i, sequence in enumerate(self.waiting):
            if self._is_cut(left, sequence.free):
                return self.waiting.pop(i), sequence.free
        if len(self.waiting) >= MAX_WAITING:
            sequence = self.waiting[0]
            return (sequence, left) if left < sequence.free else (self.waiting.pop(0), sequence.free)
        length = left if left <= self.capacity - self.shortest else left // 2
        last = self.capacity // self.shortest
        kind = min(self.capacity // length, last)
        sequence = self.open.setdefault(kind, Sequence(self.capacity))
        if kind < last:
            complete = len(sequence.pieces) + 1 >= kind - 1
        else:
            complete = sequence.free - length <= 2 * self.shortest
        if complete:
            self.waiting.append(self.open.pop(kind))
        return sequence, length

    def finish(self) -> None:
        """Join what is left, and end the last sequences at powers of two.

        The shortest of them are cut from the beginning of the longest piece,
        so that they hold text and not just an end mark.
        """
        held = sorted((p for s in (*self.waiting, *self.open.values()) for p in s.pieces), key=lambda p: p[2])
        total = sum(p[2] for p in held)
        sizes = [1 << bit for bit in range(self.capacity.bit_length() - 1) if total >> bit & 1]
        for size in sizes + [self.capacity] * (total // self.capacity):
            pieces = []
            while size:
                doc_id, start, length, ids, tokens = held.pop()
                cut = min(size, length)
                pieces.append((doc_id, start, cut, ids[:4 * cut], tokens))
                if cut < length:
                    held.append((doc_id, start + cut, length - cut, ids[4 * cut:], tokens))
                size -= cut
            self._close(pieces)
        self.open, self.waiting = {}, []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def taken(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(_SCHEMA)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)
        self.rows = []
        return batch


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack every document into sequences of `capacity` tokens.

    Each document is its token ids and an end id (0). Each worker sorts the
    documents into classes by how many of them fit into a sequence, and fills
    the sequences of each class on its own, without any shuffle; `Packer` says
    how. No sequence needs padding, except by a reader that wants more than the
    power of two at which the few last ones of each worker end. `capacity` must
    be a power of two.

    Returns one row per piece with its little-endian 32-bit ids. A null or
    empty text is the end id alone; a null `doc_id` stays null; repeated rows
    are packed each; other columns are ignored. An empty table gives no rows.
    """
    if capacity & (capacity - 1) or capacity < 1:
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).ids
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                packer.add(doc_id, ids.tobytes())
                if len(packer.rows) >= EMIT_PIECES:
                    yield packer.taken()
        packer.finish()
        yield packer.taken()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES)
