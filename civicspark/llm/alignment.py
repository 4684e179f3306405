"""Which tokens of two tokenizers cover the same bytes, over a whole corpus."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civicspark.llm.tokens import MAX_CACHED, encoder
from civicspark.session import new_output_dir

# Characters of text in a block, and how many of them a task aligns at a time.
BLOCK_CHARS, PART_CHARS = 1 << 22, 1 << 19

_DOC = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("n_links", pa.int64()), ("groups", pa.string()), ("n_pairs", pa.int32())]
_BLOCK = pa.schema([
    ("block", pa.int64()), ("docs", pa.list_(pa.struct(_DOC))), ("pairs", pa.list_(pa.int64())),
    ("held", pa.list_(pa.int32())), ("place", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))])
BLOCKS = ("block bigint, docs array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,"
          "groups:string,n_pairs:int>>, pairs array<bigint>, held array<int>, place array<int>, links array<int>")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups string")


class PieceEncoder:
    """Ids of a piece model, and the bytes of each piece.

    No piece but runs of spaces holds a space after its first character, so a
    text with single spaces has the ids of its words, which are looked up.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        self._encode = lambda text: model.encode(text, num_threads=1)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._by_word = not any("▁" in piece[1:] and piece.strip("▁") for piece in pieces)
        self._words: dict[str, bytes] = {}
        self.pieces = pa.array([bytes([int(piece[3:5], 16)]) if model.is_byte(i)
                                else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)])

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= MAX_CACHED:
                self._words.clear()
            ids = self._words[word] = array("i", self._encode(word)).tobytes()
        return ids

    def ids(self, text: str) -> np.ndarray:
        if not self._by_word or "  " in text or text[:1] in ("", " ") or text[-1] == " ":
            return np.array(self._encode(text), dtype=np.int32)
        return np.frombuffer(b"".join(map(self._word, text.split(" "))), dtype=np.int32)


@lru_cache(maxsize=1)
def piece_encoder(model_path: str) -> PieceEncoder:
    """One encoder per Python worker."""
    return PieceEncoder(model_path)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values or [[]]).astype(kind.to_pandas_dtype())))


def _ends(tokens: pa.ListArray, lengths: pa.Array) -> pa.Array:
    """End byte of every token. Documents follow each other, so the ends of
    one document's tokens lie between its first byte and the next one's."""
    return pc.cumulative_sum(pc.cast(pc.take(lengths, pc.list_flatten(tokens)), pa.int64()))


def _joined_groups(tokens: pa.ListArray, closes: np.ndarray) -> pa.Array:
    """The ids of each group, with commas between; `closes` marks last tokens."""
    bounds = np.concatenate(([0], np.flatnonzero(closes) + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), pc.cast(pc.list_flatten(tokens), pa.string())), ",")


def align_block(a: pa.ListArray, b: pa.ListArray, a_lengths: pa.Array, b_lengths: pa.Array) -> tuple[pa.Table, pa.Array]:
    """Links (doc, a, b) between the tokens of two encodings, and the groups
    of each document as text.

    Both encodings of a document cover the same bytes. Between two neighbouring
    ends, of whichever tokens, lie bytes of one token of each kind, and two
    tokens that overlap share one such stretch. So a full join on the ends,
    with the gaps filled from the next end, has one row per link. Ends on both
    sides close a group.
    """
    a_ends, b_ends = _ends(a, a_lengths), _ends(b, b_lengths)
    left = pa.table({"end": a_ends, "a": pc.list_flatten(a), "doc": pc.list_parent_indices(a)})
    right = pa.table({"end": b_ends, "b": pc.list_flatten(b)})
    met = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end")
    both = met.filter(pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"])))
    links = pa.table({name: pc.fill_null_backward(met[name]) for name in ("doc", "a", "b")})

    shared = pa.array(both["end"].to_numpy())
    groups = pc.binary_join_element_wise(*(
        _joined_groups(tokens, pc.is_in(ends, shared).to_numpy(zero_copy_only=False))
        for tokens, ends in ((a, a_ends), (b, b_ends))), "|")
    sizes = np.bincount(both["doc"].to_numpy(), minlength=len(a))
    bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return links, pa.ListArray.from_arrays(pa.array(bounds), groups)


def _same_bytes(texts: list[bytes], pieces: pa.ListArray, names: pa.Array) -> np.ndarray:
    """Whether the pieces of each text join to its bytes."""
    _, where, data = pc.take(names, pc.list_flatten(pieces)).buffers()
    bounds = np.frombuffer(where, dtype=np.int32)[pieces.offsets.to_numpy()] if len(pieces.values) else np.zeros(
        len(texts) + 1, dtype=np.int32)
    data = memoryview(data or b"").cast("B")
    return np.array([data[start:end] == text for text, start, end in zip(texts, bounds, bounds[1:])], dtype=bool)


def _aligner(ranks_path: str, model_path: str, hashed: bool):
    def align(ids: list, texts: list[str]) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
        """The documents, and the distinct pairs of each with their links."""
        first, second = encoder(ranks_path), piece_encoder(model_path)
        b = _lists([second.ids(text) for text in texts], pa.int32())
        same = _same_bytes([b" " + text.encode() if text else b"" for text in texts], b, second.pieces)
        none = np.zeros(0, dtype=np.int32)
        a = _lists([first.ids(" " + text) if text and ok else none for text, ok in zip(texts, same)], pa.int32())
        if not same.all():
            b = _lists([cell.values.to_numpy() if ok else none for cell, ok in zip(b, same)], pa.int32())
        links, groups = align_block(a, b, pa.array(first.byte_lengths), pc.binary_length(second.pieces))

        pair = pc.add(pc.multiply(pc.cast(links["a"], pa.int64()), len(second.pieces)), links["b"])
        own = pa.table({"doc": links["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate(
            [([], "count_all")]).sort_by("doc")
        described = pc.binary_join(groups, ";")
        if hashed:
            described = pa.array([hashlib.sha256(g.as_buffer()).hexdigest() if len(g.as_buffer()) else ""
                                  for g in described], pa.string())
        docs = pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), *(pc.cast(pc.list_value_length(v), pa.int64()) for v in (a, b, groups)),
             pa.array(np.bincount(links["doc"].to_numpy(), minlength=len(texts))), described,
             pa.array(np.bincount(own["doc"].to_numpy(), minlength=len(texts)).astype(np.int32))], fields=[pa.field(*f) for f in _DOC])
        return docs, own["pair"].to_numpy(), own["count_all"].to_numpy().astype(np.int32)

    def block(parts: list[tuple[pa.StructArray, np.ndarray, np.ndarray]], number: int) -> pa.RecordBatch:
        docs, own, links = zip(*parts)
        pairs, place, held = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)

        def row(values, kind: pa.DataType) -> pa.ListArray:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pc.cast(pa.array(values), kind))

        return pa.RecordBatch.from_arrays(
            [pa.array([number]), row(pa.concat_arrays(docs), pa.struct(_DOC)), row(pairs, pa.int64()),
             row(held, pa.int32()), row(place, pa.int32()), row(np.concatenate(links), pa.int32())], schema=_BLOCK)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size, parts, total = [], [], 0, [], 0
        for batch in batches:
            for doc_id, cell in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = cell.as_py() or ""
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    parts.append(align(ids, texts))
                    ids, texts, size, total = [], [], 0, total + size
                if total >= BLOCK_CHARS:
                    yield block(parts, number)
                    parts, total, number = [], 0, number + 1
        if ids:
            parts.append(align(ids, texts))
        if parts:
            yield block(parts, number)

    return blocks


def _counted(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """Documents of one block, with the corpus counts of their links."""
    if not blocks.num_rows:
        return pa.table([[]] * 8, names=[c.split()[0] for c in ALIGNED.split(", ")])
    docs = blocks["docs"].combine_chunks().flatten()
    place, links = (blocks[name].combine_chunks().flatten().to_numpy() for name in ("place", "links"))
    counts = counts.sort_by("pair")  # one row for each pair of the block, which are sorted, too
    doc = np.repeat(np.arange(len(docs)), docs.field("n_pairs").to_numpy())

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values.astype(np.int64)[place] * links)))
        return sums[np.searchsorted(doc, np.arange(len(docs)), side="right")] - sums[
            np.searchsorted(doc, np.arange(len(docs)), side="left")]

    return pa.table({
        **{name: docs.field(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
        "n_best": total(counts["best"].to_numpy()), "count_sum": total(counts["count"].to_numpy()),
        "groups": docs.field("groups")})


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str, hashed: bool = False) -> DataFrame:
    """How the tokens of two tokenizers cover the same texts.

    Each text, after a space, is encoded by byte ranks (A) and by a piece model
    (B). Where tokens of both end at the same byte they close a group; `groups`
    lists them as `a1,a2|b1;a3|b2,b3`, or with `hashed` as the SHA-256 of that.
    A link is a token of A and one of B whose bytes overlap. Links of an id
    pair count by the documents of the corpus that have one: `count_sum` adds
    these counts over the document's links, and `n_best` is how many links have
    the highest count of their id of A.

    Returns one row per row of `docs`. Null and empty texts, and texts that the
    pieces do not give back byte by byte, have no tokens, zeros and an empty
    `groups`. Repeated rows count each, null ids stay null, other columns are
    ignored.

    Blocks of texts are aligned in Arrow tables, a part at a time so that a task
    holds the links of few texts, and stored. They count their distinct pairs, Spark adds these counts up and sends them back to the
    blocks, so a frequent pair costs a row per block, not one per document.
    """
    folder = new_output_dir(docs.sparkSession, "aligned")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    size = len(piece_encoder(model_path).pieces)
    blocks = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _aligner(ranks_path, model_path, hashed), BLOCKS), "blocks")
    asked = blocks.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("p")).select(
        F.col("block").alias("asked"), F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    counts = stored(asked.groupBy("pair").agg(F.sum("held").alias("count")), "counts").withColumn(
        "a", F.floor(F.col("pair") / size))
    # One row per id of the vocabulary of A, whatever the corpus.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    answers = asked.select("asked", "pair").join(counts.join(highest, "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best")), "pair")
    return blocks.select("block", "docs", "place", "links").groupBy("block").cogroup(
        answers.groupBy("asked")).applyInArrow(_counted, ALIGNED)
