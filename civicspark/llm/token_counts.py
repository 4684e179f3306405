"""Token counts per section, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.tokens import encoder

RULES = ("first", "last", "most")

COUNTS = "doc_id bigint, section bigint, start bigint, end bigint, n_tokens bigint, n_crossing bigint"
_SCHEMA = pa.schema([(name, pa.int64()) for name in
                     ("doc_id", "section", "start", "end", "n_tokens", "n_crossing")])


def line_bounds(data: np.ndarray) -> np.ndarray:
    """Byte positions where lines begin, and the end. A line keeps its break."""
    inner = np.flatnonzero(data == 10) + 1
    return np.concatenate(([0], inner[inner < len(data)], [len(data)])).astype(np.int64)


def allocate(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token span, and whether the token crosses a bound.

    Sections are the gaps between ascending `bounds`. A crossing token goes
    to the section of its first byte, of its last byte, or to the one that
    holds most of its bytes (the earlier one in a tie).
    """
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends - 1, side="right") - 1
    crossing = first != last
    section = last.copy() if rule == "last" else first.copy()
    if rule == "most":
        for t in np.flatnonzero(crossing):
            cuts = np.clip(bounds[first[t]:last[t] + 2], starts[t], ends[t])
            section[t] = first[t] + int(np.argmax(np.diff(cuts)))
    return section, crossing


def count_section_tokens(docs: DataFrame, ranks_path: str, rule: str = "most") -> DataFrame:
    """Tokens of every line of every document.

    Each text is encoded once as a whole, so its counts add up to the
    document's length in tokens, which separate encodings of the lines would
    not. Token byte spans are joined to the sections by binary search, and a
    token that crosses a line bound is counted once, by `rule` (see
    `allocate`); `n_crossing` says how many of a line's tokens do.

    Returns a row per line: its number from 0, its span in code points and its
    tokens. A null or empty text has one empty line without tokens. Repeated
    rows are counted each, null ids stay null, other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path)
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            doc_ids: list[int | None] = []
            for doc_id, cell in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = cell.as_py() or ""
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                bounds = line_bounds(data)
                ends = np.cumsum(encode.byte_lengths[encode.ids(text)])
                starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if len(ends) else ends
                section, crossing = allocate(starts, ends, bounds, rule)
                n = len(bounds) - 1
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
                for column, values in zip(columns, (
                        np.arange(n), points[:-1], points[1:], np.bincount(section, minlength=n),
                        np.bincount(section[crossing], minlength=n))):
                    column.append(values)
                doc_ids += [doc_id] * n
            arrays = [pa.array(np.concatenate(c) if c else [], type=pa.int64()) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, type=pa.int64()), *arrays], schema=_SCHEMA)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, COUNTS)
