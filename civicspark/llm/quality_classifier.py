"""Quality scores from hashed word n-grams, learned online."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.labelled import fit_in_one_task, labelled_sample
from civicspark.llm.texts import SPACE, Block, blocks, mix

BITS = 18
SAMPLE_ROWS = 6000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1

_REPEAT = np.uint64(1)
_KIND = np.full(256, 2, dtype=np.int8)  # punctuation
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1  # letters and digits
_KIND[SPACE] = 0


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's word n-grams, and where each text's slots begin.

    Words are runs of letters and digits, or runs of punctuation. Features are
    single words and pairs of neighbours; a word that repeats the one before
    it gives the same pair whatever the word.
    """
    kind = _KIND[block.data]
    edge = np.ones(len(kind) + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[block.offsets] = True
    cuts = np.flatnonzero(edge)
    solid = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][solid], cuts[1:][solid]
    at = np.searchsorted(starts, block.offsets)
    words = block.hashes(starts, ends)
    text = np.repeat(np.arange(len(block)), np.diff(at))
    pairs = np.zeros_like(words)
    same = text[1:] == text[:-1]
    pairs[1:][same] = np.where(words[1:] == words[:-1], _REPEAT,
                               mix(words[:-1] * np.uint64(3) + words[1:]))[same]
    slots = np.stack((words, mix(pairs)), axis=1).reshape(-1) >> np.uint64(64 - BITS)
    return slots.astype(np.int64), 2 * at


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ftrl(sample: pd.DataFrame) -> bytes:
    """Weights (float32, the last is the bias) after `EPOCHS` passes.

    Follow-the-regularised-leader: each coordinate keeps its summed gradients
    and squares, and its weight is the minimiser of the regularised past loss,
    zero unless the sum exceeds `L1`. Texts come in hash order, so labels are
    mixed. Without rows every score is one half.
    """
    size = (1 << BITS) + 1
    leader, squares = np.zeros(size), np.zeros(size)

    def weights(slots=slice(None)):
        z = leader[slots]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares[slots])) / ALPHA + L2))

    rows = []
    for block in blocks(pa.array(sample["text"].tolist(), type=pa.large_string())):
        slots, at = word_features(block)
        for i in range(len(block)):
            own, counts = np.unique(slots[at[i]:at[i + 1]], return_counts=True)
            values = np.sqrt(counts / max(1, at[i + 1] - at[i]))
            rows.append((np.append(own, size - 1), np.append(values, 1.0)))
    labels = sample["label"].to_numpy(dtype=np.float64)
    order = np.argsort(mix(sample["doc_id"].to_numpy(dtype=np.int64).astype(np.uint64)), kind="stable")
    for _ in range(EPOCHS if len(rows) else 0):
        for i in order:
            slots, values = rows[i]
            now = weights(slots)
            gradient = (_sigmoid(now @ values) - labels[i]) * values
            seen = squares[slots]
            grown = seen + gradient * gradient
            leader[slots] += gradient - (np.sqrt(grown) - np.sqrt(seen)) / ALPHA * now
            squares[slots] = grown
    return weights().astype("<f4").tobytes()


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                           rows: int = SAMPLE_ROWS) -> bytes:
    """Fit on about `rows` labelled documents where `usable` holds."""
    return fit_in_one_task(labelled_sample(docs, labels, "quality", rows, usable), fit_ftrl)


def score_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and score (0 to 1) of every row.

    The score is the sigmoid of the sparse dot product of the text's n-gram
    frequencies (their square roots) with the weights. Null and empty texts
    have no n-grams and get the score of the bias alone. Other columns are
    ignored; repeated rows are scored each.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(broadcast.value, dtype="<f4").astype(np.float64)
        for batch in batches:
            scores = np.full(batch.num_rows, weights[-1])
            for block in blocks(batch.column(1)):
                slots, at = word_features(block)
                text = np.repeat(np.arange(len(block)), np.diff(at))
                own, counts = np.unique(text << BITS | slots, return_counts=True)
                text = own >> BITS
                values = np.sqrt(counts / np.diff(at)[text]) * weights[own & ((1 << BITS) - 1)]
                scores[block.first:block.first + len(block)] += np.bincount(
                    text, weights=values, minlength=len(block))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sigmoid(scores))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
