"""Quality rules: text statistics and a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.llm.labelled import fit_in_one_task, labelled_sample
from civicspark.llm.texts import Block, blocks, mix

BITS = 18
SAMPLE_ROWS = 3000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

_CHARS, _WORDS = 1 << BITS, 1 << BITS
_EPOCHS = 40
_PART = 1 << 20  # features that a step of the fit takes at once
_REPEAT = np.uint64(1)
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

RULES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
         "n_repeat_words bigint, base_failed boolean, quality double, kept boolean")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _text_of(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _occurs(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal keys within each text: the sorting order, and for each
    sorted entry whether it begins its group and how large the group is."""
    own = keys ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    own = own[order]
    begins = np.ones(len(own), dtype=bool)
    begins[1:] = own[1:] != own[:-1]
    sizes = np.diff(np.append(np.flatnonzero(begins), len(own)))
    return order, begins, np.repeat(sizes, sizes)


def text_statistics(block: Block) -> dict[str, np.ndarray]:
    """Counts of words, characters, symbols and repeats of every text."""
    data, (starts, ends, at) = block.data, block.words()
    n = len(block)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1  # an end may be the next text's start: those cancel out
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    cuts = np.unique(np.concatenate((block.offsets, np.flatnonzero(data == 10) + 1)))
    line_start, line_end = cuts[:-1], cuts[1:]
    line_end = line_end - (data[line_end - 1] == 10) if len(line_end) else line_end
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_text = np.searchsorted(block.offsets, line_start, side="right") - 1
    order, begins, _ = _occurs(line_text, block.hashes(line_start, line_end))
    dup_lines = np.bincount(line_text[order[~begins]], minlength=n)

    words, text = block.hashes(starts, ends), _text_of(at)
    runs = max(0, len(words) - 2)
    whole = np.flatnonzero(text[:runs] == text[2:]) if runs else np.zeros(0, dtype=np.int64)
    windows = mix(words[whole] + mix(words[whole + 1] + mix(words[whole + 2])))
    order, _, sizes = _occurs(text[whole], windows)
    repeated = whole[order[sizes > 1]]
    covered = np.zeros(len(words), dtype=bool)
    for j in range(3):
        covered[repeated + j] = True
    return {
        "n_words": np.diff(at),
        "word_chars": _per_text(in_word & ((data & 0xC0) != 0x80), block.offsets),
        "n_symbols": _per_text(_SYMBOLS[data], block.offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(text[covered], minlength=n),
    }


def _features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features: of each run of four characters' bytes the slot and
    text, and of each word and word pair the slot and text. A word that
    repeats the one before it gives the same pair whatever the word."""
    data = block.data.astype(np.uint32)
    runs = max(0, len(data) - 3)
    grams = data[:runs] | data[1:runs + 1] << 8 | data[2:runs + 2] << 16 | data[3:runs + 3] << 24
    char_text = _text_of(block.offsets)
    inside = char_text[:runs] == char_text[3:] if runs else np.zeros(0, dtype=bool)
    chars = ((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS))[inside]
    starts, ends, at = block.words()
    words, text = block.hashes(starts, ends), _text_of(at)
    together = text[1:] == text[:-1]
    pairs = np.where(words[1:] == words[:-1], _REPEAT, mix(words[:-1] * np.uint64(3) + words[1:]))[together]
    slots = np.concatenate((words, pairs)) >> np.uint64(64 - BITS)
    return (chars.astype(np.int64), char_text[:runs][inside],
            slots.astype(np.int64) + _CHARS, np.concatenate((text, text[1:][together])))


def _margins(weights: np.ndarray, block: Block) -> np.ndarray:
    """Mean weight of a text's character runs plus that of its words."""
    n, out = len(block), np.full(len(block), float(weights[-1]))
    chars, char_text, words, word_text = _features(block)
    for slots, text in ((chars, char_text), (words, word_text)):
        out += np.bincount(text, weights=weights[slots], minlength=n) / np.maximum(
            1, np.bincount(text, minlength=n))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_quality(sample: pd.DataFrame) -> bytes:
    """Weights (float32) of the classifier, then its calibration.

    Logistic regression over mean n-gram counts, by adaptive gradient steps
    over the whole sample. Every fifth row is held back to calibrate: a scale
    and an offset turn margins into probabilities. A sample without both
    labels gives a model that keeps every text.
    """
    weights = np.zeros(_CHARS + _WORDS + 1, dtype=np.float64)
    labels = sample["label"].to_numpy(dtype=np.float64)
    if len(set(labels)) < 2:
        return np.append(weights, [1.0, 10.0]).astype("<f4").tobytes()
    n, held = len(labels), np.arange(len(labels)) % 5 == 4
    parts = []  # per block: rows, slots and values of its features
    for block in blocks(pa.array(sample["text"].tolist(), type=pa.large_string())):
        chars, char_text, words, word_text = _features(block)
        for slot, text in ((chars, char_text), (words, word_text)):
            pair, count = np.unique(text * len(weights) + slot, return_counts=True)
            own = pair // len(weights)
            share = count / np.bincount(text, minlength=len(block))[own]
            parts.append(((own + block.first).astype(np.int32), (pair % len(weights)).astype(np.int32),
                          share.astype(np.float32)))

    columns = [np.concatenate(column) for column in zip(*parts)]
    parts = [[c[i:i + _PART] for c in columns] for i in range(0, len(columns[0]), _PART)]

    def margins() -> np.ndarray:
        out = np.full(n, weights[-1])
        for rows, slots, values in parts:
            out += np.bincount(rows, weights=weights[slots] * values, minlength=n)
        return out

    fit = ~held
    balance = np.where(labels == 1, 0.5 / max(1, (labels[fit] == 1).sum()), 0.5 / max(1, (labels[fit] == 0).sum()))
    seen = np.full(len(weights), 1e-12)
    for _ in range(_EPOCHS):
        error = np.where(fit, (_sigmoid(margins()) - labels) * balance, 0)
        step = np.zeros(len(weights))
        for rows, slots, values in parts:
            step += np.bincount(slots, weights=error[rows] * values, minlength=len(weights))
        step[-1] = error.sum()
        seen += step * step
        weights -= 0.5 * step / np.sqrt(seen)
    return np.append(weights, calibrate(margins()[held], labels[held])).astype("<f4").tobytes()


def calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and offset that make `margin` a log-odds, by Newton steps.

    Labels are drawn in slightly, as if one more row of each had been seen.
    """
    positive = (labels == 1).sum()
    goal = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x, fit = np.stack((margin, np.ones_like(margin))), np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(fit @ x)
        gradient = x @ (p - goal) + 1e-3 * (fit - [1.0, 0.0])
        fit = fit - np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), gradient)
    return (float(fit[0]), float(fit[1])) if fit[0] > 0 and np.isfinite(fit).all() else (1.0, 0.0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> bytes:
    """Fit the classifier on about `rows` documents with a quality label."""
    return fit_in_one_task(labelled_sample(docs, labels, "quality", rows), fit_quality)


def apply_quality_rules(docs: DataFrame, model: bytes) -> DataFrame:
    """Every row of `docs` with its statistics and verdict.

    Adds the columns of `RULES` as one struct column `rules`, so no column of
    `docs` clashes with them, whatever it holds. A text fails the base rules
    with under 50 words, or if over half of its words lie in three-word
    windows that repeat. It is kept if it passes them and the classifier gives
    it a probability of at least 0.5. A null text is an empty one, which
    fails.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "rules"])
    names = [part.split()[0] for part in RULES.split(", ")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *weights, scale, offset = np.split(np.frombuffer(broadcast.value, dtype="<f4"), [-2, -1])
        weights = weights[0].astype(np.float64)
        for batch in batches:
            parts: dict[str, list[np.ndarray]] = {name: [np.zeros(0)] for name in names}
            for block in blocks(batch.column("text")):
                found = text_statistics(block)
                found["base_failed"] = (found["n_words"] < MIN_WORDS) | (
                    100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
                found["quality"] = _sigmoid(scale * _margins(weights, block) + offset)
                found["kept"] = ~found["base_failed"] & (found["quality"] >= MIN_PROBABILITY)
                for name in names:
                    parts[name].append(found[name])
            rules = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(parts[name]), type=kind) for name, kind in zip(
                    names, [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()])], names)
            yield pa.RecordBatch.from_arrays([*batch.columns, rules], [*batch.schema.names, "rules"])

    kind = T.StructType.fromDDL(RULES)
    return docs.mapInArrow(rate, T.StructType([*docs.schema.fields, T.StructField("rules", kind)]))
