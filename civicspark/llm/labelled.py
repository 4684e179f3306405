"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    usable: Column | None = None) -> DataFrame:
    """About `rows` labelled documents, chosen by a hash of their id.

    Returns doc_id, text and label (0 or 1). Rows without an id or with
    another label are left out, as are those where `usable`, a condition on
    doc_id, is false. Conflicting labels of one id count as 0. Only the chosen
    ids, bounded by `rows`, are broadcast, so the documents aren't shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)) < int(share * _BUCKETS))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes:
    """Run `fit` over a bounded sample in an executor; returns the model.

    Rows arrive in order of doc_id, whatever order the scan gave them, so the
    same sample always gives the same model.
    """
    def run(batches):
        parts = list(batches)
        if parts:
            yield pd.DataFrame({"model": [fit(pd.concat(parts).sort_values(["doc_id", "text"], ignore_index=True))]})

    found = sample.repartition(1).mapInPandas(run, "model binary").first()
    return bytes(found["model"]) if found else fit(pd.DataFrame({"doc_id": [], "text": [], "label": []}))
