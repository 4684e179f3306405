"""Insert-if-absent merges into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.rows import keep_first


def insert_ignore(spark: SparkSession, path: str, incoming: DataFrame, key: str) -> None:
    """Append incoming rows whose non-NULL key is not yet stored at `path`.

    Among incoming rows sharing a key only the first by src_file, then
    src_row is inserted. Stored rows are never rewritten; merging the same
    rows again appends nothing. The anti join shuffles only the stored keys.
    """
    stored = spark.read.parquet(path)
    candidates = keep_first(incoming.where(F.col(key).isNotNull()), [key])
    new_rows = candidates.join(stored.select(key).distinct(), key, "left_anti")
    new_rows.select(*stored.columns).write.mode("append").parquet(path)
