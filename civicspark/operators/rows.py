"""Row-level table operators: first row per key, dense ids, key splits.

All of them run as partial (map-side) aggregations or as windows over
bounded blocks, so a hot key or a very large file never lands whole in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicspark import config

ORDER = ("src_file", "src_row")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Keep, per key, the row that comes first by `order`.

    Expressed as `min(struct(order..., rest...))` per key: a hash aggregate
    with partial aggregation, so a key that holds a third of the rows is
    reduced on every mapper before the shuffle. Rows equal in `order` are
    copies, so the choice between them does not matter.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])


def dense_ids(df: DataFrame, id_col: str, order: Sequence[str] = ORDER,
              block_rows: int = config.ID_BLOCK_ROWS) -> DataFrame:
    """Number rows densely from 1 in `order` (file name, then row number).

    Rows are cut into blocks of `block_rows` consecutive row numbers of one
    file. Block sizes are counted by an aggregate, their running offsets by a
    window over that small aggregate (one row per block), and rows are
    numbered inside each block. No task sorts more than one block, however
    large one file is. Rows equal in `order` get consecutive ids.
    """
    file_col, row_col = order
    keyed = df.withColumn("_blk", F.floor(F.col(row_col) / F.lit(block_rows)))
    sizes = keyed.groupBy(file_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(file_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(file_col, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(file_col, "_blk").orderBy(row_col)
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    out = numbered.join(offsets, [file_col, "_blk"])
    return out.withColumn(id_col, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_blk", "_rn", "_off")


def tag_foreign_key(child: DataFrame, child_key: str, parent_keys: DataFrame, parent_key: str,
                    reason_col: str = "reason") -> DataFrame:
    """Tag each child row: 'empty_key' when its key is '' or NULL,
    'missing_parent' when no parent has it, else NULL (kept).

    One left join against the distinct parent keys; the adaptive planner
    broadcasts the parent side when its measured size allows it and splits
    skewed child partitions otherwise.
    """
    parents = parent_keys.select(F.col(parent_key).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    joined = child.join(parents, child[child_key] == parents["_pk"], "left")
    key = F.col(child_key)
    reason = (F.when(key.isNull() | (key == ""), F.lit("empty_key"))
              .when(F.col("_hit").isNull(), F.lit("missing_parent")))
    return joined.withColumn(reason_col, reason).drop("_pk", "_hit")


def broadcast_if_small(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when a count proves it has at most
    `max_rows` rows; otherwise `df` unchanged, so the join shuffles."""
    return F.broadcast(df) if df.count() <= max_rows else df


def first_half_files(rows: DataFrame) -> DataFrame:
    """Distinct file names whose rank by name is within the first half.

    The window runs over the distinct names only (one row per file).
    """
    files = rows.select("src_file").distinct()
    w = Window.orderBy("src_file")
    ranked = files.select("src_file", F.row_number().over(w).alias("_r"),
                          F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    return ranked.where(F.col("_r") * 2 <= F.col("_n")).select("src_file")
