"""Distributed ranking that never sorts an entire table or skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshelf.operators.joins import join_lookup
from docshelf.session import checkpoint

Order = Sequence[str | Column]

# Up to this threshold, Spark applies the per-group limit map-side, before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# monotonically_increasing_id() stores the row number in the low bits and the partition ID above.
ROW_NUMBER_BITS = 33


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group. A skewed group shuffles only one row per map task."""
    return top_per_group(df, group_cols, order_by, 1, "_first").drop("_first")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    if limit > 1 and limit >= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        ranked = rank_within_groups(df, group_cols, order_by, rank_col)
        return ranked.where(f"{rank_col} <= {limit:d}").withColumn(
            rank_col, F.col(rank_col).cast("int")
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit:d}")


def rank_all(df: DataFrame, order_by: Order, rank_col: str) -> DataFrame:
    """Assign global row numbers from 1. The result is sorted across and within partitions.

    Each range partition is sorted and numbered by its own task. The numbers are checkpointed so
    that task retries can't change them, then offset by the sizes of the preceding partitions.
    """
    numbered = checkpoint(
        df.orderBy(*order_by).withColumn(rank_col, F.monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright({rank_col}, {ROW_NUMBER_BITS}) AS INT)"
    sizes = dict(numbered.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    first_rank = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return numbered.withColumn(
        rank_col, F.expr(f"{first_rank} + ({rank_col} & {2**ROW_NUMBER_BITS - 1})")
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 1, distributing large groups across tasks."""
    ranked = rank_all(df, [*group_cols, *order_by], rank_col)
    group_starts = ranked.groupBy(*group_cols).agg(
        F.min(rank_col).alias("_group_start")
    )
    return (
        join_lookup(ranked, group_starts, group_cols)
        .withColumn(rank_col, F.expr(f"{rank_col} - _group_start + 1"))
        .drop("_group_start")
    )
