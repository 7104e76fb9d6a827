"""Join two sets of vectors in blocks of bounded size.

A kernel receives one block from each side and returns only its results, such as each row's top
matches. Row pairs are materialized only as entries of a matrix product within a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docshelf.functions.matrices import split_batches
from docshelf.functions.scalars import hash_bucket
from docshelf.operators.joins import (
    broadcast_if_small,
    collect_if_small,
    join_lookup,
    union_all,
)

# 8,192 vectors of 1,536 floats take 50 MB. A task holds two such blocks and their scaled copies.
BLOCK_ROWS = 8192
# Maximum number of vectors to broadcast (25 MB).
BROADCAST_ROWS = 4096
# The broadcast cross join divides the block size by this factor so that rows fit in the CPU cache.
BLOCK_SIZE_FACTOR = 4
# Maximum number of per-scope block counts to broadcast. Only scopes larger than a block need one.
MAX_BROADCAST_SCOPES = 100_000

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def block_cross_join(
    small_df: DataFrame,
    large_df: DataFrame,
    kernel: Kernel,
    schema: StructType,
    broadcast_rows: int = BROADCAST_ROWS,
    block_rows: int = BLOCK_ROWS,
    trim: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Apply ``kernel(small block, large block)``, covering every pair of rows exactly once.

    If ``small_df`` fits within ``broadcast_rows``, it is broadcast and ``large_df`` isn't shuffled.
    Otherwise, this falls back to a tiled join. When broadcasting with ``trim``, each task keeps one
    running result and emits only that.
    """
    table = collect_if_small(small_df, broadcast_rows)
    if table is None:
        return tiled_join(small_df, large_df, [], kernel, schema, block_rows)
    broadcast_table = large_df.sparkSession.sparkContext.broadcast(table)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_batches(batches, max(block_rows // BLOCK_SIZE_FACTOR, 1))
        results = (kernel(broadcast_table.value, pa.table(block)) for block in blocks)
        if trim is not None and (first := next(results, None)) is not None:
            results = [
                reduce(lambda acc, x: trim(pa.concat_tables([acc, x])), results, first)
            ]
        for result in results:
            yield from result.to_batches()

    return large_df.mapInArrow(join_partition, schema)


def block_join_by_scope(
    large_df: DataFrame,
    small_df: DataFrame,
    scope_col: str,
    kernel: Kernel,
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to each ``large_df`` block and all ``small_df`` rows in the same scope.

    Each scope of ``small_df`` must fit in one block. ``large_df`` isn't shuffled as long as all of
    ``small_df`` can be broadcast.
    """
    table = collect_if_small(small_df, BROADCAST_ROWS)
    if table is None:
        return tiled_join(large_df, small_df, [scope_col], kernel, schema)
    broadcast_groups = large_df.sparkSession.sparkContext.broadcast(
        dict(group_by_column(table, scope_col))
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BLOCK_ROWS):
            for scope, block in group_by_column(pa.table(batch), scope_col):
                if scope in broadcast_groups.value:
                    yield from kernel(block, broadcast_groups.value[scope]).to_batches()

    return large_df.mapInArrow(join_partition, schema)


def group_by_column(table: pa.Table, column: str) -> Iterator[tuple[object, pa.Table]]:
    """Yield each distinct value of ``column`` with its rows."""
    index_table = pa.table({"value": table[column], "row": np.arange(table.num_rows)})
    for value, row_indices in zip(
        *index_table.group_by("value").aggregate([("row", "list")]).columns
    ):
        yield value.as_py(), table.take(row_indices.values)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    scope_cols: Sequence[str],
    kernel: Kernel,
    schema: StructType,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``kernel(left block, right block)``, covering each row pair in a scope exactly once.

    A scope that fits in one block on both sides runs in a single task. A larger scope is split
    into a grid of tiles, which are distributed across tasks.
    """
    left, right = _with_block_counts([left, right], scope_cols, block_rows)
    left = _assign_tiles(
        left, "_own AS _row", "explode(sequence(0, _blocks[1] - 1)) AS _column"
    )
    right = _assign_tiles(
        right, "explode(sequence(0, _blocks[0] - 1)) AS _row", "_own AS _column"
    )
    return _run_tiles(left, right, kernel, schema, diagonal_is_left=False)


def tiled_self_join(
    df: DataFrame,
    scope_cols: Sequence[str],
    kernel: Kernel,
    schema: StructType,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Self-join ``df`` like :func:`tiled_join`, computing only the upper triangle of the grid.

    On the diagonal, the kernel receives the same object as both blocks.
    """
    (df,) = _with_block_counts([df], scope_cols, block_rows)
    left = _assign_tiles(
        df, "_own AS _row", "explode(sequence(_own, _blocks[0] - 1)) AS _column"
    )
    later_blocks = df.where("_own > 0")
    right = _assign_tiles(
        later_blocks, "explode(sequence(0, _own - 1)) AS _row", "_own AS _column"
    )
    return _run_tiles(left, right, kernel, schema, diagonal_is_left=True)


def _with_block_counts(
    dfs: Sequence[DataFrame], scope_cols: Sequence[str], block_rows: int
) -> list[DataFrame]:
    """Add ``_scope`` (join key), ``_blocks`` (its block count per side) and ``_own`` (block ID)."""
    scope_key = F.struct(*scope_cols) if scope_cols else F.lit(0)
    scoped_dfs = [df.withColumn("_scope", scope_key) for df in dfs]
    block_counts = ", ".join(
        f"INT(greatest(1, ceil(count_if(_side = {i}) / {block_rows:d})))"
        for i in range(len(dfs))
    )
    large_scopes = (
        union_all(
            df.selectExpr("_scope", f"{i} AS _side") for i, df in enumerate(scoped_dfs)
        )
        .groupBy("_scope")
        .agg(F.expr(f"array({block_counts}) AS _blocks"))
        .where("array_max(_blocks) > 1")
    )
    large_scopes = broadcast_if_small(large_scopes, MAX_BROADCAST_SCOPES)
    counts_or_default = F.expr(f"coalesce(_blocks, array_repeat(1, {len(dfs)}))")
    bucketed_dfs = []
    for i, df in enumerate(scoped_dfs):
        hash_cols = [name for name in df.columns if name != "vectors"]
        df = join_lookup(df, large_scopes, ["_scope"], "left").withColumn(
            "_blocks", counts_or_default
        )
        bucketed_dfs.append(
            df.withColumn("_own", hash_bucket(F.col("_blocks")[i], *hash_cols))
        )
    return bucketed_dfs


def _assign_tiles(df: DataFrame, row_expr: str, column_expr: str) -> DataFrame:
    return df.selectExpr("*", row_expr, column_expr).drop("_own", "_blocks")


def _run_tiles(
    left: DataFrame,
    right: DataFrame,
    kernel: Kernel,
    schema: StructType,
    diagonal_is_left: bool,
) -> DataFrame:
    tile_cols = ["_scope", "_row", "_column"]
    empty_table = to_arrow_schema(schema).empty_table()
    left_cols = left.columns
    right_cols = right.columns

    def group_by_tile(df: DataFrame, prefix: str) -> GroupedData:
        # Both sides may share lineage, in which case cogroup requires distinct column names.
        renamed = df.toDF(*(prefix + name for name in df.columns))
        return renamed.groupBy(*(prefix + name for name in tile_cols))

    def apply_kernel(
        key: tuple[pa.Scalar, ...], left_block: pa.Table, right_block: pa.Table
    ) -> pa.Table:
        on_diagonal = diagonal_is_left and key[1] == key[2]
        if not left_block.num_rows or not (right_block.num_rows or on_diagonal):
            return empty_table
        left_block = left_block.rename_columns(left_cols).drop_columns(tile_cols)
        return kernel(
            left_block,
            (
                left_block
                if on_diagonal
                else right_block.rename_columns(right_cols).drop_columns(tile_cols)
            ),
        )

    return (
        group_by_tile(left, "left")
        .cogroup(group_by_tile(right, "right"))
        .applyInArrow(apply_kernel, schema)
    )
