"""Join helpers for skewed keys and for inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import all_not_null, hash_bucket
from docshelf.session import configure_session

# Maximum number of keys to broadcast (tens of megabytes).
BROADCAST_KEYS = 500_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` with a ``lookup`` that is not skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup that was just aggregated by the join key needs no shuffle, which silently
    disables skew join handling. Wrapping the join key in a struct forces that shuffle.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Null keys never match.
    """
    configure_session(df.sparkSession)
    join_key = F.struct(*on)
    lookup = lookup.where(all_not_null(on)).withColumn("_join_key", join_key).drop(*on)
    return (
        df.withColumn("_join_key", join_key)
        .join(lookup, "_join_key", how)
        .drop("_join_key")
    )


def semi_join_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows whose key occurs in ``batch``.

    An outer or anti join from a small batch to a large table has to shuffle the table. Applying
    this first lets Spark broadcast the batch's keys when they are small and filter during the scan.
    """
    return join_lookup(target, batch.select(*key).distinct(), key, "left_semi")


def split_anti_join(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Anti-join ``df`` with ``keys``, returning the rows that need no shuffle and the rest.

    If there are too many keys to broadcast, a bitmap of their hashes is broadcast instead. A row
    whose bit is unset cannot match, so only the remaining candidates go through an exact join.
    """
    on = keys.columns
    if key_count <= BROADCAST_KEYS:
        return df.join(F.broadcast(keys), on, "left_anti"), df.limit(0)
    bit_index = hash_bucket(64 * BROADCAST_KEYS, *on)
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    with_bitmap = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_unset = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    unmatched, candidates = (
        with_bitmap.where(condition).drop("_word", "_bits")
        for condition in (is_unset, ~is_unset)
    )
    return unmatched, candidates.join(keys.distinct(), on, "left_anti")


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged."""
    table = collect_if_small(df, max_rows)
    if table is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def broadcast_if_count_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Return ``keys`` with a broadcast hint if ``key_count`` is at most ``BROADCAST_KEYS``."""
    return F.broadcast(keys) if key_count <= BROADCAST_KEYS else keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
