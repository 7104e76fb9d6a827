"""Distributed matrix sums, and seed vector sampling for model initialization.

Sums use fixed-point arithmetic. Integer addition is order-independent, so a model doesn't depend
on how the rows were partitioned or on which tasks were retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.matrices import split_batches, to_lists, unit_rows
from docshelf.functions.scalars import deterministic_uniform
from docshelf.functions.vectors import is_valid_vector

# Unit vector entries round to multiples of 1 / FIXED_POINT_SCALE. A sum of 2 ** 39 fits in 64 bits.
FIXED_POINT_SCALE = 2**24
# Matrices are split into segments of this many values, which Spark sums as scalar columns.
SEGMENT_WIDTH = 32
SEGMENT_COLUMNS = "strip INT, numbers ARRAY<BIGINT>"
# Number of rows summed at a time. Each chunk allocates a matrix of totals, so chunks are large.
SUM_CHUNK_ROWS = 4096


def to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * FIXED_POINT_SCALE).astype(np.int64)


def group_totals(labels: np.ndarray, points: np.ndarray, num_groups: int) -> np.ndarray:
    """Return one row per label in ``range(num_groups)``: its fixed-point sum, then its count."""
    totals = np.zeros((num_groups, points.shape[1] + 1), np.int64)
    totals[:, -1] = counts = np.bincount(labels, minlength=num_groups)
    non_empty = np.flatnonzero(counts)
    sorted_points = to_fixed_point(points[np.argsort(labels)])
    totals[non_empty, :-1] = np.add.reduceat(
        sorted_points, (np.cumsum(counts) - counts)[non_empty]
    )
    return totals


def group_means(totals: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Compute means from :func:`group_totals`. An empty group uses its row of ``fallback``."""
    counts = totals[..., -1:]
    return np.where(
        counts > 0,
        totals[..., :-1] / FIXED_POINT_SCALE / np.maximum(counts, 1),
        fallback,
    )


def to_segments(matrix: np.ndarray) -> pa.RecordBatch:
    """Split each row of an integer matrix into consecutive segments, zero-padding the last."""
    padded = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % SEGMENT_WIDTH)))
    segment_ids = np.tile(
        np.arange(padded.shape[1] // SEGMENT_WIDTH, dtype=np.int32), len(matrix)
    )
    return pa.record_batch(
        {"strip": segment_ids, "numbers": to_lists(padded.reshape(-1, SEGMENT_WIDTH))}
    )


def sum_segments(segments: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Sum segments element-wise, grouped by key and segment index."""
    sums = ", ".join(f"sum(numbers[{i}])" for i in range(SEGMENT_WIDTH))
    return segments.groupBy(*key, "strip").agg(F.expr(f"array({sums}) AS numbers"))


def sum_over_rows(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches of ``df``. It must return an integer array of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in split_batches(batches, SUM_CHUNK_ROWS):
            total += batch_fn(batch)
        if total.any():
            yield to_segments(total.reshape(1, -1))

    segments = (
        sum_segments(df.mapInArrow(sum_partition, SEGMENT_COLUMNS))
        .toArrow()
        .sort_by("strip")
    )
    if not segments.num_rows:
        return np.zeros(shape, np.int64)
    values = segments["numbers"].combine_chunks().flatten().to_numpy()
    return values[: math.prod(shape)].reshape(shape)


def sample_seed_vectors(
    documents: DataFrame, count: int, seed: int, dimensions: int
) -> np.ndarray:
    """Return a deterministic random sample of up to ``count`` valid vectors, L2-normalized.

    Only a fraction of the rows is sorted. The fraction grows if it yields too few valid vectors.
    """
    key_columns = [name for name in documents.columns if name != "vectors"]
    randomized = documents.select(
        deterministic_uniform(F.lit(seed), *key_columns).alias("draw"), "vectors"
    )
    fraction = 2 * count / max(documents.count(), 1)
    while True:
        candidates = randomized.where(
            (F.col("draw") <= fraction) & is_valid_vector(dimensions=dimensions)
        )
        sample = candidates.orderBy("draw").limit(count).toArrow()
        if sample.num_rows == count or fraction >= 1:
            return unit_rows(sample["vectors"], dimensions)[1]
        fraction *= 2 * count / max(sample.num_rows, 1)
