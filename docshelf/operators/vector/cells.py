"""Partition the vectors of each scope into Voronoi cells and select the cells to probe.

A vector's ``home`` is the cell of its nearest centroid. Every vector in another cell lies beyond
the hyperplane bisecting the two centroids, so a search whose radius does not reach that hyperplane
can prune the cell and remain exact. Centroids are stored as (scope, ``child``, ``vectors``) rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from docshelf.functions import matrices as M
from docshelf.functions.scalars import hash_bucket
from docshelf.operators.joins import broadcast_if_small, join_lookup
from docshelf.operators.ranking import first_per_group
from docshelf.operators.vector import sums
from docshelf.operators.vector.blocks import MAX_BROADCAST_SCOPES, block_join_by_scope
from docshelf.operators.vector.centroids import score_centroids
from docshelf.schemas import struct_of
from docshelf.session import checkpoint

MAX_CHILDREN = 256
# Well above the rounding error of a 6-decimal similarity or a float32 centroid.
DISTANCE_TOLERANCE = 1e-5

# Maps (point-to-centroid scores, centroid matrix, centroid table) to a mask of cells to probe.
Probe = Callable[[np.ndarray, np.ndarray, pa.Table], np.ndarray]


def sample_centroids(
    df: DataFrame, scope: str, rows_per_cell: int, seed: int = 0
) -> DataFrame:
    """Sample about one centroid per ``rows_per_cell`` vectors in each scope.

    All input vectors must be valid.
    """
    hash_cols = [F.lit(seed), *(name for name in df.columns if name != "vectors")]
    num_children = F.expr(
        f"least(ceil(count(*) / {rows_per_cell:d}), {MAX_CHILDREN}) AS children"
    )
    split_scopes = df.groupBy(scope).agg(num_children).where("children > 1")
    with_counts = join_lookup(
        df, broadcast_if_small(split_scopes, MAX_BROADCAST_SCOPES), [scope], "left"
    )
    bucketed = with_counts.withColumn(
        "child", hash_bucket(F.expr("coalesce(children, 1)"), *hash_cols)
    )
    sampled = first_per_group(bucketed, [scope, "child"], [F.xxhash64(*hash_cols)])
    return checkpoint(sampled.select(scope, "child", "vectors"))


def update_centroids(
    df: DataFrame, centroids: DataFrame, scope: str, dimensions: int
) -> DataFrame:
    """Run one k-means iteration over all rows, shuffling only sums and dropping empty cells."""

    def compute_partial_sums(block: pa.Table, scope_centroids: pa.Table) -> pa.Table:
        _, points = M.unit_rows(block["vectors"], dimensions)
        scope_centroids = scope_centroids.sort_by("child")
        assignments = score_centroids(
            points, centroid_matrix(scope_centroids, dimensions)
        ).argmax(axis=1)
        segments = pa.table(
            sums.to_segments(
                sums.group_totals(assignments, points, scope_centroids.num_rows)
            )
        )
        cell_keys = scope_centroids.select([scope, "child"]).take(
            np.repeat(
                np.arange(scope_centroids.num_rows),
                segments.num_rows // scope_centroids.num_rows,
            )
        )
        return pa.table(
            [*cell_keys.columns, *segments.columns],
            [scope, "child", "strip", "numbers"],
        )

    def compute_centroid(segments: pa.Table) -> pa.Table:
        total = (
            segments.sort_by("strip")["numbers"].combine_chunks().flatten().to_numpy()
        )
        # The small offset keeps the centroid nonzero even if its vectors cancel out.
        direction = total[None, :dimensions].astype(np.float32) + np.float32(0.5)
        cell_key = segments.select([scope, "child"])[:1]
        return cell_key.append_column("vectors", M.to_binary(direction))[
            : int(total[dimensions] > 0)
        ]

    key_schema = centroids.select(scope, "child").schema
    schema = struct_of(key_schema, strip=IntegerType(), numbers=ArrayType(LongType()))
    partial_sums = block_join_by_scope(
        df.select(scope, "vectors"), centroids, scope, compute_partial_sums, schema
    )
    sums_by_cell = sums.sum_segments(partial_sums, key_schema.names).groupBy(
        *key_schema.names
    )
    return checkpoint(
        sums_by_cell.applyInArrow(
            compute_centroid, struct_of(key_schema, vectors=BinaryType())
        )
    )


def centroid_matrix(centroids: pa.Table, dimensions: int) -> np.ndarray:
    return M.unit_rows(centroids["vectors"], dimensions)[1]


def route_to_cells(
    df: DataFrame,
    centroids: DataFrame,
    scope: str,
    dimensions: int,
    probe: Probe | None = None,
) -> DataFrame:
    """Assign each valid row its ``home`` cell and emit it once per ``child`` cell it probes.

    Without ``probe``, only the home cell is probed. Rows whose scope has no centroids are dropped.
    """

    def route_block(block: pa.Table, scope_centroids: pa.Table) -> pa.Table:
        valid_indices, points = M.unit_rows(block["vectors"], dimensions)
        scope_centroids = scope_centroids.sort_by("child")
        matrix = centroid_matrix(scope_centroids, dimensions)
        cell_ids = scope_centroids["child"].to_numpy()
        scores = score_centroids(points, matrix)
        assignments = scores.argmax(axis=1)
        probe_mask = assignments[:, None] == np.arange(len(matrix))
        if probe is not None:
            probe_mask |= probe(scores, matrix, scope_centroids)
        offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()]).astype(
            np.int32
        )
        probed_cells = pa.ListArray.from_arrays(
            offsets, cell_ids[np.nonzero(probe_mask)[1]]
        )
        assigned = block.take(valid_indices).append_column(
            "home", pa.array(cell_ids[assignments])
        )
        return assigned.append_column("probed", probed_cells)

    schema = struct_of(df.schema, home=IntegerType(), probed=ArrayType(IntegerType()))
    routed = block_join_by_scope(df, centroids, scope, route_block, schema)
    return routed.withColumn("child", F.explode("probed")).drop("probed")


def make_radius_probe(min_similarity: float | None = None) -> Probe:
    """Build a probe that selects every cell that may hold a vector meeting ``min_similarity``.

    The threshold defaults to each point's similarity to its nearest centroid.
    """

    def probe(
        scores: np.ndarray, centroids: np.ndarray, _table: pa.Table
    ) -> np.ndarray:
        best_scores = scores.max(axis=1, keepdims=True)
        threshold = best_scores + 0.5 if min_similarity is None else min_similarity
        centroid_distances = _distance_upper_bound(centroids @ centroids.T)[
            scores.argmax(axis=1)
        ]
        return (
            best_scores - scores
            <= _distance_upper_bound(threshold) * centroid_distances
        )

    return probe


def _distance_upper_bound(similarity: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, padded for rounding."""
    return np.sqrt(np.maximum(2 - 2 * similarity, 0) + DISTANCE_TOLERANCE)
