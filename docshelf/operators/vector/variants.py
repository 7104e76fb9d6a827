"""Group the documents of each category into connected components of near-duplicate embeddings.

The result is exact. Identical vectors are deduplicated, and the rest are compared using
low-dimensional *sketches* whose dot product is an upper bound on the true cosine. A sketch probes
only the cells of its category within the search radius. Sketch components are supersets of the true
components, so full vectors are compared only within them.

Rather than every edge it finds, a task emits one edge per document, to the smallest id in its
local component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docshelf.functions import matrices as M
from docshelf.functions.scalars import hash_bucket
from docshelf.operators.components import connected_components
from docshelf.operators.joins import broadcast_if_small, join_lookup
from docshelf.operators.ranking import first_per_group
from docshelf.operators.vector.blocks import (
    BLOCK_ROWS,
    MAX_BROADCAST_SCOPES,
    tiled_join,
    tiled_self_join,
)
from docshelf.operators.vector.cells import (
    sample_centroids,
    route_to_cells,
    make_radius_probe,
)
from docshelf.operators.vector.sums import to_fixed_point, sum_over_rows
from docshelf.policies import DIMENSIONS
from docshelf.schemas import DOCUMENT_KEY, struct_of
from docshelf.session import checkpoint

CATEGORY = "category_name"
SKETCH_COMPONENTS = 63
# Well above a sketch's single-precision rounding error, so that no true edge is filtered out.
SKETCH_TOLERANCE = 1e-4
# Sketches are small, so their blocks hold this many times more rows.
SKETCH_BLOCK_FACTOR = 4
# Sketch components are verified in bins, with about one bin per this many documents.
BIN_ROWS = 2048
# Number of rows compared with a block at a time. Bounds the size of the similarity matrix.
CHUNK_ROWS = 256

_EDGE_SCHEMA = struct_of(
    category_name=StringType(), id=StringType(), group_id=StringType()
)


def find_variant_groups(
    documents: DataFrame,
    min_similarity: float = 0.95,
    dimensions: int = DIMENSIONS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each document's ``group_id`` (the smallest id in its group) and ``group_size``."""
    vectors = documents.select(*DOCUMENT_KEY, "vectors")
    basis = _estimate_principal_components(vectors, dimensions)
    sketches = checkpoint(_compute_sketches(vectors, basis))
    deduplicated = checkpoint(first_per_group(sketches, [CATEGORY, "digest"], ["id"]))
    canonical_ids = deduplicated.selectExpr(CATEGORY, "digest", "id AS group_id")
    duplicate_edges = join_lookup(sketches, canonical_ids, [CATEGORY, "digest"]).select(
        *_EDGE_SCHEMA.names
    )

    sketch_args = (
        min_similarity - SKETCH_TOLERANCE,
        len(basis) + 1,
        block_rows * SKETCH_BLOCK_FACTOR,
    )
    sketch_groups = connected_components(
        _build_sketch_edges(deduplicated.drop("digest"), *sketch_args), CATEGORY
    )
    bin_counts = deduplicated.groupBy(CATEGORY).agg(
        F.ceil(F.count("*") / BIN_ROWS).alias("bins")
    )
    binned = join_lookup(
        sketch_groups, broadcast_if_small(bin_counts, MAX_BROADCAST_SCOPES), [CATEGORY]
    )
    binned = binned.select(
        *DOCUMENT_KEY, hash_bucket(F.col("bins"), "group_id").alias("bin")
    )
    candidates = checkpoint(vectors.join(binned, list(DOCUMENT_KEY)))

    verify = partial(
        _find_tile_components,
        min_similarity=min_similarity,
        dimensions=dimensions,
        decode=M.unit_rows,
    )
    edges = tiled_self_join(
        candidates, [CATEGORY, "bin"], verify, _EDGE_SCHEMA, block_rows
    )
    components = connected_components(edges.unionByName(duplicate_edges), CATEGORY)
    group_sizes = components.groupBy(CATEGORY, "group_id").agg(
        F.count("*").alias("group_size")
    )
    with_sizes = join_lookup(components, group_sizes, [CATEGORY, "group_id"])
    return sketches.join(with_sizes, list(DOCUMENT_KEY), "left").selectExpr(
        *DOCUMENT_KEY,
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _build_sketch_edges(
    sketches: DataFrame, threshold: float, dimensions: int, block_rows: int
) -> DataFrame:
    """Build edges that transitively connect all sketches with similarity >= ``threshold``."""
    centroids = sample_centroids(sketches, CATEGORY, block_rows)
    routed = route_to_cells(
        sketches, centroids, CATEGORY, dimensions, make_radius_probe(threshold)
    )
    # Two similar sketches each probe the other's cell, so checking one direction is enough.
    routed = checkpoint(routed.where("child >= home"))
    kernel = partial(
        _find_tile_components,
        min_similarity=threshold,
        dimensions=dimensions,
        decode=M.float_rows,
    )
    members = routed.where("child = home")
    return tiled_join(
        routed, members, [CATEGORY, "child"], kernel, _EDGE_SCHEMA, block_rows
    )


def _estimate_principal_components(df: DataFrame, dimensions: int) -> np.ndarray:
    """Estimate an orthonormal basis of principal components with one step of power iteration.

    The choice of basis affects only performance, not correctness.
    """
    initial_basis = np.random.default_rng(0).normal(
        size=(dimensions, min(SKETCH_COMPONENTS, dimensions))
    )

    def apply_power_step(batch: pa.RecordBatch) -> np.ndarray:
        _, points = M.unit_rows(batch["vectors"], dimensions)
        return to_fixed_point(points.T @ (points @ initial_basis))

    total = sum_over_rows(df.select("vectors"), apply_power_step, initial_basis.shape)
    return np.linalg.qr(total + initial_basis)[0].T


def _compute_sketches(df: DataFrame, basis: np.ndarray) -> DataFrame:
    """Project each valid vector onto the basis and append the norm of the residual.

    Identical vectors have the same ``digest``.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in M.split_batches(batches):
            valid_rows, points = M.unit_rows(batch["vectors"], basis.shape[1])
            projections = points @ basis.T
            residual_norms = np.sqrt(np.maximum(1 - M.row_norms(projections) ** 2, 0))
            sketches = M.to_binary(
                np.column_stack([projections, residual_norms]).astype(np.float32)
            )
            digests = pa.array(
                [sha256(point).digest() for point in points], pa.binary()
            )
            keys = batch.select(DOCUMENT_KEY).take(valid_rows)
            yield keys.append_column("digest", digests).append_column(
                "vectors", sketches
            )

    schema = "category_name STRING, id STRING, digest BINARY, vectors BINARY"
    return df.select(*DOCUMENT_KEY, "vectors").mapInArrow(sketch_partition, schema)


def _find_tile_components(
    left: pa.Table,
    right: pa.Table,
    min_similarity: float,
    dimensions: int,
    decode: M.Decoder,
) -> pa.Table:
    """Label each valid document in two blocks with the smallest id in its connected component."""
    left_rows, left_vectors = decode(left["vectors"], dimensions)
    nodes = left.select(DOCUMENT_KEY).take(left_rows)
    right_vectors = left_vectors
    right_offset = 0
    if right is not left:
        right_rows, right_vectors = decode(right["vectors"], dimensions)
        nodes = pa.concat_tables([nodes, right.select(DOCUMENT_KEY).take(right_rows)])
        right_offset = len(left_vectors)
    # A component's label is the rank of its smallest id among the sorted ids.
    id_order = pc.sort_indices(nodes["id"]).to_numpy()
    labels = np.argsort(id_order)
    for start in range(0, len(left_vectors), CHUNK_ROWS):
        # Lower the threshold by 5e-7 to compare similarities as if rounded to 6 decimals.
        adjacency = (
            left_vectors[start : start + CHUNK_ROWS] @ right_vectors.T
            >= min_similarity - 5e-7
        )
        if right is left:
            np.fill_diagonal(adjacency[:, start:], False)
        for row in np.flatnonzero(adjacency.any(axis=1)):
            connected_labels = np.append(
                labels[right_offset:][adjacency[row]], labels[start + row]
            )
            if connected_labels.min() != connected_labels.max():
                merge_mask = np.zeros(len(labels), bool)
                merge_mask[connected_labels] = True
                labels[merge_mask[labels]] = connected_labels.min()
    return nodes.append_column("group_id", nodes["id"].take(id_order[labels]))
