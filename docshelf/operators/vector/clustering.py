"""Distributed k-means clustering over all embeddings in a collection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from docshelf.functions.matrices import split_batches, row_norms, to_lists, unit_rows
from docshelf.operators.vector.centroids import Centroids, init_kmeans_plus_plus
from docshelf.operators.vector.sums import (
    group_means,
    group_totals,
    sample_seed_vectors,
    sum_over_rows,
)
from docshelf.policies import DIMENSIONS
from docshelf.schemas import DOCUMENT_KEY, struct_of

# Sample size for centroid initialization. The iterations themselves scan all vectors.
SEED_VECTORS = 512
MAX_ITERATIONS = 100
# Below this squared distance, a vector equals a centroid to within the precision of the sums.
ZERO_DISTANCE_TOLERANCE = 1e-10


@dataclass(frozen=True, eq=False)
class Clustering:
    """A fitted k-means model.

    Documents are assigned to the nearest row of ``anchors``; ``centres`` holds the cluster means.
    """

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, documents: DataFrame) -> DataFrame:
        """Replace ``vectors`` with ``cluster_no`` and the ``squared_distance`` to the cluster mean.

        Rows without a valid vector are dropped.
        """

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                valid_indices, points = unit_rows(
                    batch["vectors"], self.centres.shape[1]
                )
                if len(valid_indices):
                    labels = Centroids(self.anchors).nearest(points).astype(np.int32)
                    sq_distances = row_norms(points - self.centres[labels]) ** 2
                    assigned = batch.drop_columns(["vectors"]).take(valid_indices)
                    assigned = assigned.append_column("cluster_no", pa.array(labels))
                    yield assigned.append_column(
                        "squared_distance", pa.array(sq_distances)
                    )

        base_schema = documents.drop("vectors").schema
        schema = struct_of(
            base_schema, cluster_no=IntegerType(), squared_distance=DoubleType()
        )
        return documents.mapInArrow(assign_batches, schema)

    def centre_table(self, spark: SparkSession) -> DataFrame:
        cluster_ids = np.arange(len(self.centres), dtype=np.int32)
        table = pa.table({"cluster_no": cluster_ids, "centre": to_lists(self.centres)})
        return spark.createDataFrame(table)


def cluster(
    documents: DataFrame,
    num_clusters: int,
    seed: int = 0,
    max_reassigned_fraction: float = 0.015,
    dimensions: int = DIMENSIONS,
    seed_vectors: int = SEED_VECTORS,
) -> Clustering:
    """Fit ``num_clusters`` non-empty clusters to the normalized vectors.

    The cluster count is capped at the number of distinct vectors. Each iteration scans all vectors
    and shuffles only their sums. The fit converges when at most ``max_reassigned_fraction`` of the
    documents would change cluster.
    """
    points = sample_seed_vectors(documents, seed_vectors, seed, dimensions)
    if not len(points):
        return Clustering(points, points)
    centroids = init_kmeans_plus_plus(points, num_clusters, np.random.default_rng(seed))
    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        while (
            len(centroids) < num_clusters
            and (outlier := _find_farthest_vector(documents, centroids)) is not None
        ):
            centroids = np.vstack([centroids, outlier])
            prev_centroids = None
        totals, num_reassigned = _compute_cluster_stats(
            documents, centroids, prev_centroids
        )
        sizes = totals[:, -1]
        if (
            prev_centroids is not None
            and num_reassigned <= max_reassigned_fraction * sizes.sum()
        ):
            return Clustering(prev_centroids, centroids)
        prev_centroids = centroids[sizes > 0]
        centroids = group_means(totals, centroids)[sizes > 0]
    raise RuntimeError(f"the clusters have not settled after {MAX_ITERATIONS} passes")


def _compute_cluster_stats(
    documents: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[np.ndarray, int]:
    """Return per-cluster totals and the number of documents reassigned since ``prev_centroids``."""
    num_clusters, dimensions = centroids.shape

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        _, points = unit_rows(batch["vectors"], dimensions)
        labels = Centroids(centroids).nearest(points)
        prev_labels = (
            labels
            if prev_centroids is None
            else Centroids(prev_centroids).nearest(points)
        )
        reassigned_counts = np.bincount(
            labels[labels != prev_labels], minlength=num_clusters
        )
        return np.column_stack(
            [group_totals(labels, points, num_clusters), reassigned_counts]
        )

    stats = sum_over_rows(
        documents.select("vectors"), compute_batch_stats, (num_clusters, dimensions + 2)
    )
    return stats[:, :-1], int(stats[:, -1].sum())


def _find_farthest_vector(
    documents: DataFrame, centroids: np.ndarray
) -> np.ndarray | None:
    """Return the normalized vector farthest from its nearest centroid.

    Return None if every vector coincides with a centroid.
    """
    df = documents.select(*DOCUMENT_KEY, "vectors", F.col("vectors").alias("original"))
    candidates = (
        Clustering(centroids, centroids)
        .assign(df)
        .where(F.col("squared_distance") > ZERO_DISTANCE_TOLERANCE)
    )
    farthest = candidates.orderBy(F.desc("squared_distance"), *DOCUMENT_KEY).first()
    return (
        None
        if farthest is None
        else farthest.original / np.linalg.norm(farthest.original)
    )
