"""Product quantization: codebook training, vector encoding and search over the codes.

The method is from Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search",
IEEE TPAMI 33(1), 2011. A unit vector is split into equal-sized subvectors, and each subvector is
replaced by the one-byte index of its nearest centroid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType

from docshelf.functions import matrices as M
from docshelf.functions.vectors import is_valid_vector
from docshelf.operators.joins import (
    BROADCAST_KEYS,
    broadcast_if_small,
    collect_if_small,
)
from docshelf.operators.ranking import top_per_group
from docshelf.operators.vector.blocks import block_cross_join
from docshelf.operators.vector.centroids import Centroids
from docshelf.operators.vector.scoring import best_hits
from docshelf.operators.vector.search import Search
from docshelf.operators.vector.sums import (
    group_means,
    group_totals,
    sample_seed_vectors,
    sum_over_rows,
)
from docshelf.policies import CODE_BYTES, DIMENSIONS
from docshelf.schemas import DOCUMENT_KEY, VECTOR, struct_of

CODES_PER_BYTE = 256
CODEBOOK_FIELDS = struct_of(subspace=IntegerType(), code=IntegerType(), centroid=VECTOR)
TRAINING_ITERATIONS = 3
# Candidates per query to rerank using full vectors. Tune with :func:`shortlist_recall`.
DEFAULT_SHORTLIST_SIZE = 400
# Number of queries whose lookup tables are in memory at once: 12 MB for 96-byte codes.
QUERIES_PER_LOOKUP_TABLE = 64


@dataclass(frozen=True, eq=False)
class Codebook:
    """Centroids indexed by subspace and code. Never larger than 256 full vectors."""

    centroids: np.ndarray

    @classmethod
    def from_vectors(
        cls,
        vectors: DataFrame,
        order: str = "centroid_id",
        dimensions: int = DIMENSIONS,
        code_bytes: int = CODE_BYTES,
    ) -> Codebook:
        """Build a codebook from the subvectors of the valid ``vectors``, without normalizing them.

        Codes are assigned by sorting on the ``order`` column.
        """
        valid_vectors = vectors.where(is_valid_vector(dimensions=dimensions)).select(
            order, "vectors"
        )
        table = collect_if_small(valid_vectors, CODES_PER_BYTE)
        if table is None:
            raise ValueError(
                f"one byte can't number more than {CODES_PER_BYTE} centroids"
            )
        _, matrix = M.float_rows(table.sort_by(order)["vectors"], dimensions)
        return cls(_split_subvectors(matrix, code_bytes).copy())

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        dimensions: int = DIMENSIONS,
        code_bytes: int = CODE_BYTES,
    ) -> Codebook:
        """Load a codebook from the output of :meth:`to_table`."""
        rows = collect_if_small(table, code_bytes * CODES_PER_BYTE)
        if rows is None or rows.num_rows % code_bytes:
            raise ValueError(f"this is not a codebook of {code_bytes} subspaces")
        sorted_rows = rows.sort_by([("subspace", "ascending"), ("code", "ascending")])
        _, matrix = M.float_rows(sorted_rows["centroid"], dimensions // code_bytes)
        return cls(
            matrix.reshape(code_bytes, rows.num_rows // code_bytes, matrix.shape[1])
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``centroid`` per ``subspace`` and ``code``."""
        subspace, code = np.indices(self.centroids.shape[:2], np.int32).reshape(2, -1)
        values = M.to_lists(self.centroids.reshape(-1, self.centroids.shape[2]))
        table = pa.table({"subspace": subspace, "code": code, "centroid": values})
        return spark.createDataFrame(table)

    @property
    def code_bytes(self) -> int:
        return len(self.centroids)

    @property
    def dimensions(self) -> int:
        return self.code_bytes * self.centroids.shape[2]

    @cached_property
    def _subspaces(self) -> list[Centroids]:
        return [Centroids(centroids) for centroids in self.centroids]

    def codes_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        pairs = zip(
            self._subspaces,
            _split_subvectors(unit_vectors, self.code_bytes),
            strict=True,
        )
        return np.stack(
            [subspace.nearest(subvectors) for subspace, subvectors in pairs], axis=1
        ).astype(np.uint8)

    def scores(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the dot product of each quantized vector (rows) with each query (columns)."""
        lookup_tables = self.centroids @ _split_subvectors(
            queries, self.code_bytes
        ).swapaxes(1, 2)
        total = np.zeros((len(codes), len(queries)))
        for lookup_table, subspace_codes in zip(lookup_tables, codes.T, strict=True):
            total += lookup_table[subspace_codes]
        return total


def _split_subvectors(matrix: np.ndarray, code_bytes: int) -> np.ndarray:
    """Reshape vectors into an array indexed by (subspace, vector, subvector component)."""
    if matrix.shape[1] % code_bytes:
        raise ValueError(
            f"{matrix.shape[1]} dimensions can't be cut into {code_bytes} slices"
        )
    return matrix.reshape(
        len(matrix), code_bytes, matrix.shape[1] // code_bytes
    ).swapaxes(0, 1)


def train_codebook(
    documents: DataFrame,
    dimensions: int = DIMENSIONS,
    code_bytes: int = CODE_BYTES,
    seed: int = 0,
    passes: int = TRAINING_ITERATIONS,
) -> Codebook:
    """Train 256 centroids per subspace with k-means. The codebook is empty if no vector is valid.

    Centroids are initialized from randomly sampled vectors. Each of the ``passes`` scans all
    vectors and updates every centroid to the mean of its subvectors; only the sums are shuffled.
    """
    points = sample_seed_vectors(
        documents, 2 * CODES_PER_BYTE, seed, dimensions
    ).astype(np.float32)
    if not len(points):
        return Codebook(_split_subvectors(points, code_bytes))
    unique_points = list({point.tobytes(): point for point in points}.values())
    codebook = Codebook(
        _split_subvectors(
            np.resize(unique_points, (CODES_PER_BYTE, dimensions)), code_bytes
        )
    )
    for _ in range(passes):
        codebook = _refine_codebook(codebook, documents)
    return codebook


def _refine_codebook(codebook: Codebook, documents: DataFrame) -> Codebook:
    code_bytes, _, subvector_dim = codebook.centroids.shape

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        _, vectors = M.unit_rows(batch["vectors"], codebook.dimensions)
        pairs = zip(
            codebook.codes_of(vectors).T,
            _split_subvectors(vectors, code_bytes),
            strict=True,
        )
        return np.stack(
            [
                group_totals(codes, subvectors, CODES_PER_BYTE)
                for codes, subvectors in pairs
            ]
        )

    shape = (code_bytes, CODES_PER_BYTE, subvector_dim + 1)
    total = sum_over_rows(documents.select("vectors"), compute_partial_sums, shape)
    return Codebook(group_means(total, codebook.centroids).astype(np.float32))


def encode(documents: DataFrame, codebook: Codebook) -> DataFrame:
    """Replace ``vectors`` with a binary ``code`` column, which is null for invalid vectors."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in M.split_batches(batches):
            codes = pa.nulls(batch.num_rows, pa.binary())
            if codebook.centroids.size:
                valid_indices, vectors = M.unit_rows(
                    batch["vectors"], codebook.dimensions
                )
                codes = M.scatter(
                    M.to_binary(codebook.codes_of(vectors)),
                    valid_indices,
                    batch.num_rows,
                )
            yield batch.append_column("code", codes).drop_columns(["vectors"])

    schema = struct_of(documents.drop("vectors").schema, code=BinaryType())
    return documents.mapInArrow(encode_batches, schema)


def search_codes(
    queries: DataFrame, codes: DataFrame, codebook: Codebook, limit: int
) -> DataFrame:
    """Rank documents by each query's dot product with their quantized vectors, reading only codes.

    Query-centroid dot products are precomputed, so scoring a code takes one table lookup per byte.
    Each task maintains a running top-k and emits at most ``limit`` rows per query.
    """
    tiebreak_cols = _tiebreak_columns(codes)
    select_top_k = partial(
        best_hits, query_key=["query_id"], ties=tiebreak_cols, limit=limit
    )

    def search_block(query_block: pa.Table, code_block: pa.Table) -> pa.Table:
        code_matrix = M.from_binary(code_block["code"], np.uint8, codebook.code_bytes)
        valid_indices, vectors = M.unit_rows(
            query_block["vectors"], codebook.dimensions
        )
        hit_tables = []
        for start in range(0, max(len(valid_indices), 1), QUERIES_PER_LOOKUP_TABLE):
            scores = M.round_scores(
                codebook.scores(vectors[start:][:QUERIES_PER_LOOKUP_TABLE], code_matrix)
            )
            kth = max(len(code_matrix) - limit, 0)
            rows, columns = np.nonzero(scores >= np.partition(scores, kth, axis=0)[kth])
            query_ids = query_block["query_id"].take(valid_indices[start + columns])
            values = [
                query_ids,
                *code_block.select(tiebreak_cols).take(rows).columns,
                scores[rows, columns],
            ]
            hit_tables.append(
                select_top_k(
                    pa.table(values, ["query_id", *tiebreak_cols, "similarity"])
                )
            )
        return pa.concat_tables(hit_tables)

    filtered_queries = queries.where(F.array_size("vectors") == codebook.dimensions)
    key_schemas = queries.select("query_id").schema, codes.select(*tiebreak_cols).schema
    schema = struct_of(*key_schemas, similarity=DoubleType())
    non_null_codes = codes.where("code IS NOT NULL")
    hits = block_cross_join(
        filtered_queries, non_null_codes, search_block, schema, trim=select_top_k
    )
    return top_per_group(
        hits, ["query_id"], [F.desc("similarity"), *tiebreak_cols], limit, "hit_rank"
    )


def _tiebreak_columns(codes: DataFrame) -> list[str]:
    """Return the document key columns, with ``id`` first."""
    return sorted(codes.drop("code").columns, key=lambda name: name != "id")


def search_with_reranking(
    queries: DataFrame,
    codes: DataFrame,
    documents: DataFrame,
    codebook: Codebook,
    limit: int = 10,
    shortlist_size: int = DEFAULT_SHORTLIST_SIZE,
) -> DataFrame:
    """Retrieve ``shortlist_size`` candidates per query from the codes and rerank by full vectors.

    Candidates are pooled across queries, so each vector is fetched only once.
    """
    join_keys = _tiebreak_columns(codes)
    candidate_keys = search_codes(
        queries, codes, codebook, max(shortlist_size, limit)
    ).select(*join_keys)
    candidates = documents.join(
        broadcast_if_small(candidate_keys, BROADCAST_KEYS), join_keys, "left_semi"
    )
    return Search(limit, ties=join_keys, dimensions=codebook.dimensions).run(
        queries, candidates
    )


def shortlist_recall(
    exact: DataFrame, approximate: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute the count and fraction of exact hits retrieved, per query and shortlist size."""
    join_keys = ["query_id", *DOCUMENT_KEY]
    num_found = F.count_if(F.col("hit_rank") <= F.col("shortlist_size"))
    return (
        exact.select(*join_keys)
        .join(approximate.select(*join_keys, "hit_rank"), join_keys, "left")
        .withColumn("shortlist_size", F.explode(F.lit(list(sizes))))
        .groupBy("query_id", "shortlist_size")
        .agg(
            num_found.cast("int").alias("found"),
            (num_found / F.count("*")).alias("recall"),
        )
    )
