"""Exact cosine similarity search.

Each block of documents yields its top hits per query, and Spark ranks those globally. Ties are
broken by the document columns in ``ties``, so results never depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from docshelf.functions.matrices import Decoder, unit_rows
from docshelf.functions.vectors import is_valid_vector
from docshelf.operators.ranking import top_per_group
from docshelf.operators.vector.blocks import (
    BLOCK_ROWS,
    BROADCAST_ROWS,
    tiled_join,
    block_cross_join,
)
from docshelf.operators.vector.cells import (
    sample_centroids,
    route_to_cells,
    make_radius_probe,
)
from docshelf.operators.vector.regions import PLACEMENT_SCHEMA, join_within_regions
from docshelf.operators.vector.scoring import BlockScorer, Filter, best_hits
from docshelf.policies import DIMENSIONS
from docshelf.schemas import DOCUMENT_KEY, struct_of
from docshelf.session import checkpoint, run_concurrently


@dataclass(frozen=True)
class Search:
    """A vector search with a per-query top-k ``limit``, a similarity threshold, or both.

    Queries and documents must not share column names other than ``vectors`` and the scope columns.
    A hit has all other columns of both, its ``similarity`` and, if a limit is set, its ``hit_rank``.
    """

    limit: int | None = 10
    min_similarity: float = -math.inf
    filters: Sequence[Filter] = ()
    ties: Sequence[str] = ("id", "category_name")
    dimensions: int = DIMENSIONS
    decode_documents: Decoder = unit_rows
    broadcast_rows: int = BROADCAST_ROWS
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if self.limit is None and self.min_similarity == -math.inf:
            raise ValueError("a search needs a limit or a lowest similarity")
        if self.limit is not None and self.limit < 1:
            raise ValueError("a search's limit is at least 1")

    def run(
        self,
        queries: DataFrame,
        documents: DataFrame,
        query_key: Sequence[str] = ("query_id",),
    ) -> DataFrame:
        """Search all documents for each query, in a single scan if the queries can be broadcast."""
        schema = _hit_schema(queries, documents)
        sizes = (self.broadcast_rows, self.block_rows)
        # With fixed-size vectors, the row count bounds the broadcast size in bytes.
        sized_queries = queries.where(F.array_size("vectors") == self.dimensions)
        top_k = partial(
            best_hits, query_key=list(query_key), ties=self.ties, limit=self.limit
        )
        hits = block_cross_join(
            sized_queries,
            documents,
            self._scorer(),
            schema,
            *sizes,
            self.limit and top_k,
        )
        return self._ranked(hits, query_key)

    def run_on_few(
        self, queries: DataFrame, documents: DataFrame, query_key: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`run`, for many queries against a document set expected to be small."""
        schema = _hit_schema(queries, documents)
        sizes = (self.broadcast_rows, self.block_rows)
        scorer = self._scorer()
        hits = block_cross_join(
            documents,
            queries,
            lambda small, large: scorer(large, small),
            schema,
            *sizes,
        )
        return self._ranked(hits, query_key)

    def run_within(
        self,
        scope: Sequence[str],
        queries: DataFrame,
        documents: DataFrame,
        query_key: Sequence[str],
    ) -> DataFrame:
        """Search only the documents that match each query on the ``scope`` columns."""
        schema = _hit_schema(queries, documents, scope)
        hits = tiled_join(
            queries, documents, scope, self._scorer(), schema, self.block_rows
        )
        return self._ranked(hits, query_key)

    def run_in_regions(
        self, placements: DataFrame, key_aliases: Mapping[str, str], region_rows: int
    ) -> DataFrame:
        """Search the members of the cells that each row probes.

        Rows act as both queries and documents. ``key_aliases`` maps their key columns to the names
        used on the document side.
        """
        key, scorer = list(key_aliases), self._scorer()
        queries = placements.select(*key, "vectors")
        schema = _hit_schema(queries, queries.withColumnsRenamed(dict(key_aliases)))
        doc_columns = [*key_aliases.values(), "vectors"]

        def kernel(query_block: pa.Table, members: pa.Table) -> pa.Table:
            return scorer(query_block, members.rename_columns(doc_columns))

        top_k = partial(best_hits, query_key=key, ties=self.ties, limit=self.limit)
        rows = placements.select(*PLACEMENT_SCHEMA.names, *queries.columns)
        hits = join_within_regions(
            rows, kernel, schema, region_rows, self.limit and top_k
        )
        return self._ranked(hits, key)

    def _scorer(self) -> BlockScorer:
        return BlockScorer(
            limit=self.limit,
            min_similarity=self.min_similarity,
            filters=self.filters,
            ties=self.ties,
            dimensions=self.dimensions,
            decode_documents=self.decode_documents,
        )

    def _ranked(self, hits: DataFrame, query_key: Sequence[str]) -> DataFrame:
        if self.limit is None:
            return hits
        order = [F.desc("similarity"), *self.ties]
        return top_per_group(hits, query_key, order, self.limit, "hit_rank")


def find_substitutes(
    requested: DataFrame,
    available: DataFrame,
    dimensions: int = DIMENSIONS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each requested document's most similar available one in its category, or nulls.

    Cell centroids are themselves available documents, so the best match is at least as close as the
    nearest centroid. Each query is routed only to cells that could hold a match within that radius.
    """
    category = "category_name"
    is_valid = is_valid_vector(dimensions=dimensions)
    requested = requested.where(is_valid).select(*DOCUMENT_KEY, "vectors")
    available = available.where(is_valid).selectExpr(
        category, "id AS substitute_id", "vectors"
    )
    centroids = sample_centroids(available, category, block_rows)
    queries, members = run_concurrently(
        requested.sparkSession,
        lambda: checkpoint(
            route_to_cells(
                requested, centroids, category, dimensions, make_radius_probe()
            )
        ),
        lambda: checkpoint(route_to_cells(available, centroids, category, dimensions)),
    )
    search = Search(
        1, ties=["substitute_id"], dimensions=dimensions, block_rows=block_rows
    )
    best_matches = search.run_within(
        [category, "child"], queries, members.drop("home"), DOCUMENT_KEY
    )
    with_substitutes = requested.join(best_matches, list(DOCUMENT_KEY), "left")
    return with_substitutes.select(*DOCUMENT_KEY, "substitute_id", "similarity")


def _hit_schema(
    queries: DataFrame, documents: DataFrame, scope: Sequence[str] = ()
) -> StructType:
    if collisions := set(queries.columns) & set(documents.columns) - {
        "vectors",
        *scope,
    }:
        raise ValueError(
            f"queries and documents both have the columns {sorted(collisions)}"
        )
    schemas = queries.drop("vectors").schema, documents.drop("vectors").schema
    return struct_of(*schemas, similarity=DoubleType())
