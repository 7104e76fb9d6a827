"""Score a block of queries against a block of documents within a task.

A single-precision matrix product prunes nearly all pairs. The remaining similarities are
computed in double precision and rounded to 6 decimals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docshelf.functions.matrices import Decoder, row_norms, round_scores, unit_rows

# Number of queries scored against a block at a time. Bounds the size of the score matrix.
QUERY_CHUNK_ROWS = 512
# Number of documents decoded at a time. Scaled copies use four times the memory of the vectors.
DOCUMENT_CHUNK_ROWS = 2048
# Approximate speedup of a dot product within a matrix product over one computed individually.
DENSE_SPEEDUP = 32

# Returns a boolean mask of the documents (columns) that each query (rows) may match.
Filter = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class BlockScorer:
    """Selects each query's top ``limit`` documents that score at least ``min_similarity``."""

    limit: int | None
    min_similarity: float
    filters: Sequence[Filter]
    ties: Sequence[str]
    dimensions: int
    decode_documents: Decoder

    def __call__(self, queries: pa.Table, documents: pa.Table) -> pa.Table:
        if documents.num_rows <= DOCUMENT_CHUNK_ROWS:
            return self._hits(queries, documents)
        indexed_queries = queries.append_column(
            "_query", pa.array(np.arange(queries.num_rows))
        )
        hits = pa.concat_tables(
            self._hits(indexed_queries, documents.slice(start, DOCUMENT_CHUNK_ROWS))
            for start in range(0, documents.num_rows, DOCUMENT_CHUNK_ROWS)
        )
        if self.limit is not None:
            hits = best_hits(hits, ["_query"], self.ties, self.limit)
        return hits.drop_columns("_query")

    def _hits(self, queries: pa.Table, documents: pa.Table) -> pa.Table:
        doc_rows, doc_vectors = self.decode_documents(
            documents["vectors"], self.dimensions
        )
        doc_vectors_f32 = doc_vectors.astype(np.float32, copy=False)
        doc_columns = [
            name for name in documents.column_names if name not in queries.column_names
        ]
        documents = documents.select(doc_columns).take(doc_rows)
        tie_order = pc.sort_indices(
            documents, [(name, "ascending") for name in self.ties]
        )
        tie_rank = np.argsort(tie_order.to_numpy())
        # The tolerance covers the float32 error of two scores, plus rounding to the last decimal.
        max_norm = row_norms(doc_vectors).max(initial=0)
        slack = float(
            (self.dimensions + 4) * np.finfo(np.float32).eps * max_norm + 1e-6
        )

        results = []
        for start in range(0, max(queries.num_rows, 1), QUERY_CHUNK_ROWS):
            chunk = queries.slice(start, QUERY_CHUNK_ROWS)
            query_rows, query_vectors = unit_rows(chunk["vectors"], self.dimensions)
            chunk = chunk.drop_columns("vectors").take(query_rows)
            allowed = np.ones((len(query_vectors), len(doc_vectors_f32)), bool)
            for predicate in self.filters:
                allowed &= predicate(chunk, documents)
            rows, columns = self._screen(
                query_vectors.astype(np.float32) @ doc_vectors_f32.T, allowed, slack
            )
            if len(rows) * DENSE_SPEEDUP < allowed.size:
                scores = round_scores(
                    _dot_products(query_vectors, doc_vectors, rows, columns)
                )
            else:
                # Many pairs are nearly tied, e.g. among duplicates. A small offset breaks ties.
                exact_scores = round_scores(query_vectors @ doc_vectors.T)
                tie_offset = 1e-7 * (1 - tie_rank / max(len(tie_rank), 1))
                rows, columns = self._screen(
                    exact_scores + tie_offset, allowed, slack=0
                )
                scores = exact_scores[rows, columns]
            selected = self._best(rows, scores, tie_rank[columns])
            values = [
                *chunk.take(rows[selected]).columns,
                *documents.take(columns[selected]).columns,
            ]
            names = [*chunk.column_names, *doc_columns, "similarity"]
            results.append(pa.table([*values, scores[selected]], names))
        return pa.concat_tables(results)

    def _screen(
        self, approx_scores: np.ndarray, allowed: np.ndarray, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the allowed pairs that may be hits, given scores accurate to within ``slack``."""
        threshold = self.min_similarity
        num_documents = approx_scores.shape[1]
        if self.limit is not None and self.limit < num_documents:
            masked_scores = np.where(allowed, approx_scores, -np.inf)
            masked_scores.partition(-self.limit, axis=1)
            threshold = np.maximum(threshold, masked_scores[:, -self.limit, None])
        return np.divmod(
            np.flatnonzero(allowed & ~(approx_scores < threshold - slack)),
            num_documents,
        )

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, tie_rank: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the hits. ``rows``, each pair's query index, must be ascending."""
        selected = np.lexsort((tie_rank, -scores, rows))
        if self.limit is not None:
            selected = selected[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < self.limit
            ]
        return selected[scores[selected] >= self.min_similarity]


def best_hits(
    hits: pa.Table, query_key: Sequence[str], ties: Sequence[str], limit: int
) -> pa.Table:
    """Return each query's top ``limit`` hits, by descending similarity and then by ``ties``."""
    order = [("similarity", "descending"), *((name, "ascending") for name in ties)]
    ranked = hits.sort_by(order)
    positions = ranked.select(query_key).append_column(
        "_place", pa.array(np.arange(hits.num_rows))
    )
    per_query = positions.group_by(query_key, use_threads=False).aggregate(
        [("_place", "list")]
    )
    return ranked.take(
        pc.list_flatten(pc.list_slice(per_query["_place_list"], 0, limit))
    )


def _dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute row-wise dot products of ``left[rows]`` and ``right[columns]`` in double precision."""
    columns_by_row = np.split(columns, np.searchsorted(rows, np.arange(1, len(left))))
    return np.concatenate(
        [
            right[indices] @ row
            for row, indices in zip(left, columns_by_row, strict=True)
        ]
    )


def equal_if_given(query_column: str, document_column: str) -> Filter:
    """Build an equality filter on the query's value. A null query value matches all documents."""

    def predicate(queries: pa.Table, documents: pa.Table) -> np.ndarray:
        query_values = queries[query_column]
        distinct_values = query_values.drop_null().unique()
        query_codes = (
            pc.index_in(query_values, distinct_values).fill_null(-1).to_numpy()[:, None]
        )
        doc_codes = (
            pc.index_in(documents[document_column], distinct_values)
            .fill_null(-1)
            .to_numpy()
        )
        return (query_codes < 0) | (query_codes == doc_codes)

    return predicate


def at_most_if_given(query_column: str, document_column: str) -> Filter:
    """Build a filter that uses the query's value as an inclusive upper bound.

    A null bound matches all documents. Null and NaN document values never satisfy a given bound.
    """

    def predicate(queries: pa.Table, documents: pa.Table) -> np.ndarray:
        upper_bounds = queries[query_column]
        within_bound = (
            documents[document_column].to_numpy() <= upper_bounds.to_numpy()[:, None]
        )
        return upper_bounds.is_null().to_numpy()[:, None] | within_bound

    return predicate
