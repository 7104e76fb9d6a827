"""Check that scoring a full block returns exact hits with low memory overhead."""

import tracemalloc
from math import inf

import numpy as np
import pyarrow as pa
import pytest

from docshelf.functions.matrices import to_lists, unit_rows
from docshelf.operators.vector.blocks import BLOCK_ROWS
from docshelf.operators.vector.scoring import BlockScorer
from tests.helpers import l2_normalize


@pytest.mark.parametrize(
    ("limit", "floor"), [(1, -inf), (3, -inf), (None, 0.08), (2, 2.0)]
)
def test_scoring_is_exact_with_peak_memory_below_block_size(limit, floor):
    vectors = (
        np.random.default_rng(0).normal(size=(BLOCK_ROWS, 1536)).astype(np.float32)
    )
    vectors[::1000] = vectors[0]
    ids = np.arange(BLOCK_ROWS)[::-1]
    documents = pa.table({"id": ids, "vectors": to_lists(vectors)})
    queries = pa.table({"query_id": np.arange(40), "vectors": to_lists(vectors[:40])})
    tracemalloc.start()
    try:
        hits = BlockScorer(limit, floor, (), ["id"], 1536, unit_rows)(
            queries, documents
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        (query_id, ids[i], scores[i])
        for query_id, scores in enumerate(
            np.round(l2_normalize(vectors[:40]) @ l2_normalize(vectors).T, 6)
        )
        for i in np.lexsort((ids, -scores))[:limit]
        if scores[i] >= floor
    ]
    assert sorted(zip(*hits.to_pydict().values())) == sorted(expected)
    assert peak_bytes < vectors.nbytes
