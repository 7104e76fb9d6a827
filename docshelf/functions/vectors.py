"""Column functions for embeddings: validation, L2 norm and cosine similarity.

Validation needs only an array maximum and a search, which Spark compiles to tight loops. Dot
products would need interpreted lambdas, several times slower than passing Arrow batches to NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docshelf.functions.matrices import float_rows, row_norms, scatter, round_scores
from docshelf.functions.scalars import quoted
from docshelf.policies import DIMENSIONS


def vector_status(column: str = "vectors", dimensions: int = DIMENSIONS) -> Column:
    """Return 'ok' or the first error: 'missing', 'wrong_dimension', 'non_finite' or 'zero_norm'."""
    vector = quoted(column)
    # NaN sorts above infinity. With no match, array_contains returns null if any element is null.
    has_non_finite = f"""array_max({vector}) >= float('Infinity')
        OR array_contains({vector}, float('-Infinity'))"""
    return F.expr(f"""CASE
        WHEN {vector} IS NULL THEN 'missing'
        WHEN size({vector}) != {dimensions:d} THEN 'wrong_dimension'
        WHEN coalesce({has_non_finite}, true) THEN 'non_finite'
        WHEN forall({vector}, entry -> entry = 0) THEN 'zero_norm'
        ELSE 'ok' END""")


def is_valid_vector(column: str = "vectors", dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector has exactly ``dimensions`` finite values that are not all zero."""
    return vector_status(column, dimensions) == "ok"


def vector_norm(
    column: str | Column = "vectors", dimensions: int = DIMENSIONS
) -> Column:
    """Compute the L2 norm in double precision; null unless there are ``dimensions`` elements."""

    @F.arrow_udf("double")
    def l2_norm(vectors: pa.Array) -> pa.Array:
        indices, matrix = float_rows(vectors, dimensions)
        return scatter(pa.array(row_norms(matrix)), indices, len(vectors))

    return l2_norm(column)


def cosine(
    left: str | Column, right: str | Column, dimensions: int = DIMENSIONS
) -> Column:
    """Compute double-precision cosine similarity to 6 decimals; null if either input is invalid."""

    @F.arrow_udf("double")
    def cosine_similarity(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        left_indices, a = float_rows(left_vectors, dimensions)
        right_indices, b = float_rows(right_vectors, dimensions)
        indices, left_pos, right_pos = np.intersect1d(
            left_indices, right_indices, return_indices=True
        )
        a, b = a[left_pos], b[right_pos]
        with np.errstate(invalid="ignore", divide="ignore"):
            scores = np.einsum("ij,ij->i", a, b, dtype=np.float64) / (
                row_norms(a) * row_norms(b)
            )
        is_valid = np.isfinite(scores)
        return scatter(
            pa.array(round_scores(scores[is_valid])),
            indices[is_valid],
            len(left_vectors),
        )

    return cosine_similarity(left, right)


def unpack_quantization_code(column: str = "code") -> Column:
    """Unpack a binary quantization code into an array of integers from 0 to 255."""
    return F.expr(f"""transform(regexp_extract_all(hex({quoted(column)}), '..', 0),
        digits -> CAST(conv(digits, 16, 10) AS INT))""")
