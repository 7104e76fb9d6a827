"""Convert batches of vectors between Arrow and NumPy inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows a task processes at a time. Bounds memory usage and keeps the matrices in the CPU cache.
CHUNK_ROWS = 1024

ArrowColumn = pa.Array | pa.ChunkedArray
# Decodes a vector column of a given dimension into valid row indices and a matrix.
Decoder = Callable[[ArrowColumn, int], tuple[np.ndarray, np.ndarray]]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def float_rows(column: ArrowColumn, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and values of vectors with ``dimensions`` elements. Null elements become NaN.

    The column contains float arrays, or 32-bit floats packed by :func:`to_binary`.
    """
    column = _combine_chunks(column)
    is_packed = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    sizes = (
        pc.divide(pc.binary_length(column), 4)
        if is_packed
        else pc.list_value_length(column)
    )
    indices = np.flatnonzero(sizes.fill_null(-1).to_numpy() == dimensions)
    if len(indices) < len(column):
        column = column.take(indices)
    if is_packed:
        return indices, from_binary(column, np.float32, dimensions)
    return indices, column.flatten().to_numpy(zero_copy_only=False).reshape(
        -1, dimensions
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row in double precision."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def unit_rows(column: ArrowColumn, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of valid vectors and their L2-normalized values in double precision."""
    indices, matrix = float_rows(column, dimensions)
    matrix = matrix.astype(np.float64)
    norms = row_norms(matrix)
    is_valid = np.isfinite(norms) & (norms > 0)
    if not is_valid.all():
        indices = indices[is_valid]
        matrix = matrix[is_valid]
        norms = norms[is_valid]
    matrix /= norms[:, None]
    return indices, matrix


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to 6 decimals, half away from zero as in SQL, and normalize negative zero."""
    return np.trunc(scores * 1e6 + np.copysign(0.5, scores)) / 1e6 + 0.0


def scatter(values: pa.Array, indices: np.ndarray, size: int) -> pa.Array:
    """Return an array of length ``size`` with ``values`` at ``indices`` and nulls elsewhere."""
    source_indices = np.full(size, -1)
    source_indices[indices] = np.arange(len(indices))
    return values.take(pa.array(source_indices, mask=source_indices < 0))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark treats as opaque bytes."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def from_binary(column: ArrowColumn, dtype: type | str, width: int) -> np.ndarray:
    """Unpack :func:`to_binary` output into a zero-copy matrix. The column must have no nulls."""
    values = _combine_chunks(column).cast(pa.large_binary())
    if not len(values):
        return np.empty((0, width), dtype)
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(-1, width)


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
