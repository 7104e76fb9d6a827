"""Words and word n-grams of a batch of texts as flat arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in slices of about this size, which bounds a task's working memory.
SLICE_BYTES = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts end to end; text i has those from bounds[i] to bounds[i + 1]."""

    strings: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray


def slice_ranges(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that start within ``SLICE_BYTES`` of each other."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (texts[rows] for texts in batches for rows in slice_ranges(texts))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space, and hash each word to 64 bits."""
    pieces = pc.ascii_split_whitespace(texts)
    present = pc.binary_length(pieces.values).to_numpy() > 0
    strings = pieces.values.filter(present)
    coded = strings.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    bounds = sizes_to_offsets(present)[pieces.offsets.to_numpy()]
    return Words(strings, hashes[coded.indices.to_numpy()], bounds)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A signed 64-bit hash of every run of ``size`` words, whichever texts they belong to."""
    grams = np.full(max(len(hashes) - size + 1, 0), size, np.uint64)
    for offset in range(size):
        grams ^= hashes[offset : offset + len(grams)]
        grams *= _MULTIPLIER
        grams ^= grams >> np.uint64(32)
    return grams.view(np.int64)
