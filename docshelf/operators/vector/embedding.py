"""Compute product embeddings from names and descriptions.

Any model can be plugged in, such as a table of word vectors. If none is available, a linear
surrogate can be fitted to the collection itself. Its output shares the embedding space of the
stored vectors, so existing and new products can be searched together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions.matrices import (
    split_batches,
    float_rows,
    row_norms,
    to_lists,
    unit_rows,
)
from docshelf.functions.vectors import is_valid_vector
from docshelf.operators.joins import collect_if_small
from docshelf.operators.ranking import first_per_group
from docshelf.operators.vector.sums import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    sum_over_rows,
)
from docshelf.policies import DIMENSIONS
from docshelf.schemas import VECTOR, struct_of

WORD_FEATURES = 1024
# Every task holds the word vectors in memory, so cap the vocabulary (200 MB at 1536 dimensions).
MAX_VOCABULARY = 32_768


class Embedder(Protocol):
    """Interface for embedding models. ``name`` is stored with every vector the model produces."""

    name: str

    def prepared(self, text: Column) -> Column:
        """Return the Spark expression that preprocesses ``text`` into model input."""

    def vectors(self, inputs: pa.Array) -> np.ndarray:
        """Return a matrix with one embedding per input. Runs on the executors."""


@dataclass(frozen=True)
class TextEmbedder:
    """Adapter for any function that maps raw texts to vectors."""

    name: str
    function: Callable[[Sequence[str]], np.ndarray]

    def prepared(self, text: Column) -> Column:
        return text

    def vectors(self, inputs: pa.Array) -> np.ndarray:
        return self.function(inputs.to_pylist())


def product_text() -> Column:
    return F.concat_ws("\n", "name", "description")


def embed(
    products: DataFrame, embedder: Embedder, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add L2-normalized ``vectors`` and ``embedded_by``. An invalid vector fails the job."""

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix = np.asarray(embedder.vectors(batch["_input"]), np.float64)
            if matrix.shape != (batch.num_rows, dimensions):
                raise ValueError(
                    f"expected {dimensions} values per text, got shape {matrix.shape}"
                )
            norms = row_norms(matrix)[:, None]
            if not (np.isfinite(norms) & (norms > 0)).all():
                raise ValueError(
                    "the model returned a vector that is zero or not finite"
                )
            vectors = to_lists((matrix / norms).astype(np.float32))
            yield batch.drop_columns(["_input"]).append_column("vectors", vectors)

    products = products.drop("vectors")
    schema = struct_of(products.schema, vectors=VECTOR)
    inputs = products.withColumn("_input", embedder.prepared(product_text()))
    return inputs.mapInArrow(embed_batches, schema).withColumn(
        "embedded_by", F.lit(embedder.name)
    )


@dataclass(frozen=True, eq=False)
class WordVectorEmbedder:
    """Embeds text as the sum of its word vectors, so a vector's norm acts as the word's weight.

    Tokens are lowercased runs of letters, marks and digits. They are deduplicated separately in
    the first line and the remaining text, so a verbose description doesn't outweigh the product
    name. Out-of-vocabulary tokens are skipped, and a zero sum falls back to the vocabulary mean.
    """

    words: pa.Array
    weights: np.ndarray

    @classmethod
    def load(
        cls,
        vocabulary: DataFrame,
        dimensions: int = DIMENSIONS,
        max_words: int = MAX_VOCABULARY,
    ) -> WordVectorEmbedder | None:
        """Load a (token_id, token, vectors) table, or return None if it has no valid vectors.

        Tokens are deduplicated by keeping the valid entry with the lowest ``token_id``.
        """
        valid_entries = vocabulary.where(
            F.isnotnull("token") & is_valid_vector(dimensions=dimensions)
        )
        entries = collect_if_small(
            first_per_group(valid_entries, ["token"], ["token_id"]), max_words
        )
        if entries is None:
            raise ValueError(
                f"the vocabulary has more than max_words = {max_words} words"
            )
        if not entries.num_rows:
            return None
        entries = entries.sort_by("token")
        return cls(
            entries["token"].combine_chunks(),
            float_rows(entries["vectors"], dimensions)[1],
        )

    @property
    def name(self) -> str:
        content = repr(self.words.to_pylist()).encode() + self.weights.tobytes()
        return f"word-vectors-{sha256(content).hexdigest()[:12]}"

    def prepared(self, text: Column) -> Column:
        def tokenize(part: Column) -> Column:
            return F.array_distinct(
                F.regexp_extract_all(part, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
            )

        return F.flatten(F.transform(F.split(F.lower(text), "\n", 2), tokenize))

    def vectors(self, inputs: pa.Array) -> np.ndarray:
        vocab_indices = (
            pc.index_in(inputs.flatten(), self.words).fill_null(-1).to_numpy()
        )
        text_indices = np.repeat(
            np.arange(len(inputs)), inputs.value_lengths().to_numpy()
        )
        used_indices, columns = np.unique(
            vocab_indices[vocab_indices >= 0], return_inverse=True
        )
        counts = np.zeros((len(inputs), len(used_indices)), np.float32)
        np.add.at(counts, (text_indices[vocab_indices >= 0], columns), 1)
        embeddings = counts @ self.weights[used_indices]
        embeddings[~embeddings.any(axis=1)] = self.weights.mean(axis=0)
        return embeddings


@dataclass(frozen=True, eq=False)
class LinearEmbedder:
    """Ridge regression from hashed bag-of-words features to embeddings."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        dimensions: int = DIMENSIONS,
        num_features: int = WORD_FEATURES,
        l2_penalty: float = 10.0,
    ) -> LinearEmbedder:
        """Fit the model in a single scan of all documents with a valid vector.

        Tasks sum the normal equations, whose size depends on ``num_features`` and ``dimensions``.
        """

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            valid_indices, vectors = unit_rows(batch["vectors"], dimensions)
            features = _word_matrix(batch["words"].take(valid_indices), num_features)
            return np.hstack(
                [features.T @ features, features.T @ to_fixed_point(vectors)]
            ).astype(np.int64)

        examples = documents.select(
            _word_hashes(product_text()).alias("words"), "vectors"
        )
        total = sum_over_rows(
            examples,
            compute_normal_equations,
            (num_features, num_features + dimensions),
        )
        # Avoid np.linalg.solve: its multithreaded implementation can hang after a fork.
        eigenvalues, eigenvectors = np.linalg.eigh(
            total[:, :num_features] + l2_penalty * np.eye(num_features)
        )
        weights = (eigenvectors / eigenvalues) @ (
            eigenvectors.T @ (total[:, num_features:] / FIXED_POINT_SCALE)
        )
        # Add slight noise so embeddings stay nonzero even where no weights could be learned.
        weights += np.random.default_rng(0).uniform(-1e-6, 1e-6, weights.shape)
        return cls(weights.astype(np.float32))

    @property
    def name(self) -> str:
        return f"linear-stand-in-{sha256(self.weights.tobytes()).hexdigest()[:12]}"

    def prepared(self, text: Column) -> Column:
        return _word_hashes(text)

    def vectors(self, inputs: pa.Array) -> np.ndarray:
        return _word_matrix(inputs, len(self.weights)) @ self.weights


def _word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), 0)
    return F.transform(words, lambda word: F.crc32(word.cast("binary")))


def _word_matrix(hashes: pa.Array, num_features: int) -> np.ndarray:
    """Build a binary feature matrix from word hashes, with the intercept in column 0.

    Each word sets two feature columns to reduce the impact of hash collisions.
    """
    matrix = np.zeros((len(hashes), num_features), np.float32)
    matrix[:, 0] = 1
    rows = np.repeat(np.arange(len(hashes)), hashes.value_lengths().to_numpy())
    for hash_half in np.divmod(hashes.flatten().to_numpy(), 2**16):
        matrix[rows, 1 + hash_half % (num_features - 1)] = 1
    return matrix
