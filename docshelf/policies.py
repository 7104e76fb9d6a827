"""What a collection declares: its partition key, conflict rule, indexed paths and embedding."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from docshelf.naming import PLAIN_NAME, canonical_path, column_name

SUBTREE_SUFFIX = "/*"
SCALAR_SUFFIX = "/?"


@dataclass(frozen=True)
class PathPolicy:
    """Include and exclude patterns that select the property paths to index.

    A pattern ends in ``/*`` for a property and its descendants, or in ``/?`` for one scalar. The
    most specific pattern applies, exclusion wins ties, and unmatched paths are not indexed.
    """

    included: tuple[str, ...] = (SUBTREE_SUFFIX,)
    excluded: tuple[str, ...] = ()

    def rules(self, suffix: str) -> dict[str, bool]:
        """Map the path of each pattern ending in ``suffix`` to whether it is indexed."""
        rules = {}
        for patterns, indexed in ((self.included, True), (self.excluded, False)):
            for pattern in patterns:
                if not pattern.endswith((SUBTREE_SUFFIX, SCALAR_SUFFIX)):
                    raise ValueError(
                        f"a path pattern ends in {SUBTREE_SUFFIX} or {SCALAR_SUFFIX}: {pattern!r}"
                    )
                if pattern.endswith(suffix):
                    rules[canonical_path(pattern.removesuffix(suffix))] = indexed
        return rules

    def covers(self, path: str) -> bool:
        """Return whether a scalar at this path is indexed."""
        subtree_rules = self.rules(SUBTREE_SUFFIX)
        roots = [root for root in subtree_rules if f"{path}/".startswith(f"{root}/")]
        return self.rules(SCALAR_SUFFIX).get(
            path, bool(roots) and subtree_rules[max(roots, key=len)]
        )


@dataclass(frozen=True)
class VectorPolicy:
    """The path, data type, dimensions and distance function of a document's embedding."""

    path: str = "/vectors"
    data_type: str = "float32"
    dimensions: int = 1536
    distance_function: str = "cosine"

    @property
    def column(self) -> str:
        return column_name(self.path)

    @property
    def is_top_level(self) -> bool:
        """Whether the embedding is top-level, and so stored in its column but not the JSON text."""
        return bool(PLAIN_NAME.fullmatch(self.path[1:]))

    def require_supported(self) -> None:
        """Raise unless this is a complete float32 cosine policy. Manifests may declare others."""
        is_complete = self.path and self.dimensions
        if not is_complete or (self.data_type, self.distance_function) != (
            "float32",
            "cosine",
        ):
            raise ValueError(
                f"embeddings need a path, a dimension, float32 and cosine: {self}"
            )


@dataclass(frozen=True)
class VectorIndexPolicy:
    """The vector index type and the size of each document's quantization code."""

    kind: str = "quantizedFlat"
    code_bytes: int = 96


@dataclass(frozen=True)
class CollectionSpec:
    """A collection's name and policies, stored with it as immutable metadata."""

    name: str
    partition_key_path: str = "/categoryName"
    conflict_path: str | None = "/_ts"
    paths: PathPolicy = PathPolicy()
    vectors: VectorPolicy | None = None
    vector_index: VectorIndexPolicy | None = None

    @property
    def conflict_column(self) -> str:
        return column_name(self.conflict_path or "/_ts")

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> CollectionSpec:
        """Deserialize a spec from the output of ``dataclasses.asdict``."""
        vectors = data["vectors"]
        index = data["vector_index"]
        return cls(
            name=data["name"],
            partition_key_path=data["partition_key_path"],
            conflict_path=data["conflict_path"],
            paths=PathPolicy(
                **{field: tuple(paths) for field, paths in data["paths"].items()}
            ),
            vectors=VectorPolicy(**vectors) if vectors else None,
            vector_index=VectorIndexPolicy(**index) if index else None,
        )


# The catalog's two collections. ETags and embeddings are not worth indexing by value.
CATALOG = CollectionSpec("catalog", paths=PathPolicy(excluded=('/"_etag"/?',)))
VECTOR_CATALOG = CollectionSpec(
    "vector_catalog",
    paths=PathPolicy(excluded=("/vectors/*", '/"_etag"/?')),
    vectors=VectorPolicy(),
    vector_index=VectorIndexPolicy(),
)

DIMENSIONS = VECTOR_CATALOG.vectors.dimensions
CODE_BYTES = VECTOR_CATALOG.vector_index.code_bytes
