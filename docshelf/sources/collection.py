"""Named collections of documents, hash-partitioned by their partition key."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructType

from docshelf.naming import column_name
from docshelf.policies import CollectionSpec
from docshelf.schemas import (
    BODY_FIELDS,
    LINEAGE_FIELDS,
    SYSTEM_FIELDS,
    VECTOR,
    struct_of,
)
from docshelf.sources.folder import Folder
from docshelf.sources.parquet import empty_dataframe
from docshelf.sources.table import (
    DEFAULT_BUCKETS,
    DEFAULT_SLICES,
    DEFINITION_FILE,
    RESERVED_COLUMNS,
    Layout,
    Table,
)

# Schema of the CollectionSpec stored in a collection's metadata.
SPEC_SCHEMA = """STRUCT<
    name: STRING, partition_key_path: STRING, conflict_path: STRING,
    paths: STRUCT<included: ARRAY<STRING>, excluded: ARRAY<STRING>>,
    vectors: STRUCT<path: STRING, data_type: STRING, dimensions: INT, distance_function: STRING>,
    vector_index: STRUCT<kind: STRING, code_bytes: INT>>"""


class Collection(Table):
    """A table with one row per document, the policies it was created with, and a quarantine."""

    @property
    def spec(self) -> CollectionSpec:
        return CollectionSpec.from_dict(self.properties)

    @property
    def indexed(self) -> bool:
        """Whether inserts, loads and merges also maintain the indexes that the policies declare."""
        return self.properties["indexed"]

    def scan(self, key: str | None = None, cross_partition: bool = False) -> DataFrame:
        """The documents with one partition key value.

        Reading them all must be asked for, so that a forgotten key never becomes a full scan.
        """
        if key is not None:
            return self.read_partition(key)
        if not cross_partition:
            raise ValueError(
                f"give a partition key, or cross_partition=True: {self.spec.name!r}"
            )
        return self.read()

    def quarantine(
        self, kind: str, rejected_rows: DataFrame, key: Sequence[str]
    ) -> int:
        """Store rejected rows, once per ``key``, and return the number of new rows.

        The rows are staged first so that their source batch is read only once.
        """
        table = Table.create(
            self.spark, self._quarantine_path(kind), rejected_rows.schema, key
        )
        staged_rows, cells = table.stage_batch(rejected_rows)
        return table.insert_new(staged_rows, cells).rows if cells else 0

    def quarantined(self, kind: str) -> DataFrame:
        """Read all quarantined rows of the given kind."""
        return Table(self.spark, self._quarantine_path(kind)).read()

    def _quarantine_path(self, kind: str) -> str:
        return f"{self.path}/quarantine/{kind}"


class Database:
    """A folder of collections. Collection names can be any string and are matched exactly."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def create(
        self,
        spec: CollectionSpec,
        schema: StructType | None = None,
        buckets: int = DEFAULT_BUCKETS,
        slices: int = DEFAULT_SLICES,
        indexed: bool = False,
    ) -> Collection:
        """Create a collection if it doesn't exist. An existing one keeps its policies and documents.

        Without a schema it is schemaless: documents are stored as JSON text in ``body``, with an
        additional column for each property that a policy references.
        """
        layout = Layout(partition_column(spec), buckets, slices)
        key = list(dict.fromkeys([layout.partition_key, "id"]))
        schema = schema or _build_schemaless_schema(spec, key)
        properties = asdict(spec) | {"indexed": indexed}
        path = self._path_of(spec.name)
        return Collection.create(self.spark, path, schema, key, layout, properties)

    def store(
        self, spec: CollectionSpec, documents: DataFrame, buckets: int = DEFAULT_BUCKETS
    ) -> Collection:
        """Create a collection with the schema of ``documents`` (one row per key) and insert them."""
        collection = self.create(spec, documents.schema, buckets)
        collection.insert_new(documents)
        return collection

    def open(self, name: str) -> Collection:
        """Open a collection by name, with its stored layout and policies."""
        try:
            return Collection(self.spark, self._path_of(name))
        except FileNotFoundError:
            raise LookupError(f"{self.path} has no collection named {name!r}") from None

    def names(self) -> list[str]:
        return sorted(
            Collection(self.spark, path).spec.name for path in self._collection_paths()
        )

    def describe(self) -> DataFrame:
        """Return one row per collection, with the stored fields of its :class:`CollectionSpec`."""
        schema = f"properties {SPEC_SCHEMA}"
        paths = [f"{path}/{DEFINITION_FILE}" for path in self._collection_paths()]
        definitions = (
            self.spark.read.json(paths, schema)
            if paths
            else empty_dataframe(self.spark, schema)
        )
        return definitions.select("properties.*")

    def _collection_paths(self) -> list[str]:
        root = Folder(self.spark, self.path)
        return [
            f"{self.path}/{entry}"
            for entry in root.entries("collections")
            if root.exists(f"{entry}/{DEFINITION_FILE}")
        ]

    def _path_of(self, name: str) -> str:
        slug = re.sub(r"[^a-z0-9]+", "-", name.lower())[:40]
        digest = hashlib.sha256(name.encode()).hexdigest()[:16]
        return f"{self.path}/collections/{slug}-{digest}"


def partition_column(spec: CollectionSpec) -> str:
    """The column for the partition key: named after its path, unless that name is unusable."""
    name = column_name(spec.partition_key_path)
    return name if _is_available_column_name(name) else "partition_key"


def _is_available_column_name(name: str) -> bool:
    reserved = RESERVED_COLUMNS | {
        *BODY_FIELDS.names,
        *SYSTEM_FIELDS.names,
        *LINEAGE_FIELDS.names,
    }
    return name.isidentifier() and name not in reserved


def _build_schemaless_schema(spec: CollectionSpec, key: Sequence[str]) -> StructType:
    policy_columns = {spec.conflict_column: DoubleType()}
    if spec.vectors and spec.vectors.path:
        policy_columns[spec.vectors.column] = VECTOR
    columns = {
        name: dtype
        for name, dtype in policy_columns.items()
        if _is_available_column_name(name) and name not in key
    }
    key_fields = struct_of(**dict.fromkeys(key, StringType()))
    return struct_of(
        key_fields, BODY_FIELDS, SYSTEM_FIELDS, struct_of(**columns), LINEAGE_FIELDS
    )
