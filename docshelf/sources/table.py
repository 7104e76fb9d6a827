"""A keyed Parquet table with atomic commits.

Plain Parquet doesn't support updates, and a failed job leaves partial output behind. So each write
is an ordinary partitioned Spark write to a new directory, followed by a small commit file that
lists the directories to read::

    table.json                                  schema, key and layout
    commits/0000000002.json                     active directories as of version 2
    data/write_id=<id>/key_bucket=7/key_slice=1 Parquet files
    changes/<id>                                change set of one upsert

A row's bucket is a hash of its partition key and its slice is a hash of its full key, so a hot
partition key is spread over several (bucket, slice) partitions, called *cells*. Upserts are
copy-on-write: they rewrite the affected cells, so a read is a plain scan. Files are never
overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from docshelf.functions.scalars import hash_bucket, quoted
from docshelf.operators.joins import union_all, semi_join_batch_keys, split_anti_join
from docshelf.schemas import struct_of
from docshelf.session import configure_session
from docshelf.sources.folder import Folder
from docshelf.sources.parquet import empty_dataframe, stage

DEFINITION_FILE = "table.json"
DEFAULT_BUCKETS = 16
DEFAULT_SLICES = 2
WRITE_ID = "write_id"
BUCKET = "key_bucket"
SLICE = "key_slice"
CLEARED = "key_cleared"
FILE_BYTES = "key_file_bytes"
RESERVED_COLUMNS = frozenset({WRITE_ID, BUCKET, SLICE, CLEARED, FILE_BYTES})
# An upsert copies files at least this large without a shuffle and merges smaller ones with new rows.
COPIED_FILE_BYTES = 4 * 2**20
# Dictionary page size that keeps keys dictionary-encoded in files sorted by other columns.
KEY_DICTIONARY_BYTES = 32 * 2**20


class Layout(NamedTuple):
    """The partitioning and sort order of a table.

    Choose ``buckets`` times ``slices`` so that a cell is quick to write (a few gigabytes). Without
    a partition key there is one bucket. Each file holds one or a few runs of rows, each sorted by
    ``order``, then by the key.
    """

    partition_key: str | None = None
    buckets: int = DEFAULT_BUCKETS
    slices: int = DEFAULT_SLICES
    order: Sequence[str] = ()


class WriteResult(NamedTuple):
    """The directory that stores a write's incoming rows, and the counts observed on them."""

    folder: str
    counts: Mapping[str, int]
    replaces: bool = False

    @property
    def rows(self) -> int:
        return self.counts["rows"]


class _Commit(NamedTuple):
    """Version metadata: active cells per directory, the version's write, the last tagged write."""

    version: int
    cells: Mapping[str, list[int]]
    write: Sequence | None = None
    tag: str | None = None
    tagged: Sequence | None = None


class Table:
    """An existing table at ``path``. Key columns are never null; keys need not be unique."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure_session(spark)
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        if not self._folder.exists(DEFINITION_FILE):
            raise FileNotFoundError(f"there is no table at {path}")
        definition = json.loads(self._folder.read(DEFINITION_FILE))
        self.schema = StructType.fromJson(definition["schema"])
        self.key: list[str] = definition["key"]
        self.layout = Layout(**definition["layout"])
        self.partition_key = self.layout.partition_key
        self.properties: dict[str, Any] = definition["properties"]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        layout: Layout = Layout(),
        properties: Mapping[str, Any] | None = None,
    ) -> Self:
        """Create an empty table, or open the existing one at ``path`` without changing it."""
        if missing := set(key) - set(schema.names):
            raise ValueError(f"the schema lacks the key columns {sorted(missing)}")
        if reserved := RESERVED_COLUMNS & set(schema.names):
            raise ValueError(f"the column names {sorted(reserved)} are reserved")
        if layout.partition_key not in (None, *key):
            raise ValueError(
                f"the partition key {layout.partition_key!r} must be part of the key"
            )
        if min(layout.buckets, layout.slices) < 1:
            raise ValueError("a table needs at least one bucket and one slice")
        folder = Folder(spark, path)
        if not folder.exists(DEFINITION_FILE):
            definition = {
                "schema": schema.toNullable().jsonValue(),
                "key": list(key),
                "layout": layout._asdict(),
                "properties": properties or {},
            }
            folder.make("commits")
            folder.publish(DEFINITION_FILE, json.dumps(definition))
        return cls(spark, path)

    @property
    def version(self) -> int:
        """The number of writes committed so far."""
        return self._folder.count_entries("commits")

    @property
    def tag(self) -> str | None:
        """The tag of the most recent tagged write."""
        return self._commit_of(self.version).tag

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows. Does not trigger a Spark job."""
        return not self._commit_of(self.version).cells

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.read_with_buckets().drop(BUCKET, SLICE)

    def read_with_buckets(self) -> DataFrame:
        """Read the current snapshot, including the bucket and slice columns."""
        return self._scan(self._commit_of(self.version).cells).drop(FILE_BYTES)

    def read_partition(self, value: Any) -> DataFrame:
        """The rows with one value of the partition key. Only that value's bucket is opened."""
        in_bucket = F.col(BUCKET) == self._bucket(F.lit(value))
        has_value = F.col(self.partition_key) == value
        return self.read_with_buckets().where(in_bucket & has_value).drop(BUCKET, SLICE)

    def locate(self, batch: DataFrame) -> tuple[list[int], int]:
        """Return the cells that a batch's keys hash to and its row count, in a single pass."""
        cells, count = (
            self._placed(batch).agg(F.collect_set(self._cell()), F.count("*")).first()
        )
        return cells, count

    def stage_batch(self, batch: DataFrame) -> tuple[DataFrame, list[int]]:
        """Stage a batch for reuse, collecting the cells that its keys hash to in the same pass."""
        observation = Observation()
        staged = stage(
            self._observed(self._placed(batch), observation, None).drop(BUCKET, SLICE)
        )
        cells, _ = _parse_write_metrics(observation)
        return staged, cells

    def read_matching(
        self, batch: DataFrame, cells: Sequence[int] | None = None
    ) -> DataFrame:
        """Semi-join the table with ``batch`` on all of the batch's columns.

        The scan is pruned by cell if those columns include the full key, or by bucket if they
        include the partition key. Pruning takes a pass over the batch unless ``cells`` is given.
        """
        df = self.read_with_buckets()
        if cells is not None:
            df = df.where(self._cell().isin(*cells))
        elif set(self.key) <= set(batch.columns):
            partitions = self._placed(batch).agg(F.collect_set(self._cell()))
            df = df.where(F.array_contains(partitions.scalar(), self._cell()))
        elif self.partition_key in batch.columns:
            partitions = batch.agg(
                F.collect_set(self._bucket(F.col(self.partition_key)))
            )
            df = df.where(F.array_contains(partitions.scalar(), F.col(BUCKET)))
        return semi_join_batch_keys(df.drop(BUCKET, SLICE), batch, batch.columns)

    def write_of(self, version: int) -> WriteResult | None:
        """Return the write that produced ``version``, or None for a compaction."""
        write = self._commit_of(version).write
        return write and WriteResult(*write)

    def read_write(
        self, write: WriteResult, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows of one write. An upsert's rows may have columns beyond the table schema."""
        schema = schema or self.schema
        if not write.rows:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(struct_of(schema, **{CLEARED: BooleanType()}))
        df = reader.parquet(f"{self.path}/{write.folder}")
        return df.where(f"{CLEARED} IS NULL").drop(*RESERVED_COLUMNS)

    def append(
        self,
        df: DataFrame,
        counts: Mapping[str, Column] | None = None,
        tag: str | None = None,
    ) -> WriteResult:
        """Append rows. The caller must ensure that their keys are not already in the table.

        ``counts`` maps metric names to predicates; the result reports how many rows matched each.
        """
        head = self._commit_of(self.version)
        write_id, cells, metrics = self._write(df, counts)
        write = WriteResult(f"data/{WRITE_ID}={write_id}", metrics)
        self._commit(head, {**head.cells, write_id: cells}, write, tag)
        return write

    def insert_new(
        self, df: DataFrame, cells: Sequence[int] | None = None
    ) -> WriteResult:
        """Insert the rows of ``df`` whose keys are not already in the table. Idempotent.

        Pass ``cells`` if the cells that the rows hash to are already known.
        """
        if not self.is_empty:
            existing = self.read_matching(df.select(*self.key), cells)
            df = df.join(existing, self.key, "left_anti")
        return self.append(df)

    def upsert(
        self,
        df: DataFrame,
        clear: DataFrame | None = None,
        counts: Mapping[str, Column] | None = None,
        tag: str | None = None,
    ) -> WriteResult:
        """Delete all stored rows whose keys appear in ``df`` or ``clear``, and insert ``df``.

        If ``tag`` matches the last tagged write, the upsert is skipped and that write's result is
        returned. This makes micro-batch replays idempotent.
        """
        head = self._commit_of(self.version)
        if tag is not None and tag == head.tag:
            return WriteResult(*head.tagged)
        self._check_columns(df.schema)
        if clear is not None:
            tombstones = clear.select(*self.key, F.lit(True).alias(CLEARED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        folder = f"changes/{uuid.uuid4().hex}"
        observation = Observation()
        self._observed(self._placed(df), observation, counts).write.parquet(
            f"{self.path}/{folder}"
        )
        affected, metrics = _parse_write_metrics(observation)
        write = WriteResult(folder, metrics, replaces=True)

        active_cells = {
            name: sorted(set(ids) - set(affected)) for name, ids in head.cells.items()
        }
        if affected:
            old = self._scan(
                {name: set(ids) & set(affected) for name, ids in head.cells.items()}
            )
            changes = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/{folder}"
            )
            passthrough, anti_joined = split_anti_join(
                old, changes.select(*self.key), write.rows
            )
            is_large = F.col(FILE_BYTES) >= COPIED_FILE_BYTES
            merged = union_all(
                [passthrough.where(~is_large), anti_joined, self.read_write(write)]
            )
            write_id, cells, _ = self._write(merged, copied=passthrough.where(is_large))
            active_cells[write_id] = cells
        self._commit(head, active_cells, write, tag)
        return write

    def compact(self) -> None:
        """Rewrite the table, consolidating cells fragmented by appends into one directory each."""
        head = self._commit_of(self.version)
        write_id, cells, _ = self._write(self._scan(head.cells))
        self._commit(head, {write_id: cells})

    def _bucket(self, value: Column) -> Column:
        typed_value = value.cast(self.schema[self.partition_key].dataType)
        return hash_bucket(self.layout.buckets, typed_value)

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket = (
            self._bucket(F.col(self.partition_key)) if self.partition_key else F.lit(0)
        )
        key_cols = (F.col(name).cast(self.schema[name].dataType) for name in self.key)
        return df.withColumns(
            {BUCKET: bucket, SLICE: hash_bucket(self.layout.slices, *key_cols)}
        )

    def _cell(self) -> Column:
        return F.expr(f"{BUCKET} * {self.layout.slices:d} + {SLICE}")

    def _observed(
        self,
        bucketed: DataFrame,
        observation: Observation,
        counts: Mapping[str, Column] | None,
    ) -> DataFrame:
        count_exprs = (
            F.count_if(cond).alias(name) for name, cond in (counts or {}).items()
        )
        cells = F.to_json(F.collect_set(self._cell())).alias("cells")
        return bucketed.observe(
            observation, cells, F.expr("count(*) AS rows"), *count_exprs
        )

    def _scan(self, cells: Mapping[str, Sequence[int] | set[int]]) -> DataFrame:
        partition_types = {
            WRITE_ID: StringType(),
            BUCKET: IntegerType(),
            SLICE: IntegerType(),
        }
        schema = struct_of(self.schema, **partition_types)
        cell_lists = {
            name: ", ".join(map(str, ids)) for name, ids in cells.items() if ids
        }
        if not cell_lists:
            return (
                empty_dataframe(self.spark, schema)
                .withColumn(FILE_BYTES, F.lit(0))
                .drop(WRITE_ID)
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(
            *(f"{self.path}/data/{WRITE_ID}={name}" for name in cell_lists)
        )
        cases = " ".join(
            f"WHEN '{name}' THEN array({ids})" for name, ids in cell_lists.items()
        )
        is_active = F.array_contains(
            F.expr(f"CASE {WRITE_ID} {cases} END"), self._cell()
        )
        file_size = df.metadataColumn("_metadata")["file_size"]
        return df.withColumn(FILE_BYTES, file_size).where(is_active).drop(WRITE_ID)

    def _write(
        self,
        df: DataFrame,
        counts: Mapping[str, Column] | None = None,
        copied: DataFrame | None = None,
    ) -> tuple[str, list[int], dict[str, int]]:
        """Write a new data directory, and return its write ID, cells and row counts.

        ``copied`` rows come from the table's own files, so they are neither shuffled nor sorted.
        """
        self._check_columns(df.schema)
        write_id = uuid.uuid4().hex
        observation = Observation()
        columns = [quoted(column) for column in self.schema.names]
        sort_cols = [*self.layout.order, *self.key]
        options = {"compression": "zstd"}
        if self.layout.order:
            # Parquet drops dictionary encoding unless values repeat early, so put a short run first.
            sort_cols.insert(0, hash_bucket(64, F.lit("run"), *self.key) > 0)
            options["parquet.dictionary.page.size"] = str(KEY_DICTIONARY_BYTES)
        # Unlike a repartition, a rebalance lets Spark split a large cell over many tasks.
        rebalanced = self._placed(df.selectExpr(*columns)).hint(
            "rebalance", BUCKET, SLICE
        )
        sorted_df = rebalanced.sortWithinPartitions(BUCKET, SLICE, *sort_cols)
        if copied is not None:
            sorted_df = sorted_df.union(self._placed(copied.selectExpr(*columns)))
        writer = self._observed(sorted_df, observation, counts).write.options(**options)
        writer.partitionBy(BUCKET, SLICE).parquet(
            f"{self.path}/data/{WRITE_ID}={write_id}"
        )
        return write_id, *_parse_write_metrics(observation)

    def _check_columns(self, input_schema: StructType) -> None:
        input_types = {
            field.name: field.dataType.simpleString() for field in input_schema
        }
        for field in self.schema:
            if input_types.get(field.name) != field.dataType.simpleString():
                raise ValueError(f"{self.path} needs the column {field.simpleString()}")

    def _commit_of(self, version: int) -> _Commit:
        if not version:
            return _Commit(0, {})
        return _Commit(**json.loads(self._folder.read(f"commits/{version:010d}.json")))

    def _commit(
        self,
        head: _Commit,
        cells: Mapping,
        write: WriteResult | None = None,
        tag: str | None = None,
    ) -> None:
        """Commit the version after ``head``. Fails if another writer has already committed it."""
        last_tagged = (head.tag, head.tagged) if tag is None else (tag, write)
        active_cells = {name: ids for name, ids in cells.items() if ids}
        commit = _Commit(head.version + 1, active_cells, write, *last_tagged)
        self._folder.publish(
            f"commits/{commit.version:010d}.json", json.dumps(commit._asdict())
        )


def _parse_write_metrics(observation: Observation) -> tuple[list[int], dict[str, int]]:
    metrics = dict(observation.get)
    return sorted(json.loads(metrics.pop("cells"))), metrics
