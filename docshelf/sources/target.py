"""Write documents to a rate-limited external target.

Documents are sent in slices of the key space, and outcomes are committed after each slice. Reading
the outcomes doesn't resend anything, and a later run sends only documents that weren't loaded or
skipped. A lost task or slice loses its uncommitted outcomes and is rerun, so delivery is
at-least-once: writers must be idempotent and treat an already stored key as a success.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType

from docshelf.functions.matrices import split_batches
from docshelf.functions.scalars import hash_bucket
from docshelf.schemas import DOCUMENT_KEY, struct_of
from docshelf.session import work_folder
from docshelf.sources.folder import Folder
from docshelf.sources.table import Table
from docshelf.sources.task_files import TaskFolder

log = logging.getLogger(__name__)

# Throttling status code, retry limit, and the delay used when the target gives no retry-after.
TOO_MANY_REQUESTS = 429
MAX_RETRIES = 5
DEFAULT_WAIT_MS = 1000
DEFAULT_SLICES = 4

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

_OUTCOME_FIELDS = struct_of(
    status=StringType(),
    attempts=IntegerType(),
    waited_ms=LongType(),
    error=StringType(),
)


class WriteRejection(NamedTuple):
    """The target's response to a rejected write, with an optional retry-after delay."""

    status_code: int
    retry_after_ms: int | None = None


class WriteOutcome(NamedTuple):
    status: str
    attempts: int
    waited_ms: int
    error: str | None = None


# Takes one document, as a dict of its columns, and returns None if the target accepted it.
Writer = Callable[[dict[str, Any]], WriteRejection | None]
# Opens one task's connection to the target.
WriterFactory = Callable[[], AbstractContextManager[Writer]]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry throttled writes after the requested delay, without exponential backoff or jitter."""

    max_retries: int = MAX_RETRIES
    default_wait_ms: int = DEFAULT_WAIT_MS
    sleep: Callable[[float], None] = time.sleep

    def deliver(self, write: Writer, document: dict[str, Any]) -> WriteOutcome:
        """Send a document. Mark it skipped if retries are exhausted, or failed on other errors."""
        delays_ms: list[int] = []
        try:
            while rejection := write(document):
                if rejection.status_code != TOO_MANY_REQUESTS:
                    raise RuntimeError(f"refused with status {rejection.status_code}")
                if len(delays_ms) >= self.max_retries:
                    break
                delay_ms = rejection.retry_after_ms
                delays_ms.append(
                    self.default_wait_ms if delay_ms is None else max(delay_ms, 0)
                )
                self.sleep(delays_ms[-1] / 1000)
        except Exception as error:
            # Failing the task instead would lose the outcomes of everything it has sent.
            return WriteOutcome(FAILED, len(delays_ms) + 1, sum(delays_ms), repr(error))
        return WriteOutcome(
            SKIPPED if rejection else LOADED, len(delays_ms) + 1, sum(delays_ms)
        )


@dataclass(frozen=True)
class SendReport:
    """The counts for this run, and the outcomes of all runs so far, identified by ``run_no``."""

    loaded: int
    skipped: int
    outcomes: DataFrame


class WriteAborted(RuntimeError):
    """A write failed with a non-throttling error. Earlier writes are not rolled back."""

    def __init__(self, key: dict[str, Any], error: str) -> None:
        super().__init__(f"writing the document {key} failed: {error}")
        self.key = key


def send(
    documents: DataFrame,
    open_writer: WriterFactory,
    outcomes_path: str,
    retry: RetryPolicy = RetryPolicy(),
    key: Sequence[str] = DOCUMENT_KEY,
    connections: int | None = None,
    slices: int = DEFAULT_SLICES,
) -> SendReport:
    """Send the documents that are not yet recorded as loaded or skipped at ``outcomes_path``.

    ``connections`` is the number of writers; documents are repartitioned by their full key, so a
    hot partition key causes no skew. After a non-retryable error, every task stops at its next
    chunk, all outcomes are committed, and :class:`WriteAborted` is raised. A run that is
    interrupted in any other way has to repeat at most one of its ``slices``.
    """
    key = list(key)
    output_schema = struct_of(documents.select(*key).schema, _OUTCOME_FIELDS)
    table_schema = struct_of(output_schema, run_no=IntegerType())
    table = Table.create(
        documents.sparkSession, outcomes_path, table_schema, [*key, "run_no"]
    )
    status = F.col("status")
    pending = documents.join(table.read().where(status != FAILED), key, "left_anti")
    run_no = 1 if table.is_empty else table.read().agg(F.max("run_no")).first()[0] + 1
    abort_dir = Folder(table.spark, f"{table.path}/stops").for_tasks()
    send_task = _make_send_task(open_writer, retry, key, abort_dir)
    totals = Counter()
    for slice_df in _split_by_key(pending, key, slices):
        if connections is not None:
            slice_df = slice_df.repartition(connections, *key)
        outcomes = slice_df.mapInArrow(send_task, output_schema).withColumn(
            "run_no", F.lit(run_no)
        )
        write = table.append(
            outcomes, {name: status == name for name in (LOADED, SKIPPED, FAILED)}
        )
        totals.update(write.counts)
        log.info("sent documents, with outcomes in %s: %s", table.path, dict(totals))
        if totals[FAILED]:
            failure = (
                table.read_write(write).where(status == FAILED).orderBy(*key).first()
            )
            raise WriteAborted({name: failure[name] for name in key}, failure.error)
    return SendReport(
        totals[LOADED], totals[SKIPPED], table.read().where(status != FAILED)
    )


def _split_by_key(df: DataFrame, key: Sequence[str], slices: int) -> list[DataFrame]:
    """Hash-partition ``df`` by key, staging it first so each slice scans only its own files."""
    if slices == 1:
        return [df]
    bucketed = df.withColumn("send_slice", hash_bucket(slices, *key))
    staging_dir = work_folder(df.sparkSession, "to-send")
    bucketed.write.partitionBy("send_slice").parquet(staging_dir)
    staged = df.sparkSession.read.schema(bucketed.schema).parquet(staging_dir)
    return [
        staged.where(F.col("send_slice") == i).drop("send_slice") for i in range(slices)
    ]


def _make_send_task(
    open_writer: WriterFactory,
    retry: RetryPolicy,
    key: list[str],
    abort_dir: TaskFolder | None,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that sends one partition's documents.

    On a non-retryable error, a task writes a marker file to ``abort_dir`` to stop the other tasks.
    """
    outcome_type = pa.struct(to_arrow_schema(_OUTCOME_FIELDS))
    abort_marker = uuid.uuid4().hex

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aborted = False
        with open_writer() as write:
            for batch in split_batches(batches):
                aborted = aborted or (
                    abort_dir is not None and abort_dir.exists(abort_marker)
                )
                if aborted:
                    continue
                outcomes = []
                for document in batch.to_pylist():
                    outcomes.append(retry.deliver(write, document))
                    if aborted := outcomes[-1].status == FAILED:
                        break
                if aborted and abort_dir is not None:
                    abort_dir.put(abort_marker, b"")
                key_cols = batch.select(key).slice(0, len(outcomes)).columns
                outcome_cols = pa.array(outcomes, outcome_type).flatten()
                yield pa.record_batch(
                    [*key_cols, *outcome_cols], [*key, *_OUTCOME_FIELDS.names]
                )

    return send_batches
