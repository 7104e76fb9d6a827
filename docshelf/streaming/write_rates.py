"""Counting writes per partition key and hour, to spot hot partitions and lagging writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from docshelf.functions.scalars import all_not_null, epoch_seconds
from docshelf.schemas import struct_of
from docshelf.sources.table import Table
from docshelf.streaming.batches import for_each_batch, filter_new_keys

WINDOW_SECONDS = 3600
LATE_AFTER_SECONDS = 3600

_WINDOW_FIELDS = struct_of(category_name=StringType(), window_start=LongType())


def compute_write_rates(changes: DataFrame) -> DataFrame:
    """Count distinct writes and late arrivals per category and hourly window of ``_ts``."""
    return _summed(_assign_windows(changes).distinct())


def _assign_windows(changes: DataFrame) -> DataFrame:
    delay = epoch_seconds("received_at") - F.col("_ts")
    return changes.where(all_not_null(["category_name", "_ts"])).select(
        "change_id",
        "category_name",
        F.expr(f"_ts - pmod(_ts, {WINDOW_SECONDS}) AS window_start"),
        F.expr("1L AS writes"),
        F.when(delay > LATE_AFTER_SECONDS, 1)
        .otherwise(0)
        .cast("long")
        .alias("late_writes"),
    )


def _summed(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("writes", "late_writes"))
    return counts.groupBy(*_WINDOW_FIELDS.names).agg(*sums)


def open_rate_table(spark: SparkSession, path: str) -> Table:
    """Open or create the output table for :func:`keep_counting`."""
    schema = struct_of(_WINDOW_FIELDS, writes=LongType(), late_writes=LongType())
    return Table.create(spark, path, schema, _WINDOW_FIELDS.names)


def keep_counting(changes: DataFrame, rates: Table) -> DataStreamWriter:
    """Incrementally maintain the result of :func:`compute_write_rates` in ``rates``.

    Each write is counted once, in its event-time window, however late it arrives. No watermark
    could bound that state, so the stream is stateless: it deduplicates against a table of
    processed writes, from which each batch reads only its own range of change IDs.
    """
    windowed = _assign_windows(changes)
    processed = Table.create(
        rates.spark, f"{rates.path}/counted", windowed.schema, ["change_id"]
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        if processed.tag != tag:
            processed.append(
                filter_new_keys(processed, batch, "change_id").distinct(), tag=tag
            )
        deltas = _summed(processed.read_write(processed.write_of(processed.version)))
        existing = rates.read_matching(deltas.select(*_WINDOW_FIELDS.names))
        rates.upsert(_summed(existing.unionByName(deltas)), tag=tag)

    return for_each_batch(windowed, process_batch)
