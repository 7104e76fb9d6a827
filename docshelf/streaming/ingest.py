"""Streaming ingestion of files and change events into collections."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docshelf.operators.loading import load, load_uploads
from docshelf.operators.writes import merge
from docshelf.sources.collection import Collection, Database
from docshelf.streaming.batches import for_each_batch


class MaterializedView(Protocol):
    """A table that is incrementally maintained from a collection's changes."""

    # Columns that the view needs from the replaced version, provided in the ``previous`` struct.
    remembers: Sequence[str]

    def update(self, changes: DataFrame, tag: str | None = None) -> None:
        """Update the view with a merge's applied changes. A repeated ``tag`` must be a no-op."""


def build_load_stream(files: DataFrame, collection: Collection) -> DataStreamWriter:
    """Build a stream that loads JSON files into one collection as they arrive.

    Documents are deduplicated against the collection itself, so the stream is stateless and a
    duplicate is rejected no matter how long ago the original arrived.
    """
    return for_each_batch(files, lambda batch, _tag: load(collection, batch))


def keep_loading_uploads(uploads: DataFrame, database: Database) -> DataStreamWriter:
    """Like :func:`build_load_stream`, but each file specifies its target collection."""
    return for_each_batch(uploads, lambda batch, _tag: load_uploads(database, batch))


def keep_merging(
    changes: DataFrame, collection: Collection, views: Sequence[MaterializedView] = ()
) -> DataStreamWriter:
    """Merge changes into a collection (last-writer-wins) and propagate applied changes to views.

    There is no watermark: a late write is simply compared with the stored version. If the job
    stops after the merge but before a view update, the replay returns the same applied changes.
    """
    previous_cols = sorted({name for view in views for name in view.remembers})

    def process_batch(batch: DataFrame, tag: str) -> None:
        applied_changes = merge(collection, batch, previous_cols, tag).applied
        for view in views:
            view.update(applied_changes, tag)

    return for_each_batch(changes, process_batch)
