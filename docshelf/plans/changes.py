"""Jobs that apply a batch of writes to the catalog or audit their effects."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docshelf.operators import versions, writes
from docshelf.operators.paths import by_column_names, flatten_columns
from docshelf.policies import CATALOG
from docshelf.schemas import CATALOG_DOCUMENT, DOCUMENT_KEY
from docshelf.session import checkpoint, work_folder
from docshelf.sources.collection import Database
from docshelf.sources.parquet import read_input, save
from docshelf.sources.table import Layout, Table


def _read_catalog_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored = read_input(spark, data_dir, "catalog_docs")
    return stored, read_input(spark, data_dir, "catalog_changes")


def last_writer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the changes to the latest version of each document.

    The entire row is kept, including nulls. See :mod:`docshelf.operators.versions` for tie-breaking.
    """
    latest = versions.latest_versions(read_input(spark, data_dir, "catalog_changes"))
    content_cols = (name for name in CATALOG_DOCUMENT.names if name not in DOCUMENT_KEY)
    return latest.select(*DOCUMENT_KEY, "change_id", *content_cols)


def insert_conflict_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Attempt an atomic insert of the changes and return all conflicts.

    A change conflicts if its key is missing, already exists, or is duplicated within the batch. An
    empty result means the batch was committed.
    """
    stored, changes = _read_catalog_and_changes(spark, data_dir)
    collection = Database(spark, out or work_folder(spark, "strict-insert")).store(
        CATALOG, stored
    )
    conflicts = writes.insert_all_or_nothing(
        collection, changes, work_folder(spark, "conflicts")
    )
    return conflicts.select("change_id", *DOCUMENT_KEY, "reason")


def insert_new_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert changes with new keys, without overwriting existing documents.

    The earliest received change creates each document. Returns the updated collection, where
    ``change_id`` is null for pre-existing documents.
    """
    stored, changes = _read_catalog_and_changes(spark, data_dir)
    database = Database(spark, out or work_folder(spark, "insert"))
    collection = database.store(CATALOG, writes.with_change_id(stored))
    writes.insert_if_absent(collection, changes)
    return collection.read().select(
        *DOCUMENT_KEY, "doc_type", "current_price", "stars", "change_id"
    )


def merge_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the changes using last-writer-wins and report the action taken on each document.

    Returns the full merged collection, with ``merge_action`` set to 'inserted', 'updated' or
    'unchanged'. A stale write never replaces a newer document.
    """
    stored, changes = _read_catalog_and_changes(spark, data_dir)
    collection = Database(spark, out or work_folder(spark, "merge")).store(
        CATALOG, stored
    )
    actions = writes.merge(collection, changes).applied.select(
        *DOCUMENT_KEY, "merge_action"
    )
    merged = collection.read().join(actions, list(DOCUMENT_KEY), "left")
    return merged.fillna({"merge_action": "unchanged"})


def write_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each write was applied or lost a conflict, evaluated in arrival order.

    Group lost writes by ``writer_region`` and check ``seconds_behind`` to find lagging writers.
    """
    return versions.audit_writes(*_read_catalog_and_changes(spark, data_dir))


def document_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every document version with its validity interval (SCD Type 2).

    Each interval runs from the version's ``_ts`` up to the next version's; the last is open-ended.
    """
    history = versions.version_history(*_read_catalog_and_changes(spark, data_dir))
    return save(history, out or work_folder(spark, "history")).select(
        *DOCUMENT_KEY,
        *("valid_from", "valid_to", "version_no"),
        *("_etag", "current_price", "inventory", "stars"),
    )


def catalog_as_of(
    spark: SparkSession, data_dir: str, timestamp: str = "2025-07-07T00:00:00Z"
) -> DataFrame:
    """Return a snapshot of the catalog as of ``timestamp`` (ISO 8601 with a time zone).

    Documents created later are excluded. Writes take effect at their event time (``_ts``), even if
    they arrived late.
    """
    return versions.as_of(
        *_read_catalog_and_changes(spark, data_dir), datetime.fromisoformat(timestamp)
    )


def changed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties that the changes modify in each stored document.

    Returns one row per replaced document. An empty ``changed_columns`` means the document was
    rewritten with identical content.
    """
    content_cols = [
        name
        for name in CATALOG_DOCUMENT.names
        if name not in DOCUMENT_KEY + versions.VERSION
    ]
    return versions.changed_columns(
        *_read_catalog_and_changes(spark, data_dir), content_cols
    )


def path_index_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the catalog's path index, then refresh it incrementally for the changed documents.

    Returns one row per indexed value of each document's latest version, matching a full rebuild.
    """
    stored, changes = _read_catalog_and_changes(spark, data_dir)
    derive = partial(flatten_columns, policy=CATALOG.paths)
    paths = derive(stored)
    out = out or work_folder(spark, "path-index")
    index = Table.create(
        spark, out, paths.schema, DOCUMENT_KEY, Layout("category_name")
    )
    index.insert_new(paths)
    changed = checkpoint(
        versions.select_effective_changes(stored, changes).select(*stored.columns)
    )
    writes.refresh_derived(index, changed, derive)
    return by_column_names(index.read())
