"""Apply batches of writes to a stored collection and keep derived tables in sync."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import all_not_null
from docshelf.operators.indexes import update_indexes
from docshelf.operators.joins import broadcast_if_count_small, join_lookup
from docshelf.operators.ranking import first_per_group
from docshelf.operators.shaping import shaped_for
from docshelf.operators.versions import select_winning_changes
from docshelf.schemas import DOCUMENT_KEY
from docshelf.session import run_concurrently
from docshelf.sources.collection import Collection
from docshelf.sources.parquet import save_and_count
from docshelf.sources.table import Table

log = logging.getLogger(__name__)

KEYLESS_CHANGES = "keyless_changes"
REJECTED_DOCUMENTS = "rejected_documents"


@dataclass(frozen=True)
class InsertReport:
    inserted: int
    skipped: int
    quarantined: int


@dataclass(frozen=True)
class MergeReport:
    """Result of a merge. ``applied`` reads the applied changes back from storage."""

    inserted: int
    updated: int
    quarantined: int
    applied: DataFrame


def with_change_id(documents: DataFrame) -> DataFrame:
    """Add a null ``change_id`` column, to initialize a collection that tracks change lineage."""
    return documents.withColumn("change_id", F.lit(None).cast("bigint"))


def find_insert_conflicts(
    stored: DataFrame, changes: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return changes an insert-only write rejects as 'missing_key', 'exists' or 'repeated'."""
    incoming = changes.select("change_id", *key).distinct()
    existing_keys = stored.selectExpr(*key, "true AS held")
    conflicting_keys = (
        incoming.groupBy(*key)
        .agg(F.count("*").alias("offers"))
        .join(existing_keys, list(key), "left")
        .where("held OR offers > 1")
        .selectExpr(*key, "if(held, 'exists', 'repeated') AS reason")
    )
    reason = F.when(all_not_null(key), F.col("reason")).otherwise("missing_key")
    validated = join_lookup(incoming, conflicting_keys, key, "left").withColumn(
        "reason", reason
    )
    return validated.where("reason IS NOT NULL")


def insert_all_or_nothing(
    collection: Collection, changes: DataFrame, report_path: str
) -> DataFrame:
    """Insert the batch atomically, leaving the collection unchanged if any change conflicts.

    Returns the result of :func:`find_insert_conflicts`, saved at ``report_path``. An empty result
    means the insert succeeded.
    """
    stored = collection.read_matching(changes.select(*collection.key))
    conflicts = find_insert_conflicts(stored, changes, collection.key)
    conflicts, conflict_count = save_and_count(conflicts, report_path)
    if conflict_count:
        log.info(
            "%d changes block the batch; %s is unchanged",
            conflict_count,
            collection.spec.name,
        )
    else:
        deduplicated = first_per_group(changes, collection.key, ["change_id"])
        written = collection.append(shaped_for(collection, deduplicated))
        update_indexes(collection)
        log.info("inserted %d documents into %s", written.rows, collection.spec.name)
    return conflicts


def insert_documents(collection: Collection, documents: DataFrame) -> int:
    """Insert the documents that don't already exist and return the number inserted.

    Expects one row per key. Rows with a missing key, or whose ``body`` isn't a JSON object, are
    quarantined.
    """
    conformed = shaped_for(collection, documents)
    reject_reason = F.when(~all_not_null(collection.key), "missing_key")
    if "is_object" in conformed.columns:
        reject_reason = reject_reason.when(~F.col("is_object"), "not_object")
    digest = F.xxhash64(F.to_json(F.struct(*documents.columns))).alias("digest")
    validated = conformed.select(
        *documents.columns, reject_reason.alias("reason"), digest
    )
    rejected = validated.where("reason IS NOT NULL")
    written, _ = run_concurrently(
        collection.spark,
        lambda: collection.insert_new(conformed.where(reject_reason.isNull())),
        lambda: collection.quarantine(REJECTED_DOCUMENTS, rejected, ["digest"]),
    )
    update_indexes(collection)
    log.info("inserted %d documents into %s", written.rows, collection.spec.name)
    return written.rows


def insert_if_absent(collection: Collection, changes: DataFrame) -> InsertReport:
    """Insert the earliest received change for each new key and skip the rest."""
    keyed_changes = changes.where(all_not_null(collection.key))
    earliest_changes = first_per_group(
        keyed_changes, collection.key, ["received_at", "change_id"]
    )
    written, incoming_count, quarantined = run_concurrently(
        collection.spark,
        lambda: collection.insert_new(shaped_for(collection, earliest_changes)),
        keyed_changes.select("change_id").distinct().count,
        lambda: _quarantine_keyless(collection, changes),
    )
    update_indexes(collection)
    report = InsertReport(written.rows, incoming_count - written.rows, quarantined)
    log.info("insert into %s: %s", collection.spec.name, report)
    return report


def merge(
    collection: Collection,
    changes: DataFrame,
    remember: Sequence[str] = (),
    tag: str | None = None,
) -> MergeReport:
    """Upsert the changes that supersede the stored version on the collection's conflict path.

    The upsert is atomic. Reusing the previous merge's ``tag`` is idempotent: nothing is written and
    that merge's changes are reported again.
    """
    version_cols = [collection.spec.conflict_column, "_etag"]
    keys = changes.select(*collection.key)
    # This also materializes a cached batch, so the two writes below don't each scan its source.
    cells, count = collection.locate(keys)
    stored = collection.read_matching(broadcast_if_count_small(keys, count), cells)
    incoming = shaped_for(collection, changes)
    upserts = select_winning_changes(
        stored, incoming, collection.key, version_cols, remember
    )
    extra_cols = ["merge_action", "previous"] if remember else ["merge_action"]
    upserts = upserts.select(*collection.schema.names, *extra_cols)
    counts = {"inserted": F.expr("merge_action = 'inserted'")}
    written, quarantined = run_concurrently(
        collection.spark,
        lambda: collection.upsert(upserts, counts=counts, tag=tag),
        lambda: _quarantine_keyless(collection, changes),
    )
    update_indexes(collection)
    inserted = written.counts["inserted"]
    updated = written.rows - inserted
    log.info(
        "merge into %s: %d inserted, %d updated",
        collection.spec.name,
        inserted,
        updated,
    )
    applied = collection.read_write(written, upserts.schema)
    return MergeReport(inserted, updated, quarantined, applied)


def refresh_derived(
    table: Table,
    changed: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    tag: str | None = None,
) -> None:
    """Incrementally refresh a derived table, replacing only the ``changed`` documents' rows.

    If a document no longer produces any rows, its old rows are deleted, as in a full rebuild.
    """
    table.upsert(derive(changed), clear=changed, tag=tag)


def _quarantine_keyless(collection: Collection, changes: DataFrame) -> int:
    keyless = changes.where(~all_not_null(collection.key))
    deduplicated = first_per_group(keyless, ["change_id"], ["change_id"])
    rejected = deduplicated.withColumn("reason", F.lit("missing_key"))
    return collection.quarantine(KEYLESS_CHANGES, rejected, ["change_id"])
