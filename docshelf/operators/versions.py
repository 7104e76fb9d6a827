"""Last-writer-wins conflict resolution for document versions.

Versions are ordered by ``_ts``, then ``_etag``, with nulls lowest in both. On a tie, an original
document (its ``change_id`` is null or absent) takes precedence over any change, and a later
``change_id`` over an earlier one. Arrival order and duplicate deliveries therefore never matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docshelf.functions.scalars import all_not_null
from docshelf.operators.joins import union_all, semi_join_batch_keys
from docshelf.operators.ranking import first_per_group, rank_all
from docshelf.schemas import DELIVERY_FIELDS, DOCUMENT_KEY

VERSION = ("_ts", "_etag")

# To avoid skew from hot keys, a document's timeline is split into slices of this many seconds or
# writes. Each slice is processed independently, then adjusted using aggregates of the others.
HISTORY_SLICE_SECONDS = 86_400
ARRIVAL_SLICE_WRITES = 10_000


def latest_versions(
    changes: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    version: Sequence[str] = VERSION,
) -> DataFrame:
    """Return the latest row for each document, with all columns. Rows with a null key are dropped."""
    order = [F.desc_nulls_last(name) for name in version]
    if "change_id" in changes.columns:
        order.append(F.desc_nulls_first("change_id"))
    return first_per_group(changes.where(all_not_null(key)), key, order)


def select_effective_changes(
    stored: DataFrame, changes: DataFrame, remember: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`select_winning_changes` against a stored table that may be far larger."""
    return select_winning_changes(
        semi_join_batch_keys(stored, changes, DOCUMENT_KEY), changes, remember=remember
    )


def select_winning_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    version: Sequence[str] = VERSION,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Return each document's latest change, if it is new or supersedes the version in ``stored``.

    Adds ``merge_action``, 'inserted' or 'updated'. The stored columns named in ``remember`` are
    returned in the struct ``previous``; no other stored payload column is read.
    """

    def build_precedence_sql(df: DataFrame) -> str:
        change_id = "change_id" if "change_id" in df.columns else "CAST(NULL AS BIGINT)"
        return f"struct({', '.join(version)}, {change_id} IS NULL AS original, {change_id} AS change_id)"

    stored_exprs = [f"{build_precedence_sql(stored)} AS _held"]
    if remember:
        stored_exprs.append(f"struct({', '.join(remember)}) AS previous")
    return (
        latest_versions(changes, key, version)
        .join(stored.selectExpr(*key, *stored_exprs), list(key), "left")
        .where(f"_held IS NULL OR {build_precedence_sql(changes)} > _held")
        .withColumn("merge_action", F.expr("if(_held IS NULL, 'inserted', 'updated')"))
        .drop("_held")
    )


def changed_columns(
    stored: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """List which of ``columns`` differ for each stored document that a change replaces."""
    diff_sql = ", ".join(
        f"CASE WHEN NOT {name} <=> previous.{name} THEN '{name}' END"
        for name in sorted(columns)
    )
    return (
        select_effective_changes(stored, changes, remember=columns)
        .where("merge_action = 'updated'")
        .selectExpr(
            *DOCUMENT_KEY,
            "change_id",
            f"array_compact(array({diff_sql})) AS changed_columns",
        )
    )


def version_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 document history with ``valid_from``, ``valid_to`` and ``version_no``.

    Only the winning version within each second is kept, which also bounds the size of a slice.
    """
    unchanged, versions = _split_unchanged_and_versions(stored, changes)
    versions = versions.withColumn("_slice", F.expr(f"_ts DIV {HISTORY_SLICE_SECONDS}"))
    slice_window = Window.partitionBy(*DOCUMENT_KEY, "_slice").orderBy("_ts")
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("_slice")
    slice_boundaries = (
        versions.groupBy(*DOCUMENT_KEY, "_slice")
        .agg(F.count_distinct("_ts").alias("versions"), F.min("_ts").alias("start"))
        .select(
            *DOCUMENT_KEY,
            "_slice",
            (F.sum("versions").over(document_window) - F.col("versions")).alias(
                "_earlier"
            ),
            F.lead("start").over(document_window).alias("_next_start"),
        )
        .where("_earlier > 0 OR _next_start IS NOT NULL")
    )
    history_columns = {
        "valid_to": F.coalesce(F.lead("_ts").over(slice_window), "_next_start"),
        "version_no": (
            F.row_number().over(slice_window) + F.zeroifnull("_earlier")
        ).cast("int"),
    }
    timelines = (
        latest_versions(versions, key=[*DOCUMENT_KEY, "_ts"], version=["_etag"])
        .join(slice_boundaries, [*DOCUMENT_KEY, "_slice"], "left")
        .withColumns(history_columns)
    )
    payload_columns = [
        name for name in stored.columns if name not in (*DOCUMENT_KEY, "_ts")
    ]
    history = union_all([timelines, unchanged.withColumn("version_no", F.lit(1))])
    return history.selectExpr(
        *DOCUMENT_KEY, "_ts AS valid_from", *history_columns, *payload_columns
    )


def as_of(stored: DataFrame, changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the version of each document current at ``cutoff``, per :func:`version_history`."""
    if cutoff.tzinfo is None:
        raise ValueError("the moment needs a time zone")
    within_cutoff = F.col("_ts") <= math.floor(cutoff.timestamp())
    unchanged, versions = _split_unchanged_and_versions(
        stored.where(within_cutoff), changes.where(within_cutoff)
    )
    return union_all([latest_versions(versions), unchanged])


def _split_unchanged_and_versions(
    stored: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored documents with no changes, and all versions of the changed documents.

    Most documents are usually unchanged, and need neither a sort nor a window.
    """
    has_key_and_ts = all_not_null([*DOCUMENT_KEY, "_ts"])
    stored, changes = stored.where(has_key_and_ts), changes.where(
        has_key_and_ts
    ).select(*stored.columns, "change_id")
    unchanged = stored.join(
        changes.select(*DOCUMENT_KEY).distinct(), list(DOCUMENT_KEY), "left_anti"
    )
    return unchanged, union_all(
        [semi_join_batch_keys(stored, changes, DOCUMENT_KEY), changes]
    )


def audit_writes(
    stored: DataFrame, changes: DataFrame, slice_writes: int = ARRIVAL_SLICE_WRITES
) -> DataFrame:
    """Classify the outcome of each write, in arrival order.

    The ``outcome`` is 'rejected' for a null key, and otherwise 'created', 'replaced', 'repeat' or
    'lost' relative to the highest preceding version. ``seconds_behind`` is the lag of a lost write.
    A window partition holds at most ``slice_writes`` writes, even if they share an arrival time.
    """
    version = F.struct(*VERSION).alias("version")
    keyed = changes.where(all_not_null(DOCUMENT_KEY)).select(
        *DOCUMENT_KEY, *DELIVERY_FIELDS.names, version
    )
    ranked = rank_all(
        keyed.distinct(), [*DOCUMENT_KEY, "received_at", "change_id"], "place"
    )
    writes = ranked.withColumn("slice", F.expr(f"place DIV {slice_writes:d}"))

    def max_prior_version(window: WindowSpec) -> Column:
        return F.max("version").over(window.rowsBetween(Window.unboundedPreceding, -1))

    # The stored version has a null slice, so it sorts before every write.
    stored_versions = semi_join_batch_keys(
        stored.select(*DOCUMENT_KEY, version), writes, DOCUMENT_KEY
    )
    prior_slice_max = (
        union_all([writes, stored_versions])
        .groupBy(*DOCUMENT_KEY, "slice")
        .agg(F.max("version").alias("version"))
        .withColumn(
            "carried",
            max_prior_version(Window.partitionBy(*DOCUMENT_KEY).orderBy("slice")),
        )
        .where("carried IS NOT NULL")
        .drop("version")
    )
    slice_window = Window.partitionBy(*DOCUMENT_KEY, "slice").orderBy("place")
    classified = (
        writes.join(prior_slice_max, [*DOCUMENT_KEY, "slice"], "left")
        .withColumn("met", F.greatest("carried", max_prior_version(slice_window)))
        .selectExpr(
            "change_id",
            "writer_region",
            """CASE
                WHEN met IS NULL THEN 'created'
                WHEN version > met THEN 'replaced'
                WHEN version = met THEN 'repeat'
                ELSE 'lost' END AS outcome""",
            "CASE WHEN version < met THEN try_subtract(met._ts, version._ts) END AS seconds_behind",
        )
    )
    rejected = (
        changes.where(~all_not_null(DOCUMENT_KEY))
        .select("change_id", "writer_region")
        .distinct()
    )
    return union_all([classified, rejected.withColumn("outcome", F.lit("rejected"))])
