"""Tests for inserts, merges and migrations, covering reporting, quarantine and idempotency."""

from datetime import UTC, datetime

import pytest

from docshelf.operators import joins, writes
from docshelf.operators.partitioning import NOT_MIGRATED, migrate
from docshelf.operators.versions import as_of, latest_versions, version_history
from docshelf.policies import CATALOG, CollectionSpec
from docshelf.sources.collection import Database
from docshelf.sources.parquet import read_input
from tests.helpers import make_df, collect_sorted, count_shuffled_rows, settings
from tests.odd_tables import START_SECOND

DOCUMENT_SCHEMA = "category_name STRING, id STRING, _ts BIGINT, _etag STRING, stars INT"


@pytest.fixture
def collection(spark, tmp_path):
    existing_df = make_df(spark, DOCUMENT_SCHEMA, [("c", "a", 2, "m", 1)])
    return Database(spark, str(tmp_path)).store(CATALOG, existing_df)


@pytest.fixture
def changes(spark):
    def make_changes(*rows):
        received_at_expr = "TIMESTAMP_NTZ '2025-01-01' AS received_at"
        return make_df(
            spark, f"change_id BIGINT, {DOCUMENT_SCHEMA}", list(rows)
        ).selectExpr("*", received_at_expr)

    return make_changes


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        ((1, "z"), (2, "a")),
        ((2, "a"), (2, "b")),
        ((None, "z"), (-1, "a")),
        ((2, None), (2, "")),
    ],
)
def test_last_write_wins_applies_to_entire_row(changes, loser, winner):
    latest_df = latest_versions(
        changes((1, "c", "a", *winner, None), (2, "c", "a", *loser, 5))
    )
    assert collect_sorted(latest_df, "change_id", "stars") == [(1, None)]
    assert collect_sorted(latest_versions(latest_df)) == collect_sorted(latest_df)


def test_atomic_insert_writes_entire_batch_without_conflicts(
    collection, changes, tmp_path
):
    batch_df = changes(
        (1, "c", "b", 1, "x"), (1, "c", "b", 1, "x"), (2, "d", "a", 1, "x")
    )
    assert writes.insert_all_or_nothing(
        collection, batch_df, str(tmp_path / "report")
    ).isEmpty()
    assert collect_sorted(collection.read(), "category_name", "id") == [
        ("c", "a"),
        ("c", "b"),
        ("d", "a"),
    ]


def test_atomic_insert_rejects_entire_batch_on_conflict(collection, changes, tmp_path):
    batch_df = changes((1, "c", "b", 1, "x"), (2, "c", "a", 9, "x"))
    conflicts_df = writes.insert_all_or_nothing(
        collection, batch_df, str(tmp_path / "report")
    )
    assert collect_sorted(conflicts_df, "change_id", "reason") == [(2, "exists")]
    assert collect_sorted(collection.read()) == [("c", "a", 2, "m", 1)]


def test_insert_if_absent_is_idempotent(collection, changes):
    null_key_row = (4, None, "k", 1, "x")
    batch_df = changes(
        (1, "c", "a", 9), (2, "c", "b", 1), (3, "c", "b", 9), null_key_row, null_key_row
    )
    assert writes.insert_if_absent(collection, batch_df) == writes.InsertReport(1, 2, 1)
    assert writes.insert_if_absent(collection, batch_df) == writes.InsertReport(0, 3, 0)
    assert collect_sorted(collection.read(), "id", "_ts") == [("a", 2), ("b", 1)]
    assert collect_sorted(
        collection.quarantined(writes.KEYLESS_CHANGES), "change_id", "id"
    ) == [(4, "k")]


def test_merge_is_idempotent(collection, changes):
    batch_df = changes(
        (1, "c", "a", 3, "a"), (2, "c", "b", None, None, 4), (3, "c", None, 9, "x")
    )
    first = writes.merge(collection, batch_df)
    second = writes.merge(collection, batch_df)
    assert (first.inserted, first.updated, first.quarantined) == (1, 1, 1)
    assert (second.inserted, second.updated, second.quarantined) == (0, 0, 0)
    assert collect_sorted(collection.read()) == [
        ("c", "a", 3, "a", None),
        ("c", "b", None, None, 4),
    ]


def test_merge_matches_existing_rows_without_shuffling_collection(
    spark, changes, tmp_path
):
    existing_df = make_df(
        spark, DOCUMENT_SCHEMA, [("c", str(i), 2, "m", 1) for i in range(2000)]
    )
    collection = Database(spark, str(tmp_path)).store(CATALOG, existing_df)
    stale_df = changes(*((i, "c", str(i % 5), 1, "m", 5) for i in range(500)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_shuffled_rows(spark, lambda: writes.merge(collection, stale_df))
            < 2000
        )
    assert collect_sorted(collection.read()) == collect_sorted(existing_df)


@pytest.mark.parametrize("broadcast_keys", [joins.BROADCAST_KEYS, 1])
def test_merge_handles_null_keys_duplicates_and_empty_batches(
    collection, changes, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    null_key_rows = [
        (1, None, "a", 9, "x", 2),
        (2, "c", None, 9, "x", 2),
        (3, None, None),
    ]
    valid_rows = [(4, "c", "a", 3, None, 4), (5, "c", "a", 3, None, 5), (6, "", "")]
    batches = ([], null_key_rows * 2, (null_key_rows + valid_rows) * 2)
    reports = [writes.merge(collection, changes(*batch)) for batch in batches]
    counts = [
        (report.inserted, report.updated, report.quarantined) for report in reports
    ]
    assert counts == [(0, 0, 0), (0, 0, 3), (1, 1, 0)]
    assert collect_sorted(collection.read()) == [
        ("", "", None, None, None),
        ("c", "a", 3, None, 5),
    ]
    assert collection.quarantined(writes.KEYLESS_CHANGES).count() == 3


def test_merge_keeps_existing_row_on_version_tie(collection, changes):
    assert writes.merge(collection, changes((1, "c", "a", 2, "m", 5))).applied.isEmpty()


def test_merge_uses_configured_conflict_path(spark, changes, tmp_path):
    spec = CollectionSpec("by_stars", conflict_path="/stars")
    existing_df = make_df(spark, DOCUMENT_SCHEMA, [("c", "a", 9, "m", 1)])
    collection = Database(spark, str(tmp_path)).store(spec, existing_df)
    report = writes.merge(
        collection, changes((1, "c", "a", 1, "a", 2)), remember=["stars"]
    )
    assert collect_sorted(report.applied, "stars", "previous.stars") == [(2, 1)]


def test_migration_writes_or_quarantines_every_document(spark, odd_dir, tmp_path):
    documents_df = read_input(spark, odd_dir, "catalog_docs")
    target_spec = CollectionSpec("new", "/productId")
    target = Database(spark, str(tmp_path)).create(target_spec, documents_df.schema)
    for _ in range(2):
        migrate(documents_df, target)
    quarantined_df = target.quarantined(NOT_MIGRATED)
    combined_df = target.read().unionByName(quarantined_df.drop("reason"))
    assert collect_sorted(combined_df, "category_name", "id") == collect_sorted(
        documents_df, "category_name", "id"
    )
    assert set(collect_sorted(quarantined_df, "reason")) == {
        ("collision",),
        ("missing_key",),
    }


@pytest.mark.parametrize("second", [START_SECOND - 1, START_SECOND])
def test_as_of_snapshot_matches_version_history(spark, odd_dir, second):
    input_dfs = [
        read_input(spark, odd_dir, name) for name in ("catalog_docs", "catalog_changes")
    ]
    validity_filter = (
        f"valid_from <= {second} AND (valid_to > {second} OR valid_to IS NULL)"
    )
    columns = ["category_name", "id", "_etag", "stars", "inventory"]
    snapshot_df = as_of(*input_dfs, datetime.fromtimestamp(second, UTC))
    assert collect_sorted(snapshot_df, *columns) == collect_sorted(
        version_history(*input_dfs).where(validity_filter), *columns
    )
