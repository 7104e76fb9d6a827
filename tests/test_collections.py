"""Tests for stored tables and collections: commits, upserts, pruning and manifests."""

import json
import random
from dataclasses import replace
from functools import partial

import pytest

from docshelf.policies import CATALOG, VECTOR_CATALOG, CollectionSpec
from docshelf.schemas import DOCUMENT_KEY
from docshelf.sources.collection import Database
from docshelf.sources.folder import Folder
from docshelf.sources.manifest import validate_declarations, provision, read_manifest
from docshelf.sources.table import Layout, Table
from tests.helpers import (
    make_df,
    get_physical_plan,
    collect_sorted,
    count_shuffled_rows,
    settings,
)

DOCUMENT_SCHEMA = "category_name STRING, id STRING, stars INT"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, DOCUMENT_SCHEMA, list(values))


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "a database"))


def test_new_collection_is_empty_and_persists_policies(database):
    database.create(VECTOR_CATALOG, buckets=4)
    collection = database.open(VECTOR_CATALOG.name)
    assert (collection.spec, collection.layout.buckets) == (VECTOR_CATALOG, 4)
    assert collection.key == ["category_name", "id"]
    assert {"body", "vectors", "_ts", "_etag"} <= set(collection.schema.names)
    assert collection.read().count() == 0


def test_create_is_noop_for_existing_collection(database, rows):
    database.store(CATALOG, rows(("a", "1", 5)))
    collection = database.create(replace(CATALOG, partition_key_path="/id"), buckets=2)
    assert (collection.spec, collection.layout.buckets) == (CATALOG, 16)
    assert collect_sorted(collection.read()) == [("a", "1", 5)]


def test_collection_names_match_exactly_without_path_traversal(database, tmp_path):
    names = ["../..", "A", "_a", "a", "a "]
    for name in names:
        database.create(CollectionSpec(name))
    assert database.names() == names
    assert [path.name for path in tmp_path.iterdir()] == ["a database"]
    with pytest.raises(LookupError):
        database.open("b")


def test_keyed_reads_and_inserts_prune_other_buckets(database, rows, tmp_path):
    collection = database.store(CATALOG, rows(*((str(i), "1", i) for i in range(40))))
    target_bucket = (
        collection.read_with_buckets().where("category_name = '7'").first().key_bucket
    )
    for file in tmp_path.rglob("*.parquet"):
        if file.parents[1].name != f"key_bucket={target_bucket}":
            file.write_bytes(
                b"spoiled on purpose, so that opening this file would fail"
            )
    collection.upsert(rows(("7", "2", 0)))
    assert (
        collection.insert_new(rows(("7", "1", 0), ("7", "2", 1), ("7", "3", 0))).rows
        == 1
    )
    assert collect_sorted(collection.scan("7")) == [
        ("7", "1", 7),
        ("7", "2", 0),
        ("7", "3", 0),
    ]


def test_upsert_rewrites_one_slice_and_reads_avoid_join_and_shuffle(
    spark, database, rows, tmp_path
):
    collection = database.create(CATALOG, rows().schema, slices=4)
    collection.append(rows(*(("hot", str(i), 0) for i in range(100)), ("cold", "1", 0)))
    files_before = set(tmp_path.rglob("data/**/*.parquet"))
    collection.upsert(rows(("hot", "7", 1)))
    (rewritten_file,) = set(tmp_path.rglob("data/**/*.parquet")) - files_before
    assert 10 < spark.read.parquet(str(rewritten_file)).count() < 50
    collection.insert_new(rows(("new", "1", 0)))
    files = tmp_path.rglob("data/**/*.parquet")
    assert all(file.parents[1].name.startswith("key_bucket=") for file in files)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        df = collection.read()
        assert sorted(row.stars for row in df.collect()) == [0] * 101 + [1]
        assert "Join" not in get_physical_plan(
            df
        ) and "Exchange" not in get_physical_plan(df)


@pytest.mark.parametrize("broadcast_keys", [100, 1000])
def test_sparse_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("docshelf.operators.joins.BROADCAST_KEYS", broadcast_keys)
    base_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    table = Table.create(spark, str(tmp_path), base_df.schema, ["id"], Layout(slices=1))
    table.append(base_df)
    for text in ("first", "second"):
        changes_df = spark.range(0, 110_000, 500).selectExpr("id", f"'{text}' AS text")
        assert (
            220
            <= count_shuffled_rows(spark, partial(table.upsert, changes_df))
            < 10_000
        )
    assert collect_sorted(table.read()) == collect_sorted(
        base_df.where("id % 500 > 0").union(changes_df)
    )
    assert len(table.read().inputFiles()) == 2


def test_file_sorted_by_non_key_columns_dictionary_encodes_keys(spark, tmp_path):
    keys_df = spark.range(40_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    paths_df = keys_df.selectExpr("id", "explode(sequence(1, 10)) AS path")
    layout = Layout(slices=1, order=["path"])
    Table.create(spark, str(tmp_path), paths_df.schema, ["id"], layout).append(paths_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 400_000 * 6
    )


def test_scan_without_key_requires_cross_partition_flag(database, rows):
    collection = database.store(CATALOG, rows(("", "1", 5), ("a", "1", 4)))
    with pytest.raises(ValueError, match="partition key"):
        collection.scan()
    assert collection.scan("").count() == 1
    assert collection.scan(cross_partition=True).count() == 2


def test_failed_write_leaves_table_unchanged(database, rows, monkeypatch):
    collection = database.store(CATALOG, rows(("a", "1", 5)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move", lambda *_: 1 / 0)
        collection.upsert(rows(("a", "1", 1), ("a", "2", 1)))
    assert collect_sorted(collection.read()) == [("a", "1", 5)]
    collection.upsert(rows(("a", "1", 2)))
    assert collect_sorted(collection.read()) == [("a", "1", 2)]


def test_reads_have_snapshot_isolation(database, rows):
    collection = database.store(CATALOG, rows(("a", "1", 5)))
    snapshot_df = collection.read()
    collection.upsert(rows(("a", "1", 1)))
    collection.compact()
    assert collect_sorted(snapshot_df) == [("a", "1", 5)]
    assert collect_sorted(collection.scan("a")) == [("a", "1", 1)]
    assert "Join" not in get_physical_plan(collection.read())


def test_commit_conflict_fails_slower_writer(database, rows, monkeypatch):
    slow_writer = database.store(CATALOG, rows(("a", "1", 5)))
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args, **kwargs):
        database.open(CATALOG.name).upsert(rows(("a", "1", 2)))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.upsert(rows(("a", "1", 1)))
    assert collect_sorted(slow_writer.read()) == [("a", "1", 2)]


def test_upsert_with_same_tag_is_idempotent(database, rows):
    collection = database.store(CATALOG, rows(("a", "1", 5)))
    first_result = collection.upsert(rows(("a", "1", 1)), tag="batch 1")
    assert (
        database.open(CATALOG.name).upsert(rows(("a", "1", 2)), tag="batch 1")
        == first_result
    )
    assert collect_sorted(collection.read()) == [("a", "1", 1)]


def test_append_rejects_schema_mismatch(spark, database, rows):
    collection = database.store(CATALOG, rows())
    with pytest.raises(ValueError, match="stars:int"):
        collection.append(
            make_df(spark, "category_name STRING, id STRING, stars STRING", [])
        )


@pytest.mark.parametrize("partition_key", ["category_name", None])
def test_random_writes_match_dict_reference_model(spark, rows, tmp_path, partition_key):
    keys = [(category, id_) for category in "ab" for id_ in "1234"]
    table = Table.create(
        spark, str(tmp_path), rows().schema, DOCUMENT_KEY, Layout(partition_key)
    )
    rng, model = random.Random(3), {}
    for step in range(9):
        write_keys, delete_keys = rng.sample(keys, 3), rng.sample(keys, 2)
        writes = {key: [(*key, step)] * rng.randint(1, 2) for key in write_keys}
        batch_df = rows(*sum(writes.values(), []))
        if step % 3 == 0:
            table.insert_new(batch_df)
            model = writes | model
        else:
            table.upsert(batch_df, clear=rows(*delete_keys))
            model = {
                key: value for key, value in model.items() if key not in delete_keys
            } | writes
        assert collect_sorted(table.read()) == sorted(sum(model.values(), []))
    if partition_key:
        filtered_df = table.read().where("category_name = 'a'")
        assert collect_sorted(table.read_partition("a")) == collect_sorted(filtered_df)


def test_provisions_valid_collections_from_manifest(spark, database, tmp_path):
    embedding = {
        "dataType": "float32",
        "dimensions": 1536,
        "distanceFunction": "cosine",
    }
    declaration = {
        "id": "vector_catalog",
        "partitionKey": {"paths": ["/categoryName"]},
        "conflictResolutionPolicy": {"conflictResolutionPath": "/_ts"},
        "indexingPolicy": {
            "excludedPaths": [{"path": "/vectors/*"}, {"path": '/"_etag"/?'}],
            "vectorIndexes": [{"type": "quantizedFlat", "quantizationByteSize": 96}],
        },
        "vectorEmbeddingPolicy": {
            "vectorEmbeddings": [{"path": "/vectors"} | embedding]
        },
    }
    manifest_path = tmp_path / "manifest.json"
    manifest_path.write_text(
        json.dumps({"containers": [{"id": "keyless"}, 7, {}, declaration]})
    )
    validated_df = validate_declarations(read_manifest(spark, str(manifest_path)))
    for _ in range(2):
        provision(database, validated_df)
    errors = [row.problem for row in validated_df.orderBy("spec_id").collect()]
    assert errors == ["no_single_partition_key", "not_an_object", "no_name", None]
    assert database.names() == ["vector_catalog"]
    assert database.open("vector_catalog").spec == VECTOR_CATALOG
