"""End-to-end tests for collections indexed on write: provisioning, lookups and searches."""

import json
from dataclasses import replace

import duckdb
import pytest

from docshelf.operators import lookups, writes
from docshelf.plans import indexed, schemaless
from docshelf.plans.schemaless_sql import LOOKUPS_WITH_ALL_CONDITIONS_MET
from docshelf.policies import (
    CollectionSpec,
    PathPolicy,
    VectorIndexPolicy,
    VectorPolicy,
)
from docshelf.sources.collection import Database
from tests.helpers import (
    make_df,
    get_physical_plan,
    read_rows,
    collect_sorted,
    get_valid_vectors,
)
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.test_jobs_by_brute_force import (
    identity,
    only,
    parse_json_as,
    compute_recall,
    iter_uploaded_elements,
)

SMALL_SPEC = CollectionSpec(
    "small",
    paths=PathPolicy(("/name/?",)),
    vectors=VectorPolicy(dimensions=2),
    vector_index=VectorIndexPolicy(code_bytes=1),
)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture(scope="module")
def declared_odd_dir(data_dir, tmp_path_factory):
    """Write the edge-case tables with a manifest that declares the catalog's collections."""
    manifest = {"collection_specs": read_rows(data_dir, "collection_specs")}
    return write_tables(
        tmp_path_factory.mktemp("declared"),
        EdgeCaseTableGenerator(seed=2).build() | manifest,
    )


def row(id_, **columns):
    return {"category_name": "c", "id": id_} | columns


def upload(spark, *documents):
    payload = json.dumps([{"categoryName": "c"} | document for document in documents])
    return make_df(spark, "file_id BIGINT, payload STRING", [(1, payload)])


def test_lookups_read_stored_index_with_predicate_pushdown(
    spark, odd_dir, tmp_path, monkeypatch
):
    schemaless.path_index_build(spark, odd_dir, f"{tmp_path}/index")
    probes_only_dir = write_tables(
        tmp_path, {"path_probes": read_rows(odd_dir, "path_probes")}
    )
    plans, checkpoint = [], lookups.checkpoint
    monkeypatch.setattr(
        lookups,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    result_df = schemaless.lookup_all_conditions(
        spark, probes_only_dir, index=f"{tmp_path}/index"
    )
    assert "PushedFilters: [In(property_path" in plans[0]
    assert collect_sorted(result_df) == collect_sorted(
        schemaless.lookup_all_conditions(spark, odd_dir)
    )


def get_latest_vector_documents(input_dir):
    documents = {identity(d): d for d in read_rows(input_dir, "vector_docs")}
    for _, element in iter_uploaded_elements(input_dir, "vector_catalog"):
        element = only(dict, element) or {}
        key = only(str, element.get("categoryName")), only(str, element.get("id"))
        vector = element.get("vectors")
        is_valid = (
            vector is None
            or [type(x) for x in only(list, vector) or []] == [float] * 1536
        )
        if None not in key and is_valid:
            version = only(float, element.get("_ts")), only(str, element.get("_etag"))
            columns = "category_name", "id", "_ts", "_etag", "vectors"
            documents.setdefault(key, dict(zip(columns, (*key, *version, vector))))

    def get_precedence(d):
        version = [
            (d[name] is not None, d[name] or type(d[name])())
            for name in ("_ts", "_etag")
        ]
        return *version, "change_id" not in d, d.get("change_id")

    for change in read_rows(input_dir, "vector_changes"):
        if None not in (key := identity(change)):
            documents[key] = max(documents.get(key, change), change, key=get_precedence)
    return list(documents.values())


@pytest.mark.parametrize("name", ["large_data_dir", "declared_odd_dir"])
def test_search_after_load_and_merge_returns_latest_versions(spark, request, name):
    input_dir = request.getfixturevalue(name)
    documents, doc_vectors = get_valid_vectors(get_latest_vector_documents(input_dir))
    queries, query_vectors = get_valid_vectors(read_rows(input_dir, "vector_queries"))
    doc_idx = {identity(d): i for i, d in enumerate(documents)}
    query_idx = {query["query_id"]: i for i, query in enumerate(queries)}
    rows = indexed.provision_load_merge_search(spark, input_dir).collect()
    hits = [
        (query_idx[r.query_id], r.hit_rank, doc_idx[identity(r)], r.similarity)
        for r in rows
    ]
    assert compute_recall(hits, query_vectors @ doc_vectors.T, 10) >= 0.97
    assert all(
        r.change_id == documents[doc_idx[identity(r)]].get("change_id") for r in rows
    )
    assert any(r.change_id is not None for r in rows)


@pytest.mark.parametrize(
    "job", [indexed.provision_load_lookup, indexed.provision_load_merge_search]
)
def test_undeclared_collection_or_empty_input_returns_empty_result(
    spark, data_dir, odd_dir, tmp_path, job
):
    manifest = {"collection_specs": read_rows(data_dir, "collection_specs")}
    undeclared_df = job(spark, odd_dir)
    empty_df = job(spark, write_tables(tmp_path, manifest))
    assert undeclared_df.isEmpty() and empty_df.isEmpty()
    assert undeclared_df.dtypes == empty_df.dtypes
