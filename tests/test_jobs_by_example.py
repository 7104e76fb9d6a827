"""Check job results and reports against small hand-written examples. Tokens are synthetic."""

from datetime import date, datetime
from math import nan

import pytest

from docshelf.plans import (
    catalog,
    changes,
    embeddings,
    request_log,
    schemaless,
    search,
    storage,
)
from tests.helpers import collect_sorted
from tests.odd_tables import token, write_tables

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
PRICE_HISTORY = [(MAR, 5.0), (JAN, 9.0), None, (JAN, 10.0), (FEB, nan), (None, 1.0)]


def document(category, id_, doc_type=None, product_id=None, **columns):
    key = {"category_name": category, "id": id_}
    return key | {"doc_type": doc_type, "product_id": product_id} | columns


def vector(*leading_values):
    return [*leading_values, *[0.0] * (1536 - len(leading_values))]


def make_request(request_id, call_name, category=None, **columns):
    return {
        "request_id": request_id,
        "call_name": call_name,
        "category_name": category,
    } | columns


CATALOG = [
    document(
        "Tools, Saws", "p", "product", "P", name="säge", price_history=PRICE_HISTORY
    )
    | {"current_price": 5.0, "inventory": 3},
    document("Tools, Saws", "q", "product", "Q", current_price=nan, inventory=2),
    document("Tools, Axes", "x", "product", "X", current_price=8.0, inventory=-1),
    document(
        "Tools, Saws", "r1", "review", "P", stars=5, review_date=FEB, review_text="ok"
    ),
    document("Tools, Saws", "r2", "review", "P", stars=9, review_date=MAR),
    document("Tools, Saws", "r3", "review", "P", stars=2),
    document("Tools, Saws", "r4", "review", "X", review_date=MAR),
    document("Tools, Axes", "r5", "review", "gone"),
    document("Misc", "r6", "review"),
    document("Misc", "z", "Product"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, optionally writing reports to ``tmp_path / "out"``."""

    def run_job(job, reports=False, **tables):
        options = {"out": str(tmp_path / "out")} if reports else {}
        return collect_sorted(job(spark, write_tables(tmp_path, tables), **options))

    return run_job


@pytest.fixture
def reported(spark, tmp_path):
    return lambda name, *columns: collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/{name}"), *columns
    )


def test_price_periods(run):
    assert run(catalog.price_history_changes, catalog_docs=CATALOG) == [
        ("Tools, Saws", "p", JAN, 10.0, MAR, None, None),
        ("Tools, Saws", "p", MAR, 5.0, None, 10.0, 0.5),
    ]


def test_price_at_review(run):
    actual = {
        row[1]: row[4:] for row in run(catalog.price_at_review, catalog_docs=CATALOG)
    }
    orphan_reviews = dict.fromkeys(["r4", "r5", "r6"], (None, None))
    assert (
        actual
        == {"r1": ("p", 10.0), "r2": ("p", 5.0), "r3": ("p", None)} | orphan_reviews
    )


def test_orphan_reviews(run):
    assert run(catalog.orphan_reviews, catalog_docs=CATALOG) == [
        ("Misc", "r6", None, "no_product_id", None),
        ("Tools, Axes", "r5", "gone", "unknown_product", None),
        ("Tools, Saws", "r4", "X", "other_category", "Tools, Axes"),
    ]


def test_inventory_rollup(run):
    assert run(catalog.category_inventory_rollup, catalog_docs=CATALOG) == [
        ("category", "Tools", "Tools, Axes", 1, 0, 0, 0.0),
        ("category", "Tools", "Tools, Saws", 2, 2, 5, 15.0),
        ("department", "Tools", None, 3, 2, 5, 15.0),
        ("total", None, None, 3, 2, 5, 15.0),
    ]


def test_product_pages(run):
    pages = {
        row[1]: row[4:] for row in run(catalog.product_pages, catalog_docs=CATALOG)
    }
    latest_reviews = [("r2", 9, MAR), ("r1", 5, FEB), ("r3", 2, None)]
    assert pages == {
        "p": (3, 3.5, latest_reviews),
        "q": (0, None, []),
        "x": (0, None, []),
    }


def test_partition_sizes(run):
    assert run(catalog.partition_size_report, catalog_docs=CATALOG) == [
        ("Misc", 2, 0.2, 0, 0, None, None),
        ("Tools, Axes", 2, 0.2, 0, 2, "X", 1),
        ("Tools, Saws", 6, 0.6, 7, 3, "P", 4),
    ]


@pytest.mark.parametrize("longest", [2, 5000])
def test_top_product_requests_are_answered_or_rejected(run, reported, longest):
    requests = [
        *[make_request(1, "top_products", "Tools, Saws", row_limit=1)] * 2,
        make_request(2, "top_products", "Tools, Saws", row_limit=longest),
        make_request(3, "top_products", "Tools, Axes"),
        make_request(4, "top_products", "Tools, Axes", row_limit=0),
        make_request(5, "top_products", "Tools, Axes", row_limit=-1),
        make_request(6, "top_products"),
        make_request(7, "ping"),
    ]
    job = request_log.answer_top_product_requests
    responses = run(job, reports=True, catalog_docs=CATALOG, query_requests=requests)
    assert [row[:3] for row in responses] == [
        (1, 1, "p"),
        (2, 1, "p"),
        (2, 2, "q"),
        (3, 1, "x"),
    ]
    assert reported("refused", "request_id", "refusal") == [
        (5, "negative_limit"),
        (6, "no_category"),
    ]


def test_review_requests_fetch_each_document_once(run):
    request_args = [
        (1, 7, "X"),
        (1, 7, "X"),
        (2, 7, "X"),
        (3, None, "X"),
        (4, 8, "Q"),
        (5, 8, None),
    ]
    requests = [
        make_request(
            request_id,
            "product_reviews",
            "Tools, Saws",
            caller_id=caller,
            product_id=product,
        )
        for request_id, caller, product in request_args
    ]
    actual = run(
        request_log.answer_review_requests,
        catalog_docs=CATALOG,
        query_requests=requests,
    )
    assert [(row[1], *row[-2:]) for row in actual] == [("q", 1, 1), ("r4", 3, 1)]


def test_expired_token_usage(run):
    expiring_token = token(b'{"exp": 30}')
    request_args = [
        (1, 7, 29, expiring_token),
        *[(2, 7, 30, expiring_token)] * 2,
        (3, 7, 45, expiring_token),
    ]
    requests = [
        make_request(request_id, "ping", caller_id=caller, bearer_token=bearer)
        | {"requested_at": datetime(1970, 1, 1, 0, 0, second)}
        for request_id, caller, second, bearer in [
            *request_args,
            (4, None, 0, "opaque"),
        ]
    ]
    actual = run(request_log.expired_token_usage, query_requests=requests)
    assert actual == [(7, 3, 0, 2, 1, 45), (None, 1, 1, 0, 0, None)]


def test_write_audit_outcomes_and_changed_properties(run):
    stored = [
        document("c", id_, _ts=10, _etag="m", stars=1, current_price=nan)
        for id_ in "ab"
    ]
    incoming = [
        ("a", 20, 2),
        ("a", 15, 3),
        ("a", 20, 4),
        ("b", 11, 1),
        ("new", 1, 1),
        (None, 1, 1),
    ]
    writes = [
        document(
            "c",
            id_,
            _ts=ts,
            _etag="m",
            stars=stars,
            current_price=nan,
            change_id=change_id,
        )
        | {"received_at": datetime(2025, 1, 1, change_id)}
        for change_id, (id_, ts, stars) in enumerate(incoming, 1)
    ]
    tables = {"catalog_docs": stored, "catalog_changes": writes + writes[:1]}
    assert [row[2:] for row in run(changes.write_conflict_audit, **tables)] == [
        ("replaced", None),
        ("lost", 5),
        ("repeat", None),
        ("replaced", None),
        ("created", None),
        ("rejected", None),
    ]
    changed = run(changes.changed_properties, **tables)
    assert changed == [("c", "a", 3, ["stars"]), ("c", "b", 4, [])]


def test_embedding_drift(run):
    writes = [
        document("c", "a", change_id=1, name="saw", vectors=vector(3, 4)),
        document("c", "a", change_id=2, name="Saw", vectors=vector(nan)),
        document("c", "b", change_id=3, vectors=vector(1)),
    ]
    stored = [document("c", "a", name="saw", vectors=vector(2))]
    actual = run(
        embeddings.embedding_drift, vector_docs=stored, vector_changes=writes * 2
    )
    assert actual == [(1, "c", "a", 0.6, False), (2, "c", "a", None, True)]


def test_schema_discovery(run):
    bodies = ['{"t": [1, 2, "3"], "docType": "x"}', '{"docType": "x", "t": [4]}']
    bodies += ['{"docType": 1}', "[]"]
    actual = run(
        schemaless.discover_schema, open_docs=[{"body": body} for body in bodies]
    )
    assert actual == [
        ("x", "/docType", "string", 2, 2),
        ("x", "/t", "array", 2, 2),
        ("x", "/t/[]", "number", 2, 3),
        ("x", "/t/[]", "string", 1, 1),
        (None, "/docType", "number", 1, 1),
    ]


@pytest.mark.parametrize(
    "job", [schemaless.lookup_any_probe, schemaless.lookup_all_conditions]
)
def test_rejected_probes_are_reported(run, reported, job):
    probes = [
        {"lookup_id": i, "property_path": path}
        for i, path in enumerate(["/a", "/_etag"])
    ]
    run(job, reports=True, path_probes=probes)
    assert reported("refused", "lookup_id", "property_path") == [(1, "/_etag")]


def test_invalid_collection_specs_are_reported(run, reported):
    texts = ['{"id": "a", "partitionKey": {"paths": ["/k"]}}', '{"id": "b"}', "{"]
    specs = [{"spec_id": i, "spec_json": text} for i, text in enumerate(texts)]
    created = run(storage.provision_collections, reports=True, collection_specs=specs)
    assert [row[:2] for row in created] == [("a", "/k")]
    errors = reported("unusable/*", "spec_id", "problem")
    assert errors == [(1, "no_single_partition_key"), (2, "not_an_object")]


VECTOR_DOCUMENTS = [
    document("c", "a", vectors=vector(2)),
    document("c", "b", vectors=vector(0, 3)),
    document("c", "short", vectors=[1.0]),
    document("c", "zero", vectors=vector()),
]


def test_invalid_embeddings_are_quarantined(run, reported):
    run(embeddings.validate_embeddings, reports=True, vector_docs=VECTOR_DOCUMENTS)
    assert reported("", "id", "status") == [
        ("short", "wrong_dimension"),
        ("zero", "zero_norm"),
    ]


def test_unencoded_documents_are_reported(run, reported):
    centroids = [{"centroid_id": i, "vectors": vector(1 - i, i)} for i in (0, 1)]
    actual = run(
        search.encode_vectors,
        True,
        vector_docs=VECTOR_DOCUMENTS,
        starter_centroids=centroids,
    )
    assert actual == [("c", "a", [0] * 96), ("c", "b", [1] + [0] * 95)]
    assert reported("not_encoded", "id") == [("short",), ("zero",)]


def test_cluster_centroids_are_written(run, reported):
    assignments = run(
        embeddings.cluster_products, reports=True, vector_docs=VECTOR_DOCUMENTS
    )
    centroids = dict(reported("", "cluster_no", "centre"))
    assert {row[1]: centroids[row[2]] for row in assignments} == {
        "a": vector(1),
        "b": vector(0, 1),
    }
