"""Check jobs that SQL can't express against plain Python references or their error bounds."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from docshelf.naming import property_name
from docshelf.plans import catalog, embeddings, request_log, schemaless, search, storage
from tests.helpers import read_rows, l2_normalize, get_valid_vectors


def result(job, spark, tables, **options):
    return job(spark, tables, **options).toArrow().to_pylist()


def identity(row):
    return row["category_name"], row["id"]


def index_by_key(rows, key=identity):
    by_key = {key(row): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def parse_json_as(text, expected_type):
    """Parse JSON with all numbers as floats; return None if malformed or of another type."""
    try:
        value = json.loads(text or "", parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def to_typed_value(value):
    """Tag each JSON scalar with its type so that true and 1 compare unequal."""
    if isinstance(value, dict):
        return {name: to_typed_value(child) for name, child in value.items()}
    return (
        [to_typed_value(child) for child in value]
        if isinstance(value, list)
        else (type(value), value)
    )


def only(expected_type, value):
    return value if type(value) is expected_type else None


def get_open_object_bodies(tables):
    bodies = {
        identity(row): parse_json_as(row["body"], dict)
        for row in read_rows(tables, "open_docs")
    }
    return {key: body for key, body in bodies.items() if body is not None}


def drop_system_properties(body):
    return {name: value for name, value in body.items() if not name.startswith("_")}


def iter_uploaded_elements(tables, collection=None):
    for file in sorted(
        read_rows(tables, "load_files"), key=lambda file: file["file_id"]
    ):
        if collection in (None, file["collection_name"]):
            for index, element in enumerate(parse_json_as(file["payload"], list) or []):
                yield (file["file_id"], index), element


def test_price_quantiles_are_within_one_percent_rank_error(spark, tables):
    prices = defaultdict(list)
    for row in read_rows(tables, "catalog_docs"):
        price = row["current_price"]
        if row["doc_type"] == "product" and price is not None and math.isfinite(price):
            prices[row["category_name"]].append(price)
    rows = result(catalog.price_quantiles_approx, spark, tables)
    assert sorted(row["category_name"] for row in rows) == sorted(prices)
    for row in rows:
        sorted_prices = sorted(prices[row["category_name"]])
        n = len(sorted_prices)
        assert (row["products"], row["min_price"], row["max_price"]) == (
            n,
            sorted_prices[0],
            sorted_prices[-1],
        )
        for percentile in (25, 50, 75, 95):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = math.ceil((percentile + 1) * n / 100)
            assert row[f"p{percentile}"] in sorted_prices[min_rank - 1 : max_rank]


def test_hot_products_finds_heavy_hitters_within_error_bounds(spark, tables):
    requests = [
        r
        for r in read_rows(tables, "query_requests")
        if r["call_name"] == "product_reviews"
    ]
    product_keys = [
        (request["category_name"], request["product_id"]) for request in requests
    ]
    counts = Counter(key for key in product_keys if None not in key)
    rows = result(request_log.hot_products_approx, spark, tables)
    actual = index_by_key(rows, lambda row: (row["category_name"], row["product_id"]))
    assert {key for key in counts if counts[key] >= 0.005 * counts.total()} <= set(
        actual
    )
    for key, row in actual.items():
        assert counts[key] >= 0.004 * counts.total()
        assert abs(row["estimated_requests"] - counts[key]) <= 0.001 * counts.total()
        assert row["total_requests"] == counts.total()


def test_property_cardinality_estimates_are_within_two_percent(spark, tables):
    values_by_property = defaultdict(list)
    for body in get_open_object_bodies(tables).values():
        for name, value in drop_system_properties(body).items():
            if isinstance(value, str | float | bool):
                values_by_property[name].append(to_typed_value(value))
    rows = result(schemaless.partition_key_candidates, spark, tables)
    assert sorted(row["property_name"] for row in rows) == sorted(values_by_property)
    for row in rows:
        values = values_by_property[row["property_name"]]
        assert row["documents"] == len(values)
        assert row["distinct_values"] == pytest.approx(len(set(values)), rel=0.02)


def test_each_category_hashes_to_one_bucket(spark, tables):
    timestamps = defaultdict(list)
    for row in read_rows(tables, "catalog_docs"):
        timestamps[row["category_name"]].append(row["_ts"])
    rows = result(storage.hash_partition_layout, spark, tables)
    actual = sorted(
        (row["category_name"], row["documents"], row["newest_ts"]) for row in rows
    )
    assert actual == sorted(
        (name, len(times), max(times)) for name, times in timestamps.items()
    )
    buckets = {row["bucket"] for row in rows}
    assert buckets <= set(range(16))
    assert len(buckets) >= 8 or len(timestamps) < 50


def test_json_export_round_trips(spark, tables):
    def to_json_value(value):
        if isinstance(value, dict):
            fields = {
                property_name(name): to_json_value(child)
                for name, child in value.items()
            }
            return {name: child for name, child in fields.items() if child is not None}
        if isinstance(value, list):
            return [to_json_value(child) for child in value]
        if isinstance(value, int | float):
            return float(value) if math.isfinite(value) else None
        return value.isoformat() if isinstance(value, date) else value

    stored = index_by_key(read_rows(tables, "catalog_docs"))
    exported = index_by_key(result(storage.export_json_documents, spark, tables))
    assert exported.keys() == stored.keys()
    for key, row in exported.items():
        expected = to_json_value(drop_system_properties(stored[key]))
        assert parse_json_as(row["document"], dict) == expected
        assert row["property_names"] == sorted(expected)


def test_strip_system_properties_preserves_user_properties(spark, tables):
    bodies = get_open_object_bodies(tables)
    rows = index_by_key(result(schemaless.strip_system_properties, spark, tables))
    assert rows.keys() == bodies.keys()
    for key, row in rows.items():
        expected = drop_system_properties(bodies[key])
        assert to_typed_value(parse_json_as(row["document"], dict)) == to_typed_value(
            expected
        )
        assert row["kept_names"] == sorted(expected)
        assert row["removed_count"] == len(bodies[key]) - len(expected)


def test_schemaless_search_returns_highest_priced_products_with_reviews(spark, tables):
    category = catalog.FEATURED_CATEGORY
    bodies = {
        key[1]: body
        for key, body in get_open_object_bodies(tables).items()
        if key[0] == category
    }
    product_ids = {
        id_: only(str, body.get("productId")) for id_, body in bodies.items()
    }
    prices = {
        id_: only(float, body.get("currentPrice")) for id_, body in bodies.items()
    }
    products = [id_ for id_, body in bodies.items() if body.get("docType") == "product"]
    products.sort(key=lambda id_: (prices[id_] is None, -(prices[id_] or 0), id_))
    expected = {
        (rank, id_): to_typed_value(drop_system_properties(body))
        for rank, product in enumerate(products[:5], 1)
        for id_, body in bodies.items()
        if id_ == product
        or (product_ids[id_] is not None and product_ids[id_] == product_ids[product])
    }
    rows = result(schemaless.search_open_products, spark, tables)
    actual = index_by_key(rows, lambda row: (row["price_rank"], row["id"]))
    assert {
        key: to_typed_value(parse_json_as(row["document"], dict))
        for key, row in actual.items()
    } == expected


def read_valid_vectors(tables):
    return get_valid_vectors(read_rows(tables, "vector_docs"))


def compute_quantization_error(vectors, centroids):
    error = 0
    for subvectors, codebook in zip(
        vectors.reshape(-1, 96, 16).swapaxes(0, 1), centroids
    ):
        sq_distances = (
            (subvectors**2).sum(axis=1)[:, None]
            - 2 * subvectors @ codebook.T
            + (codebook**2).sum(axis=1)
        )
        error += sq_distances.min(axis=1).mean()
    return error


@pytest.mark.parametrize("name", ["large_data_dir", "odd_dir"])
def test_codebook_training_reduces_quantization_error(spark, request, name):
    tables = request.getfixturevalue(name)
    centroids = result(search.train_codebooks, spark, tables)
    rows = index_by_key(centroids, lambda row: (row["subspace"], row["code"]))
    assert sorted(rows) == [
        (subspace, code) for subspace in range(96) for code in range(256)
    ]
    trained = np.array([rows[key]["centroid"] for key in sorted(rows)]).reshape(
        96, 256, 16
    )
    initial_centroids = np.array(
        [row["vectors"] for row in read_rows(tables, "starter_centroids")]
    )
    untrained = initial_centroids.reshape(256, 96, 16).swapaxes(0, 1)
    _, vectors = read_valid_vectors(tables)
    assert compute_quantization_error(
        vectors, trained
    ) <= 0.8 * compute_quantization_error(vectors, untrained)


def compute_recall(hits, cosines, limit):
    """Validate (row, rank, column, similarity) ``hits`` against the exact ``cosines`` matrix and return recall."""
    hits_by_query = defaultdict(list)
    for row, rank, column, similarity in sorted(hits):
        assert rank == len(hits_by_query[row]) + 1
        assert similarity == pytest.approx(cosines[row, column], abs=2e-6)
        hits_by_query[row].append((similarity, column))
    assert sorted(hits_by_query) == list(range(len(cosines)))
    true_positives = 0
    for row, pairs in hits_by_query.items():
        similarities, columns = map(list, zip(*pairs))
        assert len(set(columns)) == len(columns) == limit
        assert similarities == sorted(similarities, reverse=True)
        true_positives += (
            cosines[row, columns] >= np.sort(cosines[row])[-limit] - 1e-6
        ).sum()
    return true_positives / len(hits)


@pytest.mark.parametrize("name", ["large_data_dir", "odd_dir"])
def test_quantized_search_meets_recall_at_10_threshold(spark, request, name):
    tables = request.getfixturevalue(name)
    documents, vectors = read_valid_vectors(tables)
    queries, query_vectors = get_valid_vectors(read_rows(tables, "vector_queries"))
    doc_indices = {identity(row): i for i, row in enumerate(documents)}
    query_indices = {row["query_id"]: i for i, row in enumerate(queries)}
    hits = [
        (
            query_indices[row["query_id"]],
            row["hit_rank"],
            doc_indices[identity(row)],
            row["similarity"],
        )
        for row in result(search.nearest_quantized, spark, tables)
    ]
    assert compute_recall(hits, query_vectors @ vectors.T, 10) >= 0.97


@pytest.mark.parametrize("name", ["large_data_dir", "odd_dir"])
def test_similar_products_meets_recall_at_5_threshold(spark, request, name):
    tables = request.getfixturevalue(name)
    documents, vectors = read_valid_vectors(tables)
    doc_indices = {identity(row): i for i, row in enumerate(documents)}
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    hits = []
    for row in result(embeddings.similar_products, spark, tables):
        neighbour_index = doc_indices[row["neighbour_category"], row["neighbour_id"]]
        hits.append(
            (
                doc_indices[identity(row)],
                row["hit_rank"],
                neighbour_index,
                row["similarity"],
            )
        )
    assert compute_recall(hits, cosines, 5) >= 0.85


@pytest.mark.parametrize("name", ["data_dir", "odd_dir"])
def test_clustering_converges(spark, request, name):
    tables = request.getfixturevalue(name)
    documents, vectors = read_valid_vectors(tables)
    rows = index_by_key(result(embeddings.cluster_products, spark, tables))
    assert rows.keys() == set(map(identity, documents))
    labels = np.array([rows[identity(row)]["cluster_no"] for row in documents])
    reported_distances = np.array(
        [rows[identity(row)]["squared_distance"] for row in documents]
    )
    assert set(labels) == set(range(16))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(16)])
    distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert reported_distances == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum() <= 0.88 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_category_suggestions_use_leave_one_out_scoring(spark, tables):
    documents, vectors = read_valid_vectors(tables)
    rows = index_by_key(result(embeddings.suggest_category, spark, tables))
    assert rows.keys() == set(map(identity, documents))
    category_indices = defaultdict(list)
    for index, document in enumerate(documents):
        category_indices[document["category_name"]].append(index)
    for index, document in enumerate(documents):
        train_indices = {
            name: [i for i in indices if i != index]
            for name, indices in category_indices.items()
        }
        means = {
            name: l2_normalize(vectors[indices].sum(axis=0))
            for name, indices in train_indices.items()
            if indices
        }
        scores = {name: mean @ vectors[index] for name, mean in means.items()}
        row = rows[identity(document)]
        assert scores[row["suggested_category"]] == pytest.approx(
            max(scores.values()), abs=1e-5
        )
        assert row["agrees"] == (row["suggested_category"] == document["category_name"])
        assert 0 <= row["confidence"] <= 1


def test_category_suggestions_meet_overall_and_high_confidence_accuracy(
    spark, large_data_dir
):
    rows = result(embeddings.suggest_category, spark, large_data_dir)
    assert np.mean([row["agrees"] for row in rows]) >= 0.9
    assert np.mean([row["agrees"] for row in rows if row["confidence"] > 0.5]) >= 0.95


@pytest.mark.parametrize(
    "job",
    [
        search.train_codebooks,
        search.nearest_quantized,
        embeddings.similar_products,
        embeddings.cluster_products,
        embeddings.embed_products,
    ],
    ids=lambda job: job.__name__,
)
def test_vector_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert result(job, spark, empty_dir) == []
