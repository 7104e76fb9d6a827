"""Tests for vector operations against brute force, with size limits lowered to exercise tiling."""

import os
import random
import subprocess
import sys
from math import inf, nan
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from docshelf.functions.vectors import cosine
from docshelf.operators.components import connected_components
from docshelf.operators.vector import cells, classify, quantize, upkeep
from docshelf.operators.vector.centroids import Centroids
from docshelf.operators.vector.clustering import cluster
from docshelf.operators.vector.embedding import (
    LinearEmbedder,
    TextEmbedder,
    WordVectorEmbedder,
    embed,
)
from docshelf.operators.vector.neighbours import NeighbourSearch
from docshelf.operators.vector.search import Search, find_substitutes
from docshelf.operators.vector.variants import find_variant_groups
from docshelf.plans.embeddings import embed_products
from docshelf.policies import VECTOR_CATALOG, VectorPolicy
from docshelf.sources.collection import Database
from docshelf.sources.parquet import read_input
from tests.helpers import (
    make_df,
    get_physical_plan,
    collect_sorted,
    l2_normalize,
    get_valid_vectors,
)

INVALID_VECTORS = [None, [], [0.0] * 8, [nan] * 8, [None] * 8]


def name(index):
    return f"{index:04d}"


def table(spark, vectors, categories=None):
    """Build a DataFrame of documents with positional ids, plus extra rows with invalid vectors."""
    vectors = [*np.asarray(vectors).tolist(), *INVALID_VECTORS]
    categories = [*(categories or []), *["c"] * len(vectors)]
    rows = [(categories[i], name(i), vector) for i, vector in enumerate(vectors)]
    random.Random(0).shuffle(rows)
    return make_df(spark, "category_name STRING, id STRING, vectors ARRAY<FLOAT>", rows)


def normal(*shape, seed=0):
    return np.random.default_rng(seed).normal(size=shape).astype(np.float32)


def test_embedding_status_and_cosine_similarity(spark):
    cases = [
        ([2, 0, 0], "ok", 2.0, 1.0),
        ([3, 4, 0], "ok", 5.0, 0.6),
        ([-(2.0**120), 0, 0], "ok", 2.0**120, -1.0),
        ([0, -0.0, 0], "zero_norm", None, None),
        ([1, 0], "wrong_dimension", None, None),
        *(
            ([1, 0, invalid], "non_finite", None, None)
            for invalid in (None, nan, inf, -inf)
        ),
        ([None] * 3, "non_finite", None, None),
        (None, "missing", None, None),
    ]
    rows = [(i, case[0], [1, 0, 0]) for i, case in enumerate(cases)]
    documents_df = make_df(
        spark, "no INT, embedding ARRAY<FLOAT>, asked ARRAY<FLOAT>", rows
    )
    checked_df = upkeep.check_embeddings(
        documents_df, VectorPolicy("/embedding", dimensions=3)
    )
    scored_df = checked_df.orderBy("no").select(
        "status", "vector_norm", cosine("embedding", "asked", 3)
    )
    assert scored_df.collect() == [case[1:] for case in cases]


@pytest.mark.parametrize("broadcast_rows", [100, 10])
def test_broadcast_and_tiled_search_match_brute_force(spark, broadcast_rows):
    vectors = normal(300, 8)
    query_vectors = normal(40, 8, seed=1)
    vectors[::3] = vectors[0]
    queries_df = table(spark, query_vectors).selectExpr("id AS query_id", "vectors")
    search = Search(7, dimensions=8, broadcast_rows=broadcast_rows, block_rows=32)
    hits_df = search.run(queries_df, table(spark, vectors))
    scores = np.round(l2_normalize(query_vectors) @ l2_normalize(vectors).T, 6)
    assert collect_sorted(hits_df, "query_id", "hit_rank", "id", "similarity") == [
        (name(query_idx), rank, name(doc_idx), row[doc_idx])
        for query_idx, row in enumerate(scores)
        for rank, doc_idx in enumerate(np.argsort(-row, kind="stable")[:7], 1)
    ]
    assert ("CoGroups" in get_physical_plan(hits_df)) == (broadcast_rows == 10)


def test_tiled_search_handles_skewed_scope(spark):
    vectors = normal(200, 8)
    query_vectors = normal(60, 8, seed=1)
    categories = ["c" if i % 4 else str(i % 3) for i in range(200)]
    queries_df = table(spark, query_vectors, categories[:60]).withColumnRenamed(
        "id", "query_id"
    )
    search = Search(1, ties=["id"], dimensions=8, block_rows=16)
    hits_df = search.run_within(
        ["category_name"], queries_df, table(spark, vectors, categories), ["query_id"]
    )
    scores = np.where(
        np.equal.outer(categories[:60], categories),
        l2_normalize(query_vectors) @ l2_normalize(vectors).T,
        -inf,
    )
    expected = [
        (name(query_idx), name(doc_idx))
        for query_idx, doc_idx in enumerate(scores.argmax(axis=1))
    ]
    assert collect_sorted(hits_df, "query_id", "id") == expected


def test_substitute_search_is_exact_with_cell_pruning(spark):
    centroids = normal(6, 16)
    vectors = centroids[np.arange(600) % 6] + 0.1 * normal(600, 16, seed=1)
    query_vectors = np.vstack(
        [centroids.repeat(10, axis=0) + 0.1 * normal(60, 16, seed=2), -centroids]
    )
    candidates_df = table(spark, vectors)
    queries_df = table(spark, query_vectors)
    scores = np.round(l2_normalize(query_vectors) @ l2_normalize(vectors).T, 6)
    substitutes_df = find_substitutes(
        queries_df, candidates_df, dimensions=16, block_rows=20
    )
    expected = [
        (name(query_idx), name(doc_idx))
        for query_idx, doc_idx in enumerate(scores.argmax(axis=1))
    ]
    assert collect_sorted(substitutes_df, "id", "substitute_id") == expected

    centroids_df = cells.sample_centroids(
        candidates_df.where("size(vectors) = 16"), "category_name", 20
    )
    for probe in (cells.make_radius_probe(), cells.make_radius_probe(0.95)):
        probe_count = cells.route_to_cells(
            queries_df, centroids_df, "category_name", 16, probe
        ).count()
        assert probe_count < 0.3 * len(query_vectors) * centroids_df.count()


def test_broadcast_and_shuffle_centroid_updates_match(spark, monkeypatch):
    documents_df = table(spark, normal(200, 16), ["a", "b"] * 100).where(
        "size(vectors) = 16"
    )
    initial_centroids_df = cells.sample_centroids(documents_df, "category_name", 25)
    broadcast_result = collect_sorted(
        cells.update_centroids(documents_df, initial_centroids_df, "category_name", 16)
    )
    monkeypatch.setattr("docshelf.operators.vector.blocks.BROADCAST_ROWS", 1)
    assert (
        collect_sorted(
            cells.update_centroids(
                documents_df, initial_centroids_df, "category_name", 16
            )
        )
        == broadcast_result
    )
    assert len(broadcast_result) == 8


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = list(zip(nodes[:59], nodes[1:60])) + [
        (nodes[60], leaf) for leaf in nodes[61:95]
    ]
    edges += list(zip(nodes[95:], nodes[96:] + nodes[95:96]))
    rows = [("x", name(a), name(b)) for a, b in edges] + [("y", name(99), name(98))]
    edges_df = make_df(spark, "scope STRING, id STRING, group_id STRING", rows)
    expected = [
        ("x", name(i), name(label))
        for i, label in enumerate(label_connected_components(100, edges))
    ]
    expected += [("y", name(98), name(98)), ("y", name(99), name(98))]
    assert collect_sorted(connected_components(edges_df, "scope")) == expected


@pytest.mark.parametrize("block_rows", [24, 1000])
def test_variant_groups_match_brute_force(spark, block_rows):
    variants = np.repeat(normal(40, 100), 4, axis=0) + 0.23 * normal(160, 100, seed=1)
    angles = np.linspace(0, 3, 30)[:, None]
    chain = np.cos(angles) * np.eye(100)[0] + np.sin(angles) * np.eye(100)[1]
    vectors = np.vstack([variants, chain, np.repeat(variants[:1] * 2, 90, axis=0)])
    vectors = np.random.default_rng(0).permutation(vectors).astype(np.float32)
    categories = ["c" if i % 14 else "small" for i in range(len(vectors))]
    adjacency = (
        np.round(l2_normalize(vectors) @ l2_normalize(vectors).T, 6) >= 0.95
    ) & np.equal.outer(categories, categories)
    labels = label_connected_components(len(vectors), np.argwhere(adjacency))
    groups_df = find_variant_groups(
        table(spark, vectors, categories), dimensions=100, block_rows=block_rows
    )
    expected = [
        (name(i), name(label), labels.count(label)) for i, label in enumerate(labels)
    ]
    assert collect_sorted(groups_df, "id", "group_id", "group_size") == expected


def test_neighbour_search_maintains_recall_with_cell_splits_and_duplicates(spark):
    centroids = normal(12, 24)[np.minimum(np.arange(4500) % 18, 11)]
    vectors = centroids + 0.6 * normal(4500, 24, seed=1)
    vectors[3000:] = vectors[0]
    search = NeighbourSearch(crowded_above=130, cell_rows=100, dimensions=24)
    hits_pdf = search.run(table(spark, vectors)).toPandas()
    query_ids = hits_pdf["id"].astype(int)
    neighbour_ids = hits_pdf["neighbour_id"].astype(int)
    scores = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(scores, -inf)
    assert sorted(query_ids) == sorted(list(range(4500)) * 5)
    assert not hits_pdf.duplicated(["id", "neighbour_id"]).any()
    assert (
        np.abs(hits_pdf["similarity"] - scores[query_ids, neighbour_ids]).max() < 2e-6
    )
    in_top_k = scores[query_ids, neighbour_ids] >= np.sort(scores)[query_ids, -5] - 1e-6
    assert (
        in_top_k[query_ids < 3000].mean() >= 0.86 and in_top_k[query_ids >= 3000].all()
    )


def test_neighbour_search_maintains_recall_on_random_vectors(spark):
    vectors = normal(1500, 512)
    search = NeighbourSearch(crowded_above=1000, cell_rows=200, dimensions=512)
    hits_pdf = search.run(table(spark, vectors)).toPandas()
    fifth_best_scores = np.sort(l2_normalize(vectors) @ l2_normalize(vectors).T)[:, -6]
    assert (
        hits_pdf["similarity"] >= fifth_best_scores[hits_pdf["id"].astype(int)] - 1e-6
    ).mean() >= 0.86


def test_neighbour_search_returns_k_neighbours_for_outliers(spark):
    clustered_vectors = np.repeat(normal(6, 24), 50, axis=0) + 0.01 * normal(
        300, 24, seed=1
    )
    vectors = np.vstack([clustered_vectors, normal(8, 24, seed=2)])
    search = NeighbourSearch(recall=0.5, crowded_above=200, cell_rows=2, dimensions=24)
    counts_df = search.run(table(spark, vectors)).groupBy("id").count()
    assert collect_sorted(counts_df) == [(name(i), 5) for i in range(308)]


@given(
    arrays(np.float64, (9, 4), elements=st.integers(-2, 2).map(lambda n: n / 4)),
    arrays(
        np.float64,
        (6, 4),
        elements=st.sampled_from([0, 0.25, 0.25 + 2**-30, -0.5, 1e30]),
    ),
)
def test_nearest_centroid_is_exact_and_breaks_ties_by_lowest_index(points, centroids):
    expected = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert Centroids(centroids).nearest(points).tolist() == expected.tolist()


def test_codebook_training_uses_all_vectors_and_is_independent_of_partitioning(spark):
    vectors = normal(3000, 8)
    documents_df = table(spark, vectors)

    def train(df, passes):
        return quantize.train_codebook(df, 8, code_bytes=2, passes=passes)

    def compute_reconstruction_error(codebook):
        reconstructed = codebook.centroids[
            [0, 1], codebook.codes_of(l2_normalize(vectors))
        ].reshape(-1, 8)
        return np.square(reconstructed - l2_normalize(vectors)).sum()

    trained_codebook = train(documents_df, 1)
    assert compute_reconstruction_error(
        trained_codebook
    ) < 0.9 * compute_reconstruction_error(train(documents_df, 0))
    assert np.array_equal(
        trained_codebook.centroids, train(documents_df.repartition(5), 1).centroids
    )
    loaded_codebook = quantize.Codebook.from_table(
        trained_codebook.to_table(spark), 8, code_bytes=2
    )
    assert np.array_equal(loaded_codebook.centroids, trained_codebook.centroids)


def test_reranking_all_documents_matches_exact_search(spark):
    documents_df = table(spark, normal(80, 8))
    queries_df = table(spark, normal(5, 8, seed=1)).selectExpr(
        "id AS query_id", "vectors"
    )
    codebook = quantize.Codebook.from_vectors(
        table(spark, normal(2, 8)), "id", 8, code_bytes=2
    )
    codes_df = quantize.encode(documents_df, codebook)
    reranked_df = quantize.search_with_reranking(
        queries_df, codes_df, documents_df, codebook, 4, 80
    )
    exact_df = Search(4, dimensions=8).run(queries_df, documents_df)
    assert collect_sorted(reranked_df, *exact_df.columns) == collect_sorted(exact_df)


def test_task_emits_only_top_k_candidates_per_query(spark, monkeypatch):
    queries_df = table(spark, normal(70, 8, seed=1)).selectExpr(
        "id AS query_id", "vectors"
    )
    codebook = quantize.Codebook.from_vectors(
        table(spark, normal(9, 8)), "id", 8, code_bytes=2
    )
    codes_df = quantize.encode(table(spark, normal(7000, 8)), codebook).coalesce(1)
    top_hits = collect_sorted(
        quantize.search_codes(queries_df, codes_df, codebook, 30), "query_id", "id"
    )
    monkeypatch.setattr(quantize, "top_per_group", lambda df, *_: df)
    assert (
        collect_sorted(
            quantize.search_codes(queries_df, codes_df, codebook, 30), "query_id", "id"
        )
        == top_hits
    )
    assert len(top_hits) == 70 * 30


def test_codebook_rejects_more_than_256_centroids(spark):
    with pytest.raises(ValueError, match="256"):
        quantize.Codebook.from_vectors(
            table(spark, normal(257, 8)), "id", 8, code_bytes=2
        )


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (9, 4)])
def test_clustering_covers_rare_vectors_missing_from_sample(spark, distinct, clusters):
    vectors = normal(distinct, 8)[np.minimum(np.arange(400), distinct - 1)]
    documents_df = table(spark, vectors)
    assignments_df = cluster(documents_df, 4, dimensions=8, seed_vectors=20).assign(
        documents_df
    )
    assert {row.cluster_no for row in assignments_df.collect()} == set(range(clusters))


def test_clustering_is_independent_of_partitioning(spark):
    documents_df = table(
        spark, normal(4, 8)[np.arange(600) % 4] + 0.5 * normal(600, 8, seed=1)
    )
    first, second = (
        cluster(df, 4, dimensions=8, seed_vectors=100)
        for df in (documents_df, documents_df.repartition(3))
    )
    assert np.array_equal(first.centres, second.centres)


def test_single_document_model_suggests_category_only_for_unseen_documents(spark):
    train_df = table(spark, normal(1, 8), ["saws"])
    model = classify.train_category_model(train_df, 8)
    columns = ["suggested_category", "agrees"]
    assert collect_sorted(
        classify.suggest_categories(train_df, model, True, 8), *columns
    ) == [(None, False)]
    test_df = table(spark, normal(1, 8, seed=1))
    assert collect_sorted(
        classify.suggest_categories(test_df, model, False, 8), *columns
    ) == [("saws", False)]


def test_linear_embeddings_of_unseen_products_match_nearest_neighbour_category(
    spark, large_data_dir
):
    documents_df = read_input(spark, large_data_dir, "vector_docs")
    train_df = documents_df.where("id < 'd'")
    test_df = documents_df.where("id >= 'd'")
    train_rows, train_vectors = get_valid_vectors(train_df.toArrow().to_pylist())
    test_rows, test_vectors = get_valid_vectors(
        embed(test_df, LinearEmbedder.fit(train_df)).toArrow().to_pylist()
    )
    nearest_rows = [
        train_rows[i] for i in (test_vectors @ train_vectors.T).argmax(axis=1)
    ]
    assert len(test_rows) == test_df.count() > 500
    assert (
        np.mean(
            [
                a["category_name"] == b["category_name"]
                for a, b in zip(test_rows, nearest_rows)
            ]
        )
        >= 0.85
    )


VOCABULARY_SCHEMA = "token_id BIGINT, token STRING, vectors ARRAY<FLOAT>"


def test_word_vector_embedder_deduplicates_tokens_per_field(spark):
    entries = [
        (1, "saw", None),
        (2, "saw", [3, 0]),
        (3, "saw", [1, 1]),
        (4, "ko\u0308ln", [0, 4]),
    ]
    entries += [
        (5, "Saw", [-3, 2]),
        (6, "dull", [nan, 1]),
        (7, "short", [1]),
        (8, None, [1, 1]),
    ]
    model = WordVectorEmbedder.load(make_df(spark, VOCABULARY_SCHEMA, entries), 2)
    rows = [
        ("a", "SAW, saw", "Ko\u0308ln"),
        ("b", None, "a short, dull saw"),
        ("c", None, None),
    ]
    rows += [("d", "saw", "saw saw ko\u0308ln")]
    products_df = make_df(spark, "id STRING, name STRING, description STRING", rows)
    embeddings = [
        vector
        for _, vector in collect_sorted(embed(products_df, model, 2), "id", "vectors")
    ]
    assert np.allclose(embeddings, l2_normalize([[3, 4], [3, 0], [0, 6], [6, 4]]))


def test_vocabulary_requires_valid_vectors_and_enforces_max_words(spark):
    vocabulary_df = make_df(
        spark, VOCABULARY_SCHEMA, [(1, "saw", [3, 0]), (2, "axe", [0, 1])]
    )
    assert WordVectorEmbedder.load(vocabulary_df, dimensions=3) is None
    with pytest.raises(ValueError, match="max_words"):
        WordVectorEmbedder.load(vocabulary_df, dimensions=2, max_words=1)


def test_word_vector_embeddings_match_nearest_neighbour_category(spark, large_data_dir):
    written_rows = embed_products(spark, large_data_dir).toArrow().to_pylist()
    document_rows = (
        read_input(spark, large_data_dir, "vector_docs").toArrow().to_pylist()
    )
    (new_rows, new_vectors), (stored_rows, stored_vectors) = get_valid_vectors(
        written_rows
    ), get_valid_vectors(document_rows)
    nearest_rows = [
        stored_rows[i] for i in (new_vectors @ stored_vectors.T).argmax(axis=1)
    ]
    assert len(new_rows) == len(written_rows) > 100
    assert all(row["embedded_by"].startswith("word-vectors-") for row in written_rows)
    assert (
        np.mean(
            [
                a["category_name"] == b["category_name"]
                for a, b in zip(new_rows, nearest_rows)
            ]
        )
        >= 0.85
    )


def test_falls_back_to_linear_embedder_without_word_vectors(spark, odd_dir):
    ((embedder_name,),) = collect_sorted(
        embed_products(spark, odd_dir).select("embedded_by").distinct()
    )
    assert embedder_name.startswith("linear-stand-in-")


LENGTH_EMBEDDER = TextEmbedder(
    "by length", lambda texts: [[len(text)] + [1] * 1535 for text in texts]
)


@pytest.mark.parametrize(
    ("source", "embedder"), [("data_dir", None), ("odd_dir", LENGTH_EMBEDDER)]
)
def test_embedding_processes_all_pending_products_and_is_idempotent(
    spark, request, tmp_path, source, embedder
):
    input_dir = request.getfixturevalue(source)
    catalog_df, before_df = (
        read_input(spark, input_dir, table_name)
        for table_name in ("catalog_docs", "vector_docs")
    )
    needs_embedding = f"finding IN {upkeep.NEEDS_EMBEDDING}"
    written_df = embed_products(spark, input_dir, str(tmp_path), embedder)
    after_df = Database(spark, str(tmp_path)).open(VECTOR_CATALOG.name).read()
    assert (
        written_df.count()
        == upkeep.reconcile(catalog_df, before_df).where(needs_embedding).count()
        > 0
    )
    assert upkeep.reconcile(catalog_df, after_df).where(needs_embedding).isEmpty()
    assert after_df.where("embedded_by IS NOT NULL").count() == written_df.count()
    assert embed_products(spark, input_dir, str(tmp_path), embedder).isEmpty()


@pytest.mark.parametrize(
    "source", ["data_dir", "odd_dir"], ids=["word vectors", "stand-in"]
)
def test_embedding_completes_as_first_job_in_new_process(request, source):
    data_dir = request.getfixturevalue(source)
    env_without_thread_limits = {
        key: value for key, value in os.environ.items() if "NUM_THREADS" not in key
    }
    submit_args = "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=8 pyspark-shell"
    subprocess.run(
        [sys.executable, "-m", "docshelf", "run", "embed_products", data_dir],
        cwd=Path(__file__).parents[1],
        env=env_without_thread_limits | {"PYSPARK_SUBMIT_ARGS": submit_args},
        capture_output=True,
        check=True,
        timeout=240,
    )
