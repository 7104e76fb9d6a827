"""Jobs that validate, refresh and train models on product embeddings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docshelf.operators.vector import classify, upkeep
from docshelf.operators.vector.clustering import cluster
from docshelf.operators.vector.embedding import (
    Embedder,
    LinearEmbedder,
    WordVectorEmbedder,
)
from docshelf.operators.vector.neighbours import NeighbourSearch
from docshelf.operators.vector.variants import find_variant_groups
from docshelf.policies import VECTOR_CATALOG
from docshelf.schemas import DOCUMENT_KEY
from docshelf.session import run_concurrently, work_folder
from docshelf.sources.collection import Database
from docshelf.sources.folder import Folder
from docshelf.sources.parquet import read_input, report, save

log = logging.getLogger(__name__)


def validate_embeddings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate embeddings against the collection's policy and quarantine the invalid ones.

    Returns one row per document, with a ``status`` of 'ok' or the first validation error.
    """
    documents = read_input(spark, data_dir, "vector_docs")
    validated = upkeep.check_embeddings(documents, VECTOR_CATALOG.vectors)
    invalid = validated.where("status != 'ok'").select(*documents.columns, "status")
    report(
        invalid,
        out or work_folder(spark, "faulty-embeddings"),
        "embeddings break the policy",
    )
    return validated.select(*DOCUMENT_KEY, "status", "dimensions", "vector_norm")


def reconcile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that need to be embedded, updated or removed in the vector collection.

    Returns one row per product that differs between the two collections, with the most severe
    ``finding`` and each side's last write timestamp.
    """
    catalog = read_input(spark, data_dir, "catalog_docs")
    return upkeep.reconcile(catalog, read_input(spark, data_dir, "vector_docs"))


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each incoming embedding and the stored one.

    Returns one row per change to a stored document. A low ``similarity`` with unchanged text
    suggests a different model or a bad write.
    """
    stored = read_input(spark, data_dir, "vector_docs")
    return upkeep.compute_embedding_drift(
        stored, read_input(spark, data_dir, "vector_changes")
    )


def embed_products(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed products whose vector is missing, invalid or stale, and upsert the new vectors.

    ``embedder`` defaults to the word vectors in ``embedding_model``, falling back to a linear model
    fitted to the collection's own texts and vectors. ``embedded_by`` holds the model name for new
    vectors and is null for the rest.
    """
    catalog = read_input(spark, data_dir, "catalog_docs")
    vector_docs = read_input(spark, data_dir, "vector_docs")
    database = Database(spark, out or work_folder(spark, "embedding"))
    initial_docs = vector_docs.withColumn("embedded_by", F.lit(None).cast("string"))
    collection, model = run_concurrently(
        spark,
        lambda: database.store(VECTOR_CATALOG, initial_docs),
        lambda: embedder or _default_embedder(spark, data_dir),
    )
    reembedded = upkeep.reembed_stale_products(catalog, collection.read(), model)
    written = collection.read_write(collection.upsert(reembedded), reembedded.schema)
    return written.select(
        *DOCUMENT_KEY, "finding", "name", "_ts", "embedded_by", "vectors"
    )


def _default_embedder(spark: SparkSession, data_dir: str) -> Embedder:
    if Folder(spark, data_dir).exists("embedding_model.parquet"):
        if model := WordVectorEmbedder.load(
            read_input(spark, data_dir, "embedding_model")
        ):
            return model
    return LinearEmbedder.fit(read_input(spark, data_dir, "vector_docs"))


def similar_products(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = 5
) -> DataFrame:
    """Write each product's approximate nearest neighbours across the whole collection.

    Recall is roughly 90% or better. Similarity scores are exact cosine similarities.
    """
    neighbours = NeighbourSearch(limit).run(read_input(spark, data_dir, "vector_docs"))
    return save(neighbours, out or work_folder(spark, "neighbours"))


def product_variant_groups(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.95
) -> DataFrame:
    """Group product variants within each category so that listings can be deduplicated.

    Groups are the connected components formed by pairs that meet ``min_similarity``. Each product
    is returned with its group's smallest id and its group's size.
    """
    return find_variant_groups(
        read_input(spark, data_dir, "vector_docs"), min_similarity
    )


def cluster_products(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    themes: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Group products from all categories into ``themes`` clusters and write the centroids.

    Returns one row per product, with its ``cluster_no`` and distance to that cluster's centroid.
    """
    documents = read_input(spark, data_dir, "vector_docs").select(
        *DOCUMENT_KEY, "vectors"
    )
    clustering = cluster(documents, themes, seed)
    save(clustering.centre_table(spark), out or work_folder(spark, "cluster-centres"))
    return clustering.assign(documents)


def suggest_category(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a category classifier on the embeddings and flag likely miscategorized products.

    Each product is scored as if held out from training. Review mismatches with a high
    ``confidence`` first. The model is saved under ``model``.
    """
    out = out or work_folder(spark, "categories")
    documents = read_input(spark, data_dir, "vector_docs")
    model = save(classify.train_category_model(documents), f"{out}/model")
    metrics = Observation()
    suggestions = classify.suggest_categories(documents, model, trained_on=True)
    suggestions = suggestions.observe(
        metrics, F.expr("coalesce(avg(INT(agrees)), 0) AS share")
    )
    suggestions = save(suggestions, f"{out}/suggestions")
    log.info(
        "%.1f%% of the products are filed as the model suggests",
        100 * metrics.get["share"],
    )
    return suggestions
