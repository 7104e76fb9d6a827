"""Validate the vector collection and keep it in sync with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.vectors import (
    cosine,
    is_valid_vector,
    vector_norm,
    vector_status,
)
from docshelf.operators.documents import of_type
from docshelf.operators.joins import join_lookup
from docshelf.operators.vector.embedding import Embedder, embed
from docshelf.policies import DIMENSIONS, VectorPolicy
from docshelf.schemas import DOCUMENT_KEY, PRODUCT, VECTOR

# Reconciliation findings that are resolved by re-embedding.
NEEDS_EMBEDDING = ("not_embedded", "invalid_vector", "text_differs")


def check_embeddings(documents: DataFrame, policy: VectorPolicy) -> DataFrame:
    """Add the embedding's ``status`` and ``dimensions``, and its ``vector_norm`` if it is 'ok'."""
    policy.require_supported()
    documents = documents.withColumn(policy.column, F.col(policy.column).cast(VECTOR))
    norm = vector_norm(policy.column, policy.dimensions)
    return documents.withColumn(
        "status", vector_status(policy.column, policy.dimensions)
    ).select(
        "*",
        F.array_size(policy.column).alias("dimensions"),
        F.when(F.col("status") == "ok", norm).alias("vector_norm"),
    )


def reconcile(
    catalog: DataFrame, embedded: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the first ``finding`` for each product that differs between the two collections.

    Vectors are validated during the scan, so they are never shuffled.
    """

    def build_comparison_exprs(prefix: str) -> list[str]:
        return [
            f"_ts AS {prefix}_ts",
            f"struct(name, description) AS {prefix}_text",
            f"struct(current_price, inventory) AS {prefix}_offer",
        ]

    products = of_type(catalog, PRODUCT).selectExpr(
        *DOCUMENT_KEY, *build_comparison_exprs("catalog")
    )
    embedded = embedded.withColumn("valid", is_valid_vector(dimensions=dimensions))
    embedded = embedded.selectExpr(
        *DOCUMENT_KEY, "valid", *build_comparison_exprs("vector")
    )
    finding_sql = """CASE
        WHEN vector_text IS NULL THEN 'not_embedded'
        WHEN catalog_text IS NULL THEN 'not_in_catalog'
        WHEN NOT valid THEN 'invalid_vector'
        WHEN catalog_text != vector_text THEN 'text_differs'
        WHEN catalog_offer != vector_offer THEN 'offer_differs' END AS finding"""
    return (
        products.join(embedded, list(DOCUMENT_KEY), "full")
        .selectExpr(*DOCUMENT_KEY, finding_sql, "catalog_ts", "vector_ts")
        .where("finding IS NOT NULL")
    )


def reembed_stale_products(
    catalog: DataFrame,
    embedded: DataFrame,
    embedder: Embedder,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return new versions of products whose vector is missing, invalid or based on stale text.

    Each row has the ``finding`` that triggered it, and a ``_ts`` later than the version it replaces.
    """
    findings = reconcile(catalog, embedded, dimensions)
    stale = findings.where(F.col("finding").isin(*NEEDS_EMBEDDING))
    products = of_type(catalog, PRODUCT).join(stale, list(DOCUMENT_KEY))
    new_version = {
        "_ts": F.expr("greatest(catalog_ts, vector_ts + 1)"),
        "_etag": F.expr("hex(xxhash64(_etag, vector_ts))"),
    }
    columns = [name for name in embedded.columns if name in catalog.columns]
    return embed(
        products.withColumns(new_version).select(*columns, "finding"),
        embedder,
        dimensions,
    )


def compute_embedding_drift(
    stored: DataFrame, changes: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return each change's ``similarity`` to the stored document, and whether the text changed."""
    text_sql = "struct(name, description)"
    baseline = stored.selectExpr(
        *DOCUMENT_KEY, "vectors AS stored_vectors", f"{text_sql} AS stored_text"
    )
    scored = join_lookup(changes, baseline, DOCUMENT_KEY).select(
        "change_id",
        *DOCUMENT_KEY,
        cosine("vectors", "stored_vectors", dimensions).alias("similarity"),
        F.expr(f"{text_sql} != stored_text AS text_changed"),
    )
    # Deduplicate redelivered changes last, once the two vector columns have been dropped.
    return scored.distinct()
