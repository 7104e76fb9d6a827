"""Jobs that process the schemaless document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from docshelf.operators import catalog, lookups, paths, schemaless
from docshelf.operators.documents import find
from docshelf.plans.catalog import FEATURED_CATEGORY
from docshelf.policies import VECTOR_CATALOG, PathPolicy
from docshelf.schemas import PRODUCT
from docshelf.session import run_concurrently, work_folder
from docshelf.sources.parquet import read_input, report, save

# Any of these documents may contain an embedding, so they are indexed like the vector collection.
INDEXING_POLICY = VECTOR_CATALOG.paths

SEARCHED_PROPERTIES = {
    "doc_type": ("/docType", StringType()),
    "product_id": ("/productId", StringType()),
    "current_price": ("/currentPrice", DoubleType()),
}
TYPED_PROPERTIES = {
    "name": ("/name", StringType()),
    "current_price": ("/currentPrice", DoubleType()),
    "inventory": ("/inventory", LongType()),
    "colour": ("/specs/colour", StringType()),
    "width_cm": ("/specs/size/widthCm", DoubleType()),
    "verified": ("/verified", BooleanType()),
}


def search_open_products(
    spark: SparkSession,
    data_dir: str,
    category: str = FEATURED_CATEGORY,
    limit: int = catalog.DEFAULT_LIMIT,
) -> DataFrame:
    """Return a category's most expensive products and all their reviews as full JSON documents.

    Each row includes the ``price_rank`` of its product. System properties are removed.
    """
    documents = find(
        read_input(spark, data_dir, "open_docs"), {"category_name": category}
    )
    documents = schemaless.extract_properties(documents, SEARCHED_PROPERTIES)
    top_products = catalog.top_products(documents, category, limit)
    matched = schemaless.without_system_properties(
        catalog.documents_of_products(documents, top_products)
    )
    return matched.selectExpr(
        "price_rank", "id", *SEARCHED_PROPERTIES, "body AS document"
    )


def find_open_documents(
    spark: SparkSession, data_dir: str, inventory: int = 0
) -> DataFrame:
    """Return the raw product documents with the given inventory (sold out by default).

    The inventory must be a JSON number: the string "0" doesn't match.
    """
    documents = read_input(spark, data_dir, "open_docs")
    return schemaless.find_by_paths(
        documents, {"/docType": PRODUCT, "/inventory": inventory}
    )


def strip_system_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove system properties from every document for external use.

    Only top-level properties that start with an underscore are dropped. All other properties keep
    their value and type.
    """
    documents = read_input(spark, data_dir, "open_docs")
    return schemaless.without_system_properties(documents).withColumnRenamed(
        "body", "document"
    )


def extract_typed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed columns by property path, with the reason for any missing price.

    ``price_state`` distinguishes an absent price, a JSON null and a type mismatch.
    """
    documents = read_input(spark, data_dir, "open_docs")
    state_columns = {"price_state": "current_price"}
    return schemaless.extract_properties(
        documents, TYPED_PROPERTIES, state_columns
    ).drop("body")


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity type's properties and JSON types from the data.

    Returns one row per entity type, path and JSON type, at any depth. Multiple rows for a path
    indicate a conflict that a typed schema would have to reconcile.
    """
    return paths.observed_schema(read_input(spark, data_dir, "open_docs"))


def partition_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values each top-level property has, to choose a partition key.

    ``documents`` is exact and ``distinct_values`` an estimate, usually within 2%.
    """
    return schemaless.property_cardinalities(read_input(spark, data_dir, "open_docs"))


def path_index_build(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: PathPolicy = INDEXING_POLICY,
) -> DataFrame:
    """Build and write the path index according to the indexing policy.

    Returns one row per scalar, with its value in the column for its type. Array elements share a
    path. Each file is sorted by path and value to enable data skipping during lookups.
    """
    index = paths.flatten_bodies(read_input(spark, data_dir, "open_docs"), policy)
    index = index.sortWithinPartitions(*paths.VALUE_FIELDS.names)
    return save(index, out or work_folder(spark, "path-index"))


def lookup_any_probe(
    spark: SparkSession, data_dir: str, out: str | None = None, index: str | None = None
) -> DataFrame:
    """Return the documents that match any probe, each with its number of matching lookups.

    Numbers compare by value, so 5 equals 5.0. Probes on unindexed paths are written to ``refused``.
    ``index`` is the output path of :func:`path_index_build`; if omitted, the index is built first.
    """
    return lookups.match_any(*_load_paths_and_probes(spark, data_dir, out, index))


def lookup_all_conditions(
    spark: SparkSession, data_dir: str, out: str | None = None, index: str | None = None
) -> DataFrame:
    """For each lookup, count the documents that match all of its probes.

    ``first_id`` is the smallest matching id. A lookup with any incomplete or rejected probe
    matches no documents. See :func:`lookup_any_probe` for ``index``.
    """
    return lookups.match_all(*_load_paths_and_probes(spark, data_dir, out, index))


def _load_paths_and_probes(
    spark: SparkSession, data_dir: str, out: str | None, index: str | None
) -> tuple[DataFrame, DataFrame]:
    """Load the path index and the probes, and report any probes on unindexed paths."""
    probes = read_input(spark, data_dir, "path_probes")
    out = out or work_folder(spark, "lookups")
    unindexed_probes = lookups.find_unindexed_probes(probes, INDEXING_POLICY)

    def load_or_build_index() -> DataFrame:
        if index is not None:
            return spark.read.parquet(index)
        return path_index_build(spark, data_dir, f"{out}/index")

    path_index, _ = run_concurrently(
        spark,
        load_or_build_index,
        lambda: report(unindexed_probes, f"{out}/refused", "probes were refused"),
    )
    return path_index, probes
