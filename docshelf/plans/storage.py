"""Jobs that create, partition, restructure and export collections."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.operators import documents as typed
from docshelf.operators.joins import union_all
from docshelf.operators.partitioning import migrate, with_source_counts
from docshelf.plans.catalog import FEATURED_CATEGORY
from docshelf.policies import CATALOG, VECTOR_CATALOG, CollectionSpec
from docshelf.schemas import (
    COMMON_FIELDS,
    DOCUMENT_KEY,
    PRODUCT,
    PRODUCT_FIELDS,
    REVIEW,
    REVIEW_FIELDS,
)
from docshelf.session import cached, run_concurrently, work_folder
from docshelf.sources.collection import Database
from docshelf.sources.json_files import write_json_lines
from docshelf.sources.manifest import validate_declarations, provision
from docshelf.sources.parquet import read_input, report, save
from docshelf.sources.table import BUCKET, DEFAULT_BUCKETS

# Keys that storage must preserve: a hot key, a numeric string, path characters and an empty string.
SPOT_CHECK_KEYS = (FEATURED_CATEGORY, "007", "Outlet/Returns, 50%=off", "")


def provision_collections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the collections declared in the manifest and report invalid declarations.

    Uses the first valid declaration for each name and leaves existing collections unchanged.
    Returns each collection's stored policies. Each run adds a report under ``unusable``.
    """
    database = Database(spark, out or work_folder(spark, "provision"))
    with cached(
        validate_declarations(read_input(spark, data_dir, "collection_specs"))
    ) as declarations:
        invalid_declarations = declarations.where("problem IS NOT NULL").drop("spec")
        report_path = f"{database.path}/unusable/{uuid.uuid4().hex}"
        report(invalid_declarations, report_path, "declarations are unusable")
        provision(database, declarations)
    return database.describe().selectExpr(
        "name AS collection_name",
        "partition_key_path",
        "conflict_path",
        "paths.excluded AS excluded_paths",
        "vectors.path AS vector_path",
        "vectors.dimensions",
        "vectors.distance_function",
        "vector_index.kind AS vector_index_type",
        "vector_index.code_bytes",
    )


def partition_scan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the catalog, open it by name, and read a few partition keys from their buckets.

    The keys are ones that folder names would distort, so the result shows that they survive.
    """
    database = Database(spark, out or work_folder(spark, "partition-scan"))
    database.store(CATALOG, read_input(spark, data_dir, "catalog_docs"))
    collection = database.open(CATALOG.name)
    return union_all(collection.scan(key) for key in SPOT_CHECK_KEYS)


def hash_partition_layout(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Store the catalog in hash buckets and return each category's bucket assignment.

    Returns one row per category, read back from the bucket directories, with its document count
    and latest write timestamp.
    """
    database = Database(spark, out or work_folder(spark, "layout"))
    collection = database.store(
        CATALOG, read_input(spark, data_dir, "catalog_docs"), buckets
    )
    return (
        collection.read_with_buckets()
        .groupBy("category_name", F.col(BUCKET).alias("bucket"))
        .agg(F.count("*").alias("documents"), F.max("_ts").alias("newest_ts"))
    )


def change_partition_key(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy the catalog into a collection that is partitioned by product.

    ``source_count`` is the number of source documents that map to the same new key. The latest is
    kept and the rest are quarantined, as are documents without a product id.
    """
    documents = read_input(spark, data_dir, "catalog_docs")
    spec = CollectionSpec("catalog_by_product", "/productId", paths=CATALOG.paths)
    target = Database(spark, out or work_folder(spark, "migration")).create(
        spec, documents.schema
    )
    migrate(documents, target)
    output_columns = [
        "product_id",
        "id",
        "category_name",
        "doc_type",
        "_ts",
        "_etag",
        "source_count",
    ]
    return with_source_counts(target).select(*output_columns)


def split_by_entity_type(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the catalog as three tables: products, reviews and all other documents.

    Each table has only its entity type's columns. Returns every document with its target table.
    """
    out = out or work_folder(spark, "entities")
    columns_by_type = {PRODUCT: PRODUCT_FIELDS.names, REVIEW: REVIEW_FIELDS.names}
    tables = typed.split_by_type(
        read_input(spark, data_dir, "catalog_docs"), columns_by_type
    )
    table_names = {PRODUCT: "products", REVIEW: "reviews", None: "others"}

    def write_table(doc_type: str | None) -> DataFrame:
        saved = save(tables[doc_type], f"{out}/{table_names[doc_type]}")
        return saved.withColumn("target_table", F.lit(table_names[doc_type]))

    written = union_all(
        run_concurrently(
            spark, *(partial(write_table, doc_type) for doc_type in tables)
        )
    )
    return written.select(
        "target_table", *DOCUMENT_KEY, "product_id", "name", "current_price", "stars"
    )


def colocate_entities(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Colocate the products with embeddings and the catalog's reviews in one collection.

    A single-partition read then returns a product with its reviews. If a review and a product
    have the same document key, the product is kept.
    """
    reviews = typed.of_type(read_input(spark, data_dir, "catalog_docs"), REVIEW)
    entities = {
        PRODUCT: read_input(spark, data_dir, "vector_docs"),
        REVIEW: reviews.select(*COMMON_FIELDS.names, *REVIEW_FIELDS.names),
    }
    database = Database(spark, out or work_folder(spark, "colocated"))
    stored = database.store(VECTOR_CATALOG, typed.colocate(entities)).read()
    vector_size = F.array_size("vectors").alias("vector_size")
    return stored.select(
        *COMMON_FIELDS.names, "name", "current_price", "stars", vector_size
    )


def export_json_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the catalog as portable JSON Lines, without system properties.

    Property names are in camel case and null columns are omitted. Returns each line as
    ``document``, along with its property names.
    """
    documents = typed.without_system_columns(
        read_input(spark, data_dir, "catalog_docs")
    )
    lines = documents.select(typed.json_document(documents.schema).alias("body"))
    exported = write_json_lines(lines, out or work_folder(spark, "export"))
    return exported.selectExpr(
        "json_tuple(body, 'categoryName', 'id') AS (category_name, id)",
        "sort_array(json_object_keys(body)) AS property_names",
        "body AS document",
    )
