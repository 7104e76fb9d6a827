"""Streaming jobs, backfilled from the stored upload and change logs.

Each log is replayed in several time ranges. Between ranges the stream stops and restarts from its
checkpoint, as a scheduled job would.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions.vectors import unpack_quantization_code
from docshelf.operators.indexes import PathIndex
from docshelf.operators.loading import loaded_documents, rejected_elements
from docshelf.operators.paths import by_column_names
from docshelf.operators.vector.quantize import Codebook
from docshelf.operators.versions import VERSION
from docshelf.operators.writes import insert_documents, with_change_id
from docshelf.policies import CATALOG
from docshelf.schemas import DOCUMENT_KEY
from docshelf.session import work_folder
from docshelf.sources.collection import Collection, Database
from docshelf.sources.parquet import read_input
from docshelf.streaming.batches import Job, replay
from docshelf.streaming.ingest import keep_loading_uploads, keep_merging
from docshelf.streaming.vectors import (
    open_code_table,
    keep_encoding,
    keep_matching,
    open_match_table,
)
from docshelf.streaming.views import ProductRatings, TopProducts
from docshelf.streaming.write_rates import keep_counting, open_rate_table


def _replay_writes(
    spark: SparkSession, data_dir: str, table_name: str, job: Job
) -> None:
    replay(
        read_input(spark, data_dir, table_name),
        "received_at",
        job,
        work_folder(spark, "replay"),
    )


def _create_catalog_collection(
    spark: SparkSession, data_dir: str, out: str, *columns: str
) -> Collection:
    """Store the catalog as a collection, optionally projected to key, ``columns`` and version."""
    documents = read_input(spark, data_dir, "catalog_docs")
    if columns:
        documents = documents.select(*DOCUMENT_KEY, *columns, *VERSION)
    return Database(spark, out).store(CATALOG, with_change_id(documents))


def stream_load_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest files as they arrive, and count stored documents and rejected duplicates per category.

    Each file is loaded into the schemaless collection it names, deduplicated by document key.
    """
    database = Database(spark, out or work_folder(spark, "stream-load"))
    job = partial(keep_loading_uploads, database=database)
    uploads = read_input(spark, data_dir, "load_files")
    replay(uploads, "landed_at", job, work_folder(spark, "replay"))
    duplicates = rejected_elements(database).where("reason = 'duplicate'")
    return (
        loaded_documents(database)
        .selectExpr("collection_name", "category_name", "true AS kept")
        .union(duplicates.selectExpr("collection_name", "partition_key", "false"))
        .groupBy("collection_name", "category_name")
        .agg(
            F.expr("count_if(kept) AS documents"),
            F.expr("count_if(NOT kept) AS duplicates"),
        )
    )


def stream_merge_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the change stream into the catalog, handling late and duplicate writes.

    Returns the final collection, with the ``change_id`` that wrote each document, if any.
    """
    collection = _create_catalog_collection(
        spark, data_dir, out or work_folder(spark, "stream-merge")
    )
    _replay_writes(
        spark, data_dir, "catalog_changes", partial(keep_merging, collection=collection)
    )
    output_columns = ["doc_type", "current_price", "inventory", "stars"]
    return collection.read().select(
        *DOCUMENT_KEY, *output_columns, *VERSION, "change_id"
    )


def stream_path_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Index every write by its property paths as it is merged into the catalog.

    The index follows the collection's stored policy and can be queried at any time. Returns the
    final index, with its paths mapped to the catalog's column names.
    """
    database = Database(spark, out or work_folder(spark, "stream-path-index"))
    documents = with_change_id(read_input(spark, data_dir, "catalog_docs"))
    collection = database.create(CATALOG, documents.schema, indexed=True)
    insert_documents(collection, documents)
    _replay_writes(
        spark, data_dir, "catalog_changes", partial(keep_merging, collection=collection)
    )
    return by_column_names(PathIndex(collection).read())


def stream_top_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the five most expensive products per category as prices change.

    When a product drops out of the top five, the next one replaces it even if it was never updated.
    """
    out = out or work_folder(spark, "stream-top-products")
    collection = _create_catalog_collection(
        spark, data_dir, out, "doc_type", "name", "current_price"
    )
    ranking = TopProducts(collection, f"{out}/top_products")
    job = partial(keep_merging, collection=collection, views=[ranking])
    _replay_writes(spark, data_dir, "catalog_changes", job)
    return ranking.read()


def stream_product_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each product's review count and mean rating as reviews are inserted and updated.

    A review whose product or document type changes is retracted from its previous aggregate.
    """
    out = out or work_folder(spark, "stream-ratings")
    collection = _create_catalog_collection(
        spark, data_dir, out, *ProductRatings.remembers
    )
    ratings = ProductRatings(collection, f"{out}/ratings")
    job = partial(keep_merging, collection=collection, views=[ratings])
    _replay_writes(spark, data_dir, "catalog_changes", job)
    return ratings.read()


def stream_partition_write_rate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count writes per category and hour, to detect hot partitions and lagging writers.

    Windows use event time, in UTC. A write is late if it took over an hour to arrive.
    """
    rates = open_rate_table(spark, out or work_folder(spark, "stream-write-rates"))
    _replay_writes(
        spark, data_dir, "catalog_changes", partial(keep_counting, rates=rates)
    )
    return rates.read()


def stream_vector_codes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Index embeddings as they are written, keeping the latest quantization code per document.

    The table starts empty. A document whose latest version has no valid vector has no code.
    """
    codes = open_code_table(spark, out or work_folder(spark, "stream-codes"))
    codebook = Codebook.from_vectors(read_input(spark, data_dir, "starter_centroids"))
    job = partial(keep_encoding, codes=codes, codebook=codebook)
    _replay_writes(spark, data_dir, "vector_changes", job)
    current_codes = codes.read().where("code IS NOT NULL")
    return current_codes.select(
        *DOCUMENT_KEY, "change_id", unpack_quantization_code().alias("codes")
    )


def stream_saved_search_matches(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    min_similarity: float = 0.45,
) -> DataFrame:
    """Match newly written embeddings against the saved searches, emitting each match once.

    Every write with a key and a valid vector is matched, even a stale one. Price caps are ignored.
    """
    matches = open_match_table(spark, out or work_folder(spark, "stream-matches"))
    searches = read_input(spark, data_dir, "vector_queries")
    job = partial(
        keep_matching, searches=searches, matches=matches, min_similarity=min_similarity
    )
    _replay_writes(spark, data_dir, "vector_changes", job)
    return matches.read()
