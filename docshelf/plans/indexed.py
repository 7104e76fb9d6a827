"""End-to-end jobs that provision, load and query a collection with all its policies applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.operators import loading, lookups, writes
from docshelf.operators.indexes import PathIndex, VectorIndex
from docshelf.policies import DIMENSIONS, SUBTREE_SUFFIX, VECTOR_CATALOG
from docshelf.schemas import DOCUMENT_KEY
from docshelf.session import run_concurrently, work_folder
from docshelf.sources.collection import Database
from docshelf.sources.manifest import validate_declarations, provision
from docshelf.sources.parquet import empty_dataframe, read_input, report

OPEN_CATALOG = "open_catalog"

_HITS_SCHEMA = """query_id BIGINT, hit_rank INT, category_name STRING, id STRING, change_id BIGINT,
    similarity DOUBLE"""
_COUNTS_SCHEMA = "lookup_id BIGINT, documents_before BIGINT, documents_after BIGINT"


def _provision_collection(
    database: Database, data_dir: str, name: str, condition: str
) -> bool:
    """Create a collection from its first category-partitioned spec that matches ``condition``."""
    specs = validate_declarations(
        read_input(database.spark, data_dir, "collection_specs")
    )
    has_category_key = (
        F.col("spec.partition_key_path") == VECTOR_CATALOG.partition_key_path
    )
    provision(
        database,
        specs.where((F.col("spec.name") == name) & has_category_key).where(condition),
    )
    return name in database.names()


def provision_load_merge_search(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = 10
) -> DataFrame:
    """Create the vector collection, insert, load and merge into it, and search its index.

    Each of the three writes indexes its own documents, so no training or encoding happens at search
    time. A hit's ``change_id`` is null unless a change wrote it. Returns an empty DataFrame if the
    manifest doesn't declare the collection.
    """
    database = Database(spark, out or work_folder(spark, "vector-shop"))
    name = VECTOR_CATALOG.name
    if not _provision_collection(
        database, data_dir, name, f"spec.vectors.dimensions = {DIMENSIONS}"
    ):
        return empty_dataframe(spark, _HITS_SCHEMA)
    uploads = read_input(spark, data_dir, "load_files").where(
        F.col("collection_name") == name
    )
    writes.insert_documents(
        database.open(name), read_input(spark, data_dir, "vector_docs")
    )
    loading.load(database.open(name), uploads, stamp=False)
    writes.merge(database.open(name), read_input(spark, data_dir, "vector_changes"))
    queries = read_input(spark, data_dir, "vector_queries").select(
        "query_id", "vectors"
    )
    hits = VectorIndex(database.open(name)).search(queries, limit)
    return hits.select("query_id", "hit_rank", *DOCUMENT_KEY, "change_id", "similarity")


def provision_load_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the schemaless collection and run index lookups before and after a load.

    Returns one row per lookup, with the number of documents matching all its probes before and
    after. Probes on unindexed paths are reported under ``refused``. Returns an empty DataFrame if
    the manifest doesn't declare the collection.
    """
    database = Database(spark, out or work_folder(spark, "open-shop"))
    indexes_all_paths = f"array_contains(spec.paths.included, '{SUBTREE_SUFFIX}')"
    if not _provision_collection(database, data_dir, OPEN_CATALOG, indexes_all_paths):
        return empty_dataframe(spark, _COUNTS_SCHEMA)
    index = PathIndex(database.open(OPEN_CATALOG))
    writes.insert_documents(
        database.open(OPEN_CATALOG), read_input(spark, data_dir, "open_docs")
    )
    # Reads are pinned to a snapshot, so the first lookups can run concurrently with the load.
    pre_load_snapshot = index.read()
    probes = read_input(spark, data_dir, "path_probes")

    def count_matches(paths: DataFrame, count_col: str) -> DataFrame:
        return lookups.match_all(paths, probes).selectExpr(
            "lookup_id", f"documents AS {count_col}"
        )

    def load_and_count_matches() -> DataFrame:
        loading.load(
            database.open(OPEN_CATALOG), read_input(spark, data_dir, "load_files")
        )
        return count_matches(index.read(), "documents_after")

    report_path = f"{database.path}/refused/{database.open(OPEN_CATALOG).version}"
    counts_before, counts_after, _ = run_concurrently(
        spark,
        lambda: count_matches(pre_load_snapshot, "documents_before"),
        load_and_count_matches,
        lambda: report(index.refused(probes), report_path, "probes were refused"),
    )
    return counts_before.join(counts_after, "lookup_id")
