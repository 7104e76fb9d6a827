"""Vector search jobs over product embeddings, using exact search or the quantized index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions.vectors import unpack_quantization_code
from docshelf.operators.catalog import product_ratings
from docshelf.operators.joins import join_lookup
from docshelf.operators.vector import quantize
from docshelf.operators.vector.quantize import Codebook
from docshelf.operators.vector.scoring import at_most_if_given, equal_if_given
from docshelf.operators.vector.search import Search, find_substitutes
from docshelf.operators.versions import select_effective_changes
from docshelf.operators.writes import refresh_derived
from docshelf.schemas import DOCUMENT_KEY, PRODUCT_JOIN_KEY
from docshelf.session import work_folder
from docshelf.sources.parquet import read_input, report, save
from docshelf.sources.table import Table

HIT_COLUMNS = ("query_id", "hit_rank", *DOCUMENT_KEY)
SHORTLIST_SIZES = (10, 20, 50, 100)
# Minimum rating count and mean rating for a product to qualify as well reviewed.
MIN_RATINGS = 3
MIN_MEAN_STARS = 4


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "vector_queries").select("query_id", "vectors")


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "vector_docs").select(*DOCUMENT_KEY, "vectors")


def _load_starter_codebook(spark: SparkSession, data_dir: str) -> Codebook:
    return Codebook.from_vectors(read_input(spark, data_dir, "starter_centroids"))


def nearest_exact(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each saved query's exact nearest neighbours across the whole collection.

    Query filters are ignored. Queries and products without a valid vector are skipped.
    """
    hits = Search(limit).run(
        _read_queries(spark, data_dir), _embeddings(spark, data_dir)
    )
    return hits.select(*HIT_COLUMNS, "similarity")


def nearest_filtered(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most similar in-stock products matching each query's category and maximum price.

    Filters apply before ranking, so a query returns ``limit`` hits whenever enough products match.
    """
    queries = read_input(spark, data_dir, "vector_queries")
    in_stock = read_input(spark, data_dir, "vector_docs").where("inventory > 0")
    filters = [
        equal_if_given("wanted_category", "category_name"),
        at_most_if_given("max_price", "current_price"),
    ]
    hits = Search(limit, filters=filters).run(
        queries.withColumnRenamed("category_name", "wanted_category"),
        in_stock.select(*DOCUMENT_KEY, "current_price", "vectors"),
    )
    return hits.select(*HIT_COLUMNS, "current_price", "similarity")


def semantic_search_with_ratings(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most similar well-reviewed products for each saved query.

    Ratings are aggregated from the catalog's reviews and returned with each hit.
    """
    ratings = product_ratings(read_input(spark, data_dir, "catalog_docs"))
    well_reviewed = ratings.where(
        f"rating_count >= {MIN_RATINGS} AND mean_stars >= {MIN_MEAN_STARS}"
    )
    candidates = join_lookup(
        read_input(spark, data_dir, "vector_docs"), well_reviewed, PRODUCT_JOIN_KEY
    )
    candidates = candidates.select(
        *DOCUMENT_KEY, "name", "rating_count", "mean_stars", "vectors"
    )
    hits = Search(limit).run(_read_queries(spark, data_dir), candidates)
    return hits.select(*HIT_COLUMNS, "name", "similarity", "rating_count", "mean_stars")


def in_stock_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar in-stock product in the same category for each sold-out product.

    Inventory of zero or less is sold out. The substitute is null if the category has no stock.
    """
    products = read_input(spark, data_dir, "vector_docs")
    return find_substitutes(
        products.where("inventory <= 0"), products.where("inventory > 0")
    )


def train_codebooks(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Train and save the product quantization codebook that compresses embeddings to 96 bytes.

    Returns one row per subspace and code, loadable with ``Codebook.from_table``. The centroids
    are deterministic for a given input and seed.
    """
    codebook = quantize.train_codebook(_embeddings(spark, data_dir), seed=seed)
    return save(codebook.to_table(spark), out or work_folder(spark, "codebook"))


def encode_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Encode embeddings with the starter codebook, write the codes and report invalid vectors.

    Each code is stored as 96 bytes and returned as an array of 96 integers.
    """
    out = out or work_folder(spark, "codes")
    encoded = quantize.encode(
        _embeddings(spark, data_dir), _load_starter_codebook(spark, data_dir)
    )
    codes = save(encoded, f"{out}/codes")
    report(
        codes.where("code IS NULL").drop("code"),
        f"{out}/not_encoded",
        "vectors are invalid",
    )
    return codes.where("code IS NOT NULL").select(
        *DOCUMENT_KEY, unpack_quantization_code().alias("codes")
    )


def vector_codes_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the code table, then refresh it incrementally by encoding only changed documents.

    A document's code is cleared if its new version has no valid vector.
    """
    documents = read_input(spark, data_dir, "vector_docs")
    changes = select_effective_changes(
        documents, read_input(spark, data_dir, "vector_changes")
    )
    columns = [*DOCUMENT_KEY, "_etag", "vectors"]
    encode = partial(quantize.encode, codebook=_load_starter_codebook(spark, data_dir))
    codes = encode(documents.select(*columns))
    index = Table.create(
        spark, out or work_folder(spark, "codes"), codes.schema, DOCUMENT_KEY
    )
    index.insert_new(codes)
    refresh_derived(index, changes.select(*columns), encode)
    current_codes = index.read().where("code IS NOT NULL")
    return current_codes.select(
        *DOCUMENT_KEY, "_etag", unpack_quantization_code().alias("codes")
    )


def quantized_shortlist(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = 100
) -> DataFrame:
    """Return each query's top candidates, ranked only by their codes under the starter codebook.

    ``score`` is the query's dot product with the document's centroids, not exact cosine similarity.
    """
    codebook = _load_starter_codebook(spark, data_dir)
    encoded = quantize.encode(_embeddings(spark, data_dir), codebook)
    codes = save(encoded, out or work_folder(spark, "codes"))
    hits = quantize.search_codes(_read_queries(spark, data_dir), codes, codebook, limit)
    return hits.select(*HIT_COLUMNS, F.col("similarity").alias("score"))


def quantized_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quantized search recall of each query's exact top ten at several shortlist sizes.

    The smallest size with acceptable ``recall`` is the cheapest to re-rank.
    """
    codebook = _load_starter_codebook(spark, data_dir)
    codes = quantize.encode(_embeddings(spark, data_dir), codebook)
    max_size = max(SHORTLIST_SIZES)
    approx_hits = quantize.search_codes(
        _read_queries(spark, data_dir), codes, codebook, max_size
    )
    return quantize.shortlist_recall(
        nearest_exact(spark, data_dir), approx_hits, SHORTLIST_SIZES
    )


def nearest_quantized(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = 10
) -> DataFrame:
    """Build and store the quantized index, search it, and re-rank each shortlist exactly.

    Cosine similarities are exact, but a few of the true nearest neighbours may be missed.
    """
    out = out or work_folder(spark, "vector-index")
    documents = _embeddings(spark, data_dir)
    queries = _read_queries(spark, data_dir)
    codebook = Codebook.from_table(train_codebooks(spark, data_dir, f"{out}/codebook"))
    codes = save(quantize.encode(documents, codebook), f"{out}/codes")
    hits = quantize.search_with_reranking(queries, codes, documents, codebook, limit)
    return hits.select(*HIT_COLUMNS, "similarity")
