"""Queries and reports on the mixed collection of products and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshelf.operators import catalog
from docshelf.operators.documents import query
from docshelf.operators.partitioning import partition_sizes
from docshelf.policies import CollectionSpec
from docshelf.schemas import PRODUCT, PRODUCT_FIELDS
from docshelf.session import work_folder
from docshelf.sources.collection import Database
from docshelf.sources.parquet import read_input, save

# The catalog's largest category and its most reviewed product.
FEATURED_CATEGORY = "Workshop, Drills"
FEATURED_PRODUCT = "5d1c0a7e-3b52-4f6a-9c18-e2b74a90d6f3"

STOCK_LEVEL_QUERY = """
    SELECT category_name, id, product_id, name, current_price
    FROM {documents}
    WHERE doc_type = :doc_type AND inventory = :inventory
"""


def search_top_products(
    spark: SparkSession,
    data_dir: str,
    category: str = FEATURED_CATEGORY,
    limit: int = catalog.DEFAULT_LIMIT,
) -> DataFrame:
    """Return the most expensive products in a category.

    Ranks start at 1. Products without a valid price sort last, and ties are broken by id. A
    negative limit or a missing category raises ``ValueError``.
    """
    ranked = catalog.top_products(
        read_input(spark, data_dir, "catalog_docs"), category, limit
    )
    return ranked.select("price_rank", "category_name", *PRODUCT_FIELDS.names)


def product_with_reviews(
    spark: SparkSession,
    data_dir: str,
    category: str = FEATURED_CATEGORY,
    product_id: str = FEATURED_PRODUCT,
) -> DataFrame:
    """Return a product and all its reviews as full documents, without system properties.

    All documents matching the category and product id are returned regardless of type, so reviews
    are included even if the product no longer exists.
    """
    documents = read_input(spark, data_dir, "catalog_docs")
    return catalog.product_and_reviews(documents, category, product_id)


def find_across_partitions(
    spark: SparkSession, data_dir: str, inventory: int = 0
) -> DataFrame:
    """Find products in any category with the given stock level (sold out by default).

    Values are bound as named parameters, never interpolated into the SQL.
    """
    documents = read_input(spark, data_dir, "catalog_docs")
    return query(
        documents, STOCK_LEVEL_QUERY, {"doc_type": PRODUCT, "inventory": inventory}
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = catalog.DEFAULT_LIMIT
) -> DataFrame:
    """Return the most expensive products in each category.

    Uses the same ranking as :func:`search_top_products`, so a storefront can serve that query from
    this result.
    """
    ranked = catalog.top_products_by_category(
        read_input(spark, data_dir, "catalog_docs"), limit
    )
    return ranked.select("category_name", "price_rank", "id", *PRODUCT_FIELDS.names)


def sorted_price_listing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all products as one ranked price list, globally sorted across the output files.

    ``price_rank`` is consecutive from 1 across all categories. Ties are broken by id, then category.
    """
    listing = catalog.price_list(read_input(spark, data_dir, "catalog_docs"))
    return save(listing, out or work_folder(spark, "price-list"))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's price range and approximate quantiles, for price bands and filters.

    Only finite prices are included. The count, minimum and maximum are exact; each quantile is an
    observed price with a rank error of at most 0.1%.
    """
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return catalog.price_quantiles(
        read_input(spark, data_dir, "catalog_docs"), quantiles
    )


def category_inventory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts, stock and stock value by category, by department and overall.

    ``rollup_level`` identifies the aggregation level. Only positive stock is counted, and stock
    value includes only finite, positive prices.
    """
    return catalog.inventory_rollup(read_input(spark, data_dir, "catalog_docs"))


def product_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store one denormalized page per product, with its rating and latest reviews.

    Each page can then be served with a single read. Ratings outside 1 to 5 are excluded from the
    mean but included in the review count.
    """
    pages = catalog.build_pages(read_input(spark, data_dir, "catalog_docs"))
    database = Database(spark, out or work_folder(spark, "product-pages"))
    return database.store(
        CollectionSpec("product_pages", conflict_path=None), pages
    ).read()


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with no matching product in their partition, and locate that product.

    Product queries can't return these reviews with their product. ``reason`` indicates whether the
    product id is missing, unknown, or found in another category, given by ``product_category``.
    """
    return catalog.find_orphan_reviews(read_input(spark, data_dir, "catalog_docs"))


def price_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested price histories into a table of price periods.

    Returns one row per product and effective date, with the next effective date and the ratio to
    the previous price. Entries without a date or a finite price are ignored.
    """
    return catalog.price_periods(read_input(spark, data_dir, "catalog_docs"))


def price_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its product's price as of the review date.

    ``price_then`` is null if the product, the review date or an earlier price is unknown. For
    duplicate products, the document with the smallest id is used.
    """
    return catalog.reviews_with_price(read_input(spark, data_dir, "catalog_docs"))


def partition_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the partition key spreads the catalog, and what dominates each partition.

    One row per category. A large ``share`` marks a hot key; a large ``largest_product_docs`` means
    that partitioning by product would have one too.
    """
    documents = read_input(spark, data_dir, "catalog_docs")
    return partition_sizes(documents, ["name", "description", "review_text"])
