"""Queries over the mixed collection of products and their reviews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshelf.functions.products import (
    sorted_price_history,
    price_desc_order,
    department,
    price_as_of,
    rating,
)
from docshelf.functions.scalars import is_finite
from docshelf.operators.documents import (
    check_limit,
    find,
    of_type,
    without_system_columns,
)
from docshelf.operators.joins import join_lookup
from docshelf.operators.ranking import first_per_group, rank_all, top_per_group
from docshelf.schemas import DOCUMENT_KEY, PRODUCT, PRODUCT_JOIN_KEY, REVIEW

DEFAULT_LIMIT = 5
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def top_products(
    documents: DataFrame, category: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the ``limit`` most expensive products in a category, with their ``price_rank``.

    Each scan task keeps only its top ``limit`` rows, which avoids sorting the whole category.
    """
    filters = {"category_name": category, "doc_type": PRODUCT}
    top_rows = find(
        documents, filters, order_by=price_desc_order(), limit=check_limit(limit)
    )
    price_window = Window.partitionBy("category_name").orderBy(*price_desc_order())
    return top_rows.withColumn("price_rank", F.row_number().over(price_window))


def product_and_reviews(
    documents: DataFrame, category: str, product_id: str
) -> DataFrame:
    """Return all documents for one product, without system columns.

    A product and its reviews are colocated, so this needs only a filter, not a join.
    """
    filters = {"category_name": category, "product_id": product_id}
    return without_system_columns(find(documents, filters))


def documents_of_products(
    documents: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Return all documents that share a ranked product's join key, with its ``price_rank``.

    A product without a ``product_id`` matches only itself.
    """
    join_key = F.expr(
        "struct(product_id, CASE WHEN product_id IS NULL THEN id END AS id)"
    )
    product_ranks = ranked_products.select(
        "category_name", join_key.alias("_link"), "price_rank"
    )
    keyed_documents = documents.withColumn("_link", join_key)
    return join_lookup(keyed_documents, product_ranks, ["category_name", "_link"]).drop(
        "_link"
    )


def top_products_by_category(
    documents: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the ``limit`` most expensive products per category, with their ``price_rank``."""
    products = of_type(documents, PRODUCT)
    return top_per_group(
        products,
        ["category_name"],
        price_desc_order(),
        check_limit(limit),
        "price_rank",
    )


def price_list(documents: DataFrame) -> DataFrame:
    """Rank all products by descending price as ``price_rank``, partitioned in that order."""
    columns = [*DOCUMENT_KEY, "name", "current_price"]
    products = of_type(documents, PRODUCT).select(*columns)
    ranked = rank_all(products, [*price_desc_order(), "category_name"], "price_rank")
    return ranked.select("price_rank", *columns)


def price_quantiles(
    documents: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Summarize finite prices per category: count, min, max and the named approximate quantiles."""
    quantiles = F.percentile_approx(
        "current_price", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        of_type(documents, PRODUCT)
        .where(is_finite(F.col("current_price")))
        .groupBy("category_name")
        .agg(
            F.count("*").alias("products"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
            quantiles.alias("_quantiles"),
        )
        .withColumns(
            {name: F.col("_quantiles")[i] for i, name in enumerate(probabilities)}
        )
        .drop("_quantiles")
    )


def inventory_rollup(documents: DataFrame) -> DataFrame:
    """Aggregate product counts, stock and stock value per category, per department and in total.

    Documents are aggregated once, by category; higher levels are rolled up from those subtotals.
    """
    stock = F.when(F.col("inventory") > 0, F.col("inventory"))
    price = F.col("current_price")
    category_totals = (
        of_type(documents, PRODUCT)
        .groupBy("category_name")
        .agg(
            F.count("*").alias("products"),
            F.count(stock).alias("in_stock"),
            F.sum(stock).alias("units"),
            F.sum(F.when(is_finite(price) & (price > 0), stock * price)).alias(
                "stock_value"
            ),
        )
        .withColumn("department", department())
    )
    measures = ["products", "in_stock", "units", "stock_value"]
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    level = F.expr(
        "if(grouping(category_name) = 0, 'category', 'department') AS rollup_level"
    )
    grouping_sets = [["department", "category_name"], ["department"]]
    subtotals = category_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level, *sums
    )
    # Unlike a rollup, a global aggregate returns a row even for an empty catalog.
    grand_total = category_totals.agg(F.lit("total").alias("rollup_level"), *sums)
    all_levels = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select("rollup_level", "department", "category_name", *measures)


def linked_reviews(documents: DataFrame) -> DataFrame:
    """Return the reviews with a non-null ``product_id``."""
    return of_type(documents, REVIEW).where("product_id IS NOT NULL")


def product_ratings(documents: DataFrame) -> DataFrame:
    """Compute ``review_count``, ``rating_count`` and ``mean_stars`` per reviewed product."""
    return (
        linked_reviews(documents)
        .groupBy(*PRODUCT_JOIN_KEY)
        .agg(
            F.count("*").alias("review_count"),
            F.count(rating()).alias("rating_count"),
            F.avg(rating()).alias("mean_stars"),
        )
    )


def build_pages(documents: DataFrame, max_reviews: int = 5) -> DataFrame:
    """Build one nested document per product, with its rating and its latest reviews.

    Reviews are pre-aggregated and limited before the shuffle, so a product with millions of them
    doesn't cause task skew.
    """
    newest_first = [F.desc_nulls_last("review_date"), "id"]
    newest_reviews = (
        top_per_group(
            linked_reviews(documents),
            PRODUCT_JOIN_KEY,
            newest_first,
            max_reviews,
            "place",
        )
        .withColumn("review", F.struct("id", "stars", "review_date"))
        .groupBy(*PRODUCT_JOIN_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, review))).review AS newest_reviews"
            )
        )
    )
    summaries = product_ratings(documents).join(
        newest_reviews, list(PRODUCT_JOIN_KEY), "left"
    )
    return join_lookup(
        of_type(documents, PRODUCT), summaries, PRODUCT_JOIN_KEY, "left"
    ).selectExpr(
        *DOCUMENT_KEY,
        "name",
        "current_price",
        "coalesce(review_count, 0) AS review_count",
        "mean_stars",
        "coalesce(newest_reviews, array()) AS newest_reviews",
    )


def find_orphan_reviews(documents: DataFrame) -> DataFrame:
    """Find reviews not colocated with their product, with the reason and the product's category."""
    products = of_type(documents, PRODUCT).select(*PRODUCT_JOIN_KEY).distinct()
    product_categories = products.groupBy("product_id").agg(
        F.min("category_name").alias("product_category")
    )
    reviews = of_type(documents, REVIEW).select(*DOCUMENT_KEY, "product_id")
    orphans = join_lookup(reviews, products, PRODUCT_JOIN_KEY, "left_anti")
    reason = """CASE
        WHEN product_id IS NULL THEN 'no_product_id'
        WHEN product_category IS NULL THEN 'unknown_product'
        ELSE 'other_category' END AS reason"""
    with_category = join_lookup(orphans, product_categories, ["product_id"], "left")
    return with_category.selectExpr(
        *DOCUMENT_KEY, "product_id", reason, "product_category"
    )


def price_periods(documents: DataFrame) -> DataFrame:
    """Return one row per product and price effective date, with the ratio to the previous price.

    The price history is nested in each document, so it is sorted and compared without a shuffle.
    """
    last_of_each_day = (
        "filter(_all, (entry, no) -> NOT entry.since <=> get(_all, no + 1).since)"
    )
    periods = """inline(transform(_days, (entry, no) -> named_struct(
        'since', entry.since,
        'price', entry.price,
        'next_since', get(_days, no + 1).since,
        'previous_price', get(_days, no - 1).price)))"""
    return (
        of_type(documents, PRODUCT)
        .withColumn("_all", sorted_price_history())
        .withColumn("_days", F.expr(last_of_each_day))
        .selectExpr(*DOCUMENT_KEY, periods)
        .withColumn("price_ratio", F.try_divide("price", "previous_price"))
    )


def reviews_with_price(documents: DataFrame) -> DataFrame:
    """Return every review with its product's document id and the price as of the review date."""
    products = of_type(documents, PRODUCT).where("product_id IS NOT NULL")
    price_histories = first_per_group(products, PRODUCT_JOIN_KEY, ["id"]).select(
        *PRODUCT_JOIN_KEY,
        F.col("id").alias("product_doc_id"),
        sorted_price_history().alias("_prices"),
    )
    reviews = of_type(documents, REVIEW).select(
        *DOCUMENT_KEY, "product_id", "stars", "review_date"
    )
    return (
        join_lookup(reviews, price_histories, PRODUCT_JOIN_KEY, "left")
        .withColumn("price_then", price_as_of("_prices", "review_date"))
        .drop("product_id", "_prices")
    )
