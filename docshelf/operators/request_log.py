"""Batch evaluation and analysis of logged calls to the catalog's two queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import all_not_null
from docshelf.operators.catalog import DEFAULT_LIMIT, top_products_by_category
from docshelf.operators.joins import join_lookup
from docshelf.operators.ranking import GROUP_LIMIT_SETTING
from docshelf.schemas import PRODUCT_JOIN_KEY

TOP_PRODUCTS_CALL = "top_products"
PRODUCT_REVIEWS_CALL = "product_reviews"

# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
MAX_TRACKED_PRODUCTS = 10_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
SKETCH_GROUPS = 256


def top_product_calls(requests: DataFrame) -> DataFrame:
    """Return distinct top-products calls with their effective limit and ``refusal`` if invalid."""
    rejection_reason = """CASE
        WHEN category_name IS NULL THEN 'no_category'
        WHEN row_limit < 0 THEN 'negative_limit' END AS refusal"""
    limit = f"coalesce(row_limit, {DEFAULT_LIMIT}) AS row_limit"
    calls = requests.where(F.col("call_name") == TOP_PRODUCTS_CALL)
    return calls.selectExpr(
        "request_id", "category_name", limit, rejection_reason
    ).distinct()


def answer_top_product_calls(calls: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ranked products for each valid call from :func:`top_product_calls`.

    Each category is ranked once. Only categories requested with a large limit are fully sorted;
    the rest are limited before the shuffle. Calls are joined to ranks on buckets that double in
    size, so a call for 5 products is compared with at most 7, however long the ranking is.
    """
    calls = calls.where("refusal IS NULL AND row_limit > 0").drop("refusal")
    is_large = F.col("row_limit") >= int(
        calls.sparkSession.conf.get(GROUP_LIMIT_SETTING)
    )
    max_limits = F.max(F.when(~is_large, F.col("row_limit"))), F.max(
        F.when(is_large, F.col("row_limit"))
    )
    small_limit, large_limit = calls.agg(*max_limits).first()
    ranked = top_products_by_category(documents, small_limit or 0)
    if large_limit:
        full_sort_categories = calls.where(is_large).select("category_name").distinct()
        full_sort_docs = join_lookup(
            documents, full_sort_categories, ["category_name"], "left_semi"
        )
        ranked = join_lookup(
            ranked, full_sort_categories, ["category_name"], "left_anti"
        )
        ranked = ranked.unionByName(
            top_products_by_category(full_sort_docs, large_limit)
        )
    ranked = ranked.withColumn("_tier", F.expr("length(bin(price_rank))"))
    calls = calls.withColumn(
        "_tier", F.expr("explode(sequence(1, length(bin(row_limit))))")
    )
    candidates = join_lookup(calls, ranked, ["category_name", "_tier"])
    return candidates.where("price_rank <= row_limit").drop("_tier", "row_limit")


def product_calls(requests: DataFrame) -> DataFrame:
    """Return the product-reviews calls with a non-null category and product."""
    return requests.where(
        (F.col("call_name") == PRODUCT_REVIEWS_CALL) & all_not_null(PRODUCT_JOIN_KEY)
    )


def requested_documents(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return documents requested by product calls, with ``request_count`` and ``caller_count``.

    Calls are aggregated per product before the join. Joining first would pair every call for a
    popular product with each of its reviews.
    """
    request_counts = (
        product_calls(requests)
        .select(*PRODUCT_JOIN_KEY, "request_id", "caller_id")
        .distinct()
        .groupBy(*PRODUCT_JOIN_KEY)
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("caller_id").alias("caller_count"),
        )
    )
    return join_lookup(documents, request_counts, PRODUCT_JOIN_KEY)


def hot_products(requests: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the products whose estimated share of all product calls is at least ``min_share``.

    Fixed-size sketches are built in a single pass, so individual calls are never shuffled.
    """
    sketches = (
        product_calls(requests)
        .selectExpr(
            f"spark_partition_id() % {SKETCH_GROUPS} AS sketch_group",
            "to_json(array(category_name, product_id)) AS product",
        )
        .groupBy("sketch_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product, {MAX_TRACKED_PRODUCTS}) AS sketch"
            ),
            F.count("*").alias("calls"),
        )
    )
    # Group by a constant so that an empty log, which has no sketches to merge, yields no row.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS}) AS sketch"),
        F.sum("calls").alias("total_requests"),
    )
    max_candidates = min(2 * math.ceil(1 / min_share), MAX_TRACKED_PRODUCTS)
    estimates = f"inline(approx_top_k_estimate(sketch, {max_candidates}))"
    return (
        merged.selectExpr(
            f"{estimates} AS (product, estimated_requests)", "total_requests"
        )
        .where(F.col("estimated_requests") >= F.col("total_requests") * min_share)
        .withColumn("product", F.from_json("product", "ARRAY<STRING>"))
        .selectExpr(
            "product[0] AS category_name",
            "product[1] AS product_id",
            "estimated_requests",
            "total_requests",
        )
    )
