"""Jobs that process the catalog's query request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshelf.operators import request_log
from docshelf.operators.tokens import token_usage_by_caller, with_token_expiry
from docshelf.schemas import COMMON_FIELDS
from docshelf.session import work_folder
from docshelf.sources.parquet import read_input, report


def answer_top_product_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Answer all logged top-products requests in one batch and report rejected requests.

    Returns one row per request and ranked product. The limit defaults to five. Requests with a
    missing category or a negative limit are written to ``refused`` instead.
    """
    requests = request_log.top_product_calls(
        read_input(spark, data_dir, "query_requests")
    )
    out = out or work_folder(spark, "top-product-calls")
    report(
        requests.where("refusal IS NOT NULL"), f"{out}/refused", "calls were refused"
    )
    documents = read_input(spark, data_dir, "catalog_docs")
    output_columns = ["id", "name", "current_price"]
    products = documents.select("category_name", "doc_type", *output_columns)
    responses = request_log.answer_top_product_calls(requests, products)
    return responses.select("request_id", "price_rank", *output_columns)


def answer_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document matched by the logged product requests, with request and caller counts.

    Duplicate log entries count once. The result shows which documents are worth caching.
    """
    documents = read_input(spark, data_dir, "catalog_docs")
    projected = documents.select(*COMMON_FIELDS.names, "name", "stars", "review_text")
    return request_log.requested_documents(
        read_input(spark, data_dir, "query_requests"), projected
    )


def hot_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: products whose request share puts them at risk of throttling.

    Includes every product with at least 0.5% of product requests, and none with under 0.4%.
    """
    return request_log.hot_products(read_input(spark, data_dir, "query_requests"))


def token_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's access token expiry, or the reason it could not be parsed.

    Returns one row per request, with a ``status`` and ``expires_on`` in epoch seconds.
    """
    requests = with_token_expiry(read_input(spark, data_dir, "query_requests"))
    return requests.select("request_id", "status", "expires_on").distinct()


def expired_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the use of expired or unparseable access tokens by caller.

    Returns one row per caller, with anonymous requests grouped under null. A token counts as
    expired at or after its expiry second.
    """
    return token_usage_by_caller(read_input(spark, data_dir, "query_requests"))
