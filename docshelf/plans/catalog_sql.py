"""DuckDB reference queries for the catalog jobs."""

from docshelf.plans.catalog import FEATURED_CATEGORY, FEATURED_PRODUCT

PRICE_DESC_ORDER = (
    "CASE WHEN NOT isnan(current_price) THEN current_price END DESC NULLS LAST, id"
)
PRODUCTS = "(SELECT * FROM catalog_docs WHERE doc_type = 'product')"
REVIEWS = "(SELECT * FROM catalog_docs WHERE doc_type = 'review')"
CONTENT_COLUMNS = """doc_type, product_id, name, description, current_price, inventory,
    price_history, stars, review_date, review_text"""

TOP_PRODUCTS_OF_CATEGORY = f"""
    SELECT (row_number() OVER (ORDER BY {PRICE_DESC_ORDER}))::INT AS price_rank,
        category_name, name, description, current_price, inventory, price_history
    FROM {PRODUCTS}
    WHERE category_name = '{FEATURED_CATEGORY}'
    QUALIFY price_rank <= 5
"""

PRODUCT_WITH_REVIEWS = f"""
    SELECT category_name, id, {CONTENT_COLUMNS}
    FROM catalog_docs
    WHERE category_name = '{FEATURED_CATEGORY}' AND product_id = '{FEATURED_PRODUCT}'
"""

SOLD_OUT_PRODUCTS = f"""
    SELECT category_name, id, product_id, name, current_price FROM {PRODUCTS} WHERE inventory = 0
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT category_name,
        (row_number() OVER (PARTITION BY category_name ORDER BY {PRICE_DESC_ORDER}))::INT price_rank,
        id, name, description, current_price, inventory, price_history
    FROM {PRODUCTS}
    QUALIFY price_rank <= 5
"""

PRICE_LIST = f"""
    SELECT row_number() OVER (ORDER BY {PRICE_DESC_ORDER}, category_name) AS price_rank,
        category_name, id, name, current_price
    FROM {PRODUCTS}
"""

INVENTORY_ROLLUP = f"""
    SELECT CASE grouping(department, category_name)
            WHEN 0 THEN 'category' WHEN 1 THEN 'department' ELSE 'total' END AS rollup_level,
        department, category_name,
        count(*) AS products,
        count(*) FILTER (WHERE inventory > 0) AS in_stock,
        coalesce(sum(inventory) FILTER (WHERE inventory > 0), 0)::BIGINT AS units,
        coalesce(sum(inventory * current_price) FILTER (
            WHERE inventory > 0 AND isfinite(current_price) AND current_price > 0), 0) stock_value
    FROM (SELECT *, split_part(category_name, ',', 1) AS department FROM {PRODUCTS})
    GROUP BY ROLLUP (department, category_name)
"""

PRODUCT_PAGES = f"""
    WITH summaries AS (
        SELECT category_name, product_id, count(*) AS reviews,
            avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars,
            list(struct_pack(id, stars, review_date)
                ORDER BY review_date DESC NULLS LAST, id)[1:5] AS newest
        FROM {REVIEWS} GROUP BY ALL)
    SELECT category_name, id, name, current_price, coalesce(reviews, 0) AS review_count,
        mean_stars, coalesce(newest, []) AS newest_reviews
    FROM {PRODUCTS} LEFT JOIN summaries USING (category_name, product_id)
"""

ORPHAN_REVIEWS = f"""
    WITH homes AS (
        SELECT product_id, min(category_name) AS product_category FROM {PRODUCTS} GROUP BY ALL)
    SELECT category_name, id, product_id,
        CASE WHEN product_id IS NULL THEN 'no_product_id'
            WHEN product_category IS NOT NULL THEN 'other_category'
            ELSE 'unknown_product' END AS reason,
        product_category
    FROM {REVIEWS} ANTI JOIN {PRODUCTS} USING (category_name, product_id)
    LEFT JOIN homes USING (product_id)
"""

_DATED_PRICES = f"""(
    SELECT category_name, id, entry.since AS since, arg_max(entry.price, place) AS price
    FROM (SELECT category_name, id, unnest(price_history) AS entry,
        generate_subscripts(price_history, 1) AS place FROM {PRODUCTS})
    WHERE entry.since IS NOT NULL AND isfinite(entry.price)
    GROUP BY ALL)"""

PRICE_PERIODS = f"""
    SELECT category_name, id, since, price,
        lead(since) OVER by_day AS next_since,
        lag(price) OVER by_day AS previous_price,
        price / nullif(lag(price) OVER by_day, 0) AS price_ratio
    FROM {_DATED_PRICES}
    WINDOW by_day AS (PARTITION BY category_name, id ORDER BY since)
"""

PRICE_AT_REVIEW = f"""
    WITH firsts AS (
        SELECT category_name, product_id, min(id) AS product_doc_id FROM {PRODUCTS} GROUP BY ALL)
    SELECT r.category_name, r.id, stars, review_date, product_doc_id,
        arg_max(price, since) AS price_then
    FROM {REVIEWS} r LEFT JOIN firsts USING (category_name, product_id)
    LEFT JOIN {_DATED_PRICES} p
        ON p.category_name = r.category_name AND p.id = product_doc_id AND since <= review_date
    GROUP BY ALL
"""

PARTITION_SIZES = """
    WITH largest AS (
        SELECT category_name, product_id AS largest_product_id, count(*) AS largest_product_docs
        FROM catalog_docs WHERE product_id IS NOT NULL GROUP BY 1, 2
        QUALIFY 1 = row_number() OVER (
            PARTITION BY category_name ORDER BY count(*) DESC, product_id))
    SELECT category_name, count(*) AS documents,
        count(*) / (SELECT count(*) FROM catalog_docs) AS share,
        sum(strlen(concat(name, description, review_text)))::BIGINT AS text_bytes,
        count(DISTINCT product_id) AS product_ids,
        largest_product_id, largest_product_docs
    FROM catalog_docs LEFT JOIN largest USING (category_name)
    GROUP BY category_name, largest_product_id, largest_product_docs
"""
