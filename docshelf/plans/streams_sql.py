"""DuckDB batch queries that compute the streaming jobs' final results from the full logs."""

from docshelf.plans.catalog_sql import PRICE_DESC_ORDER
from docshelf.plans.changes_sql import CURRENT_CATALOG, HAS_KEY, latest_versions_sql
from docshelf.plans.loading_sql import ELEMENTS
from docshelf.plans.search_sql import encoded_vectors_sql, similarity, valid_vectors_sql

LOADED_PER_CATEGORY = f"""
    WITH {ELEMENTS}
    SELECT collection_name, category_name, count(DISTINCT id) AS documents,
        count(*) - count(DISTINCT id) AS duplicates
    FROM elements WHERE {HAS_KEY} GROUP BY ALL
"""

CURRENT_DOCUMENTS = f"""
    SELECT category_name, id, doc_type, current_price, inventory, stars, _ts, _etag, change_id
    FROM {CURRENT_CATALOG}
"""

CURRENT_TOP_PRODUCTS = f"""
    SELECT category_name,
        (row_number() OVER (PARTITION BY category_name ORDER BY {PRICE_DESC_ORDER}))::INT price_rank,
        id, name, current_price
    FROM {CURRENT_CATALOG} WHERE doc_type = 'product'
    QUALIFY price_rank <= 5
"""

CURRENT_RATINGS = f"""
    SELECT category_name, product_id, count(*) AS review_count,
        count(*) FILTER (WHERE stars BETWEEN 1 AND 5) AS rating_count,
        avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars
    FROM {CURRENT_CATALOG} WHERE doc_type = 'review' AND product_id IS NOT NULL
    GROUP BY ALL
"""

HOURLY_WRITE_RATES = """
    SELECT category_name, _ts - (_ts % 3600 + 3600) % 3600 AS window_start, count(*) AS writes,
        count(*) FILTER (WHERE epoch_us(received_at) > (_ts::HUGEINT + 3600) * 1000000) late_writes
    FROM (SELECT DISTINCT change_id, category_name, _ts, received_at FROM catalog_changes)
    WHERE category_name IS NOT NULL AND _ts IS NOT NULL
    GROUP BY 1, 2
"""

CURRENT_CODES = f"""
    SELECT category_name, id, change_id, codes
    FROM {encoded_vectors_sql(latest_versions_sql('vector_changes'), 'category_name, id, change_id')}
"""

SAVED_SEARCH_MATCHES = f"""
    SELECT DISTINCT query_id, change_id, c.category_name, id, {similarity('q.v', 'c.v')} similarity
    FROM (SELECT * FROM {valid_vectors_sql('vector_changes')} WHERE {HAS_KEY}) c
    JOIN {valid_vectors_sql('vector_queries')} q ON coalesce(q.category_name = c.category_name, true)
    WHERE similarity >= 0.45
"""
