"""Brute-force DuckDB reference queries for the embedding jobs."""

from docshelf.plans.catalog_sql import PRODUCTS
from docshelf.plans.search_sql import is_valid, similarity, valid_vectors_sql

_TEXT_DIFFERS = (
    "(a.name IS DISTINCT FROM b.name OR a.description IS DISTINCT FROM b.description)"
)

EMBEDDING_STATUS = f"""
    SELECT category_name, id,
        CASE WHEN vectors IS NULL THEN 'missing'
            WHEN len(vectors) != 1536 THEN 'wrong_dimension'
            WHEN len(list_filter(vectors, lambda x: isfinite(x))) != 1536 THEN 'non_finite'
            WHEN {is_valid('vectors')} THEN 'ok' ELSE 'zero_norm' END AS status,
        len(vectors)::INT AS dimensions,
        CASE WHEN {is_valid('vectors')}
            THEN sqrt(list_sum(list_transform(vectors, lambda x: x::DOUBLE ** 2))) END vector_norm
    FROM vector_docs
"""

COLLECTION_DIFFERENCES = f"""
    SELECT * FROM (
        SELECT category_name, id,
            CASE WHEN b.id IS NULL THEN 'not_embedded'
                WHEN a.id IS NULL THEN 'not_in_catalog'
                WHEN NOT {is_valid('vectors')} THEN 'invalid_vector'
                WHEN {_TEXT_DIFFERS} THEN 'text_differs'
                WHEN a.current_price IS DISTINCT FROM b.current_price
                    OR a.inventory IS DISTINCT FROM b.inventory THEN 'offer_differs' END AS finding,
            a._ts AS catalog_ts, b._ts AS vector_ts
        FROM {PRODUCTS} a FULL JOIN vector_docs b USING (category_name, id))
    WHERE finding IS NOT NULL
"""

EMBEDDING_DRIFT = f"""
    WITH scored AS (
        SELECT change_id, {similarity('a.v', 'b.v')} AS similarity
        FROM {valid_vectors_sql('vector_changes')} a
        JOIN {valid_vectors_sql('vector_docs')} b USING (category_name, id))
    SELECT DISTINCT change_id, category_name, id, similarity, {_TEXT_DIFFERS} AS text_changed
    FROM vector_changes a JOIN vector_docs b USING (category_name, id)
    LEFT JOIN scored USING (change_id)
"""

VARIANT_GROUPS = f"""
    WITH RECURSIVE products AS MATERIALIZED {valid_vectors_sql('vector_docs')},
    links AS MATERIALIZED (
        SELECT category_name, a.id, b.id AS partner
        FROM products a JOIN products b USING (category_name)
        WHERE {similarity('a.v', 'b.v')} >= 0.95),
    reached (category_name, id, partner) AS (
        SELECT category_name, id, id FROM products
        UNION
        SELECT r.category_name, r.id, l.partner
        FROM reached r JOIN links l ON l.category_name = r.category_name AND l.id = r.partner)
    SELECT *, count(*) OVER (PARTITION BY category_name, group_id) AS group_size
    FROM (SELECT category_name, id, min(partner) AS group_id FROM reached GROUP BY ALL)
"""
