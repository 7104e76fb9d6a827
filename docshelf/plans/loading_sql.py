"""DuckDB SQL reference queries for the loading jobs."""

from docshelf.plans.catalog import FEATURED_CATEGORY
from docshelf.plans.json_sql import number_at, string_at

ELEMENTS = f"""
    files AS (
        SELECT file_id, collection_name,
            CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS items
        FROM (SELECT *, try_cast(payload AS JSON) AS parsed FROM load_files)),
    elements AS (
        SELECT *, {string_at('element', '$.categoryName')} AS category_name,
            {string_at('element', '$.id')} AS id
        FROM (SELECT file_id, collection_name, unnest(items) AS element,
            (generate_subscripts(items, 1) - 1)::INT AS element_no FROM files))"""

_HAS_KEY = "category_name IS NOT NULL AND id IS NOT NULL"
_IS_FIRST = """1 = row_number() OVER (
    PARTITION BY collection_name, category_name, id ORDER BY file_id, element_no)"""
_VECTOR_MATCHES_POLICY = """(
    coalesce(json_type(element, '$.vectors'), 'NULL') = 'NULL'
    OR (json_array_length(element, '$.vectors') = 1536
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(element, '$.vectors[*]'))))"""

LOADED_DOCUMENT_SOURCES = f"""
    WITH {ELEMENTS}
    SELECT collection_name, category_name, id, file_id, element_no
    FROM elements WHERE {_HAS_KEY} QUALIFY {_IS_FIRST}
"""

LOADED_VECTOR_COLLECTION = f"""
    WITH {ELEMENTS}
    SELECT category_name, id, file_id, {string_at('element', '$.name')} AS name,
        {number_at('element', '$.currentPrice')} AS current_price,
        sqrt(list_sum(list_transform(element ->> '$.vectors[*]',
            lambda x: try_cast(x AS FLOAT)::DOUBLE ** 2))) AS vector_norm
    FROM elements WHERE collection_name = 'vector_catalog' AND {_HAS_KEY} AND {_VECTOR_MATCHES_POLICY}
    QUALIFY {_IS_FIRST}
"""

CATALOG_JSON_ROUND_TRIP = """
    SELECT category_name, id, doc_type, product_id, name, description,
        CASE WHEN isfinite(current_price) THEN current_price END AS current_price, inventory,
        list_transform(price_history, lambda e: CASE WHEN e IS NOT NULL THEN
            {since: e.since, price: CASE WHEN isfinite(e.price) THEN e.price END}
            END) AS price_history,
        stars, review_date, review_text
    FROM catalog_docs
"""

EXPORTED_TOP_PRODUCTS = f"""
    WITH {ELEMENTS},
    documents AS (
        SELECT id, {string_at('element', '$.docType')} AS doc_type,
            {string_at('element', '$.productId')} AS product_id,
            {number_at('element', '$.currentPrice')} AS price
        FROM elements
        WHERE collection_name = 'catalog' AND category_name = '{FEATURED_CATEGORY}' AND {_HAS_KEY}
        QUALIFY {_IS_FIRST}),
    best AS (
        SELECT *, (row_number() OVER (ORDER BY price DESC NULLS LAST, id))::INT AS price_rank
        FROM documents WHERE doc_type = 'product' QUALIFY price_rank <= 5)
    SELECT price_rank, d.id, d.doc_type, d.product_id
    FROM best b JOIN documents d ON d.product_id = b.product_id OR d.id = b.id
"""

LOAD_OUTCOMES = f"""
    WITH {ELEMENTS},
    checked AS (
        SELECT *, CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN id IS NULL THEN 'bad_id'
            WHEN category_name IS NULL THEN 'bad_partition_key'
            WHEN collection_name = 'vector_catalog' AND NOT {_VECTOR_MATCHES_POLICY} THEN 'bad_vector'
            END AS fault
        FROM elements),
    items AS (
        SELECT collection_name, file_id, fault AS outcome FROM checked WHERE fault IS NOT NULL
        UNION ALL
        SELECT collection_name, file_id, CASE WHEN {_IS_FIRST} THEN 'loaded' ELSE 'duplicate' END
        FROM checked WHERE fault IS NULL
        UNION ALL
        SELECT collection_name, file_id, 'unreadable_file' FROM files WHERE items IS NULL)
    SELECT collection_name, outcome, count(*) AS item_count, count(DISTINCT file_id) AS file_count
    FROM items GROUP BY ALL
"""

STRICT_LOAD_OUTCOMES = f"""
    WITH {ELEMENTS},
    errors AS (
        SELECT file_id, element_no, CASE WHEN NOT ({_HAS_KEY}) THEN 'invalid_document'
            WHEN element_no > min(element_no) OVER (PARTITION BY file_id, category_name, id)
            THEN 'conflict' END AS error
        FROM elements QUALIFY error IS NOT NULL)
    SELECT file_id, element_count, coalesce(min(element_no), element_count, 0)::BIGINT AS loaded,
        CASE WHEN element_count IS NULL THEN 'unreadable'
            ELSE coalesce(arg_min(error, element_no), 'complete') END AS outcome
    FROM (SELECT file_id, len(items) AS element_count FROM files) LEFT JOIN errors USING (file_id)
    GROUP BY file_id, element_count
"""
