"""DuckDB SQL reference queries for the request log jobs."""

from docshelf.plans.catalog_sql import PRICE_DESC_ORDER, PRODUCTS

TOP_PRODUCT_RESPONSES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY {PRICE_DESC_ORDER}) AS place
        FROM {PRODUCTS})
    SELECT request_id, place::INT AS price_rank, id, name, current_price
    FROM (SELECT DISTINCT * FROM query_requests WHERE call_name = 'top_products')
    JOIN ranked USING (category_name)
    WHERE place <= coalesce(row_limit, 5)
"""

REQUESTED_DOCUMENTS = """
    SELECT category_name, id, doc_type, product_id, name, stars, review_text,
        request_count, caller_count
    FROM catalog_docs JOIN (
        SELECT category_name, product_id, count(DISTINCT request_id) AS request_count,
            count(DISTINCT caller_id) AS caller_count
        FROM query_requests WHERE call_name = 'product_reviews' GROUP BY ALL
    ) USING (category_name, product_id)
"""

_TOKENS = """
    pieces AS (SELECT DISTINCT *, string_split(bearer_token, '.')[2] AS piece FROM query_requests),
    decoded AS (
        SELECT *, translate(piece, '-_', '+/') || repeat('=', (4 - length(piece) % 4) % 4) padded,
            CASE WHEN regexp_full_match(piece, '[A-Za-z0-9_-]*=*')
                THEN try(decode(from_base64(padded))) END AS text
        FROM pieces),
    parsed AS (SELECT *, try_cast(text AS JSON) AS claims FROM decoded),
    tokens AS (
        SELECT *,
            CASE WHEN piece IS NULL THEN 'bad_format'
                WHEN json_type(claims) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
                WHEN coalesce(json_type(claims, '$.exp'), 'NULL') = 'NULL' THEN 'missing_exp'
                ELSE 'ok' END AS status,
            CASE WHEN json_type(claims, '$.exp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND try_cast(claims ->> '$.exp' AS DOUBLE) % 1 = 0
                THEN try_cast(claims ->> '$.exp' AS BIGINT) END AS expires_on
        FROM parsed)"""

TOKEN_EXPIRY = f"WITH {_TOKENS} SELECT request_id, status, expires_on FROM tokens"

EXPIRED_TOKEN_USAGE = f"""
    WITH {_TOKENS}
    SELECT caller_id, count(*) AS requests,
        count(*) FILTER (WHERE expires_on IS NULL) AS unreadable_requests,
        count(*) FILTER (WHERE sent_at >= expires_on) AS expired_requests,
        count(DISTINCT bearer_token) FILTER (WHERE sent_at >= expires_on) AS expired_tokens,
        max(sent_at) FILTER (WHERE sent_at >= expires_on) AS last_expired_at
    FROM (SELECT *, floor(epoch(requested_at))::BIGINT AS sent_at FROM tokens)
    GROUP BY caller_id
"""
