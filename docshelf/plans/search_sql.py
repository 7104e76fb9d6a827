"""Brute-force DuckDB SQL reference queries for the search jobs."""

from docshelf.plans.changes_sql import latest_versions_sql


def is_valid(vector: str) -> str:
    return f"""coalesce(len({vector}) = 1536
        AND len(list_filter({vector}, lambda x: isfinite(x))) = 1536
        AND len(list_filter({vector}, lambda x: x != 0)) > 0, false)"""


def valid_vectors_sql(source: str) -> str:
    """Build a subquery for rows with a valid vector, cast to double precision as ``v``."""
    cast_expr = "list_transform(vectors, lambda x: coalesce(x, 0)::DOUBLE)"
    return f"(SELECT * EXCLUDE (vectors), {cast_expr} AS v FROM {source} WHERE {is_valid('vectors')})"


def similarity(left: str, right: str) -> str:
    return f"round(list_cosine_similarity({left}, {right}), 6)"


_CODEBOOK = f"""(
    SELECT subspace, list(v[16 * subspace + 1:16 * subspace + 16] ORDER BY centroid_id) AS centroids
    FROM (SELECT *, unnest(range(96)) AS subspace FROM {valid_vectors_sql('starter_centroids')})
    GROUP BY subspace)"""


def encoded_vectors_sql(source: str, columns: str) -> str:
    """Build a subquery that quantizes the valid vectors in ``source``.

    It selects ``columns``, the ``codes``, and ``v``, the vector reconstructed from their centroids.
    """
    return f"""(
        WITH sliced AS (
            SELECT {columns}, unnest(range(96)) AS subspace, unnest(list_transform(range(96),
                lambda s: list_transform(v[16 * s + 1:16 * s + 16], lambda x: x / norm))) AS part
            FROM (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM {valid_vectors_sql(source)})),
        chosen AS (
            SELECT {columns}, subspace, list_position(gaps, list_min(gaps)) AS place,
                centroids[place] AS centroid
            FROM (SELECT *, list_transform(centroids, lambda c: list_distance(c, part)) AS gaps
                FROM sliced JOIN {_CODEBOOK} USING (subspace)))
        SELECT {columns}, list((place - 1)::INT ORDER BY subspace) AS codes,
            flatten(list(centroid ORDER BY subspace)) AS v
        FROM chosen GROUP BY ALL)"""


def _ranked(
    score_expr: str, documents: str, limit: int, join_condition: str = "true"
) -> str:
    return f"""(
        SELECT query_id, d.* EXCLUDE (v), {score_expr} AS score, (row_number() OVER (
            PARTITION BY query_id ORDER BY score DESC, d.id, d.category_name))::INT AS hit_rank
        FROM {valid_vectors_sql('vector_queries')} q JOIN {documents} d ON {join_condition}
        QUALIFY hit_rank <= {limit})"""


_HIT = "query_id, hit_rank, category_name, id"
_COSINE = similarity("q.v", "d.v")
_DOCUMENTS = valid_vectors_sql("vector_docs")
_CODES = encoded_vectors_sql("vector_docs", "category_name, id")
_WITHIN_FILTERS = """inventory > 0
    AND (q.category_name IS NULL OR q.category_name = d.category_name)
    AND (max_price IS NULL OR (current_price <= max_price AND NOT isnan(max_price)))"""
_WELL_REVIEWED = f"""(
    SELECT * FROM {_DOCUMENTS} JOIN (
        SELECT category_name, product_id, count(*) AS rating_count, avg(stars) AS mean_stars
        FROM catalog_docs WHERE doc_type = 'review' AND stars BETWEEN 1 AND 5
        GROUP BY ALL HAVING rating_count >= 3 AND mean_stars >= 4
    ) USING (category_name, product_id))"""

NEAREST = f"SELECT {_HIT}, score AS similarity FROM {_ranked(_COSINE, _DOCUMENTS, 10)}"

NEAREST_WITHIN_FILTERS = f"""
    SELECT {_HIT}, current_price, score AS similarity
    FROM {_ranked(_COSINE, _DOCUMENTS, 10, _WITHIN_FILTERS)}
"""

NEAREST_WELL_REVIEWED = f"""
    SELECT {_HIT}, name, score AS similarity, rating_count, mean_stars
    FROM {_ranked(_COSINE, _WELL_REVIEWED, 5)}
"""

SUBSTITUTES = f"""
    SELECT q.category_name, q.id, d.id AS substitute_id, {_COSINE} AS similarity
    FROM (SELECT * FROM {_DOCUMENTS} WHERE inventory <= 0) q
    LEFT JOIN (SELECT * FROM {_DOCUMENTS} WHERE inventory > 0) d USING (category_name)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY q.category_name, q.id ORDER BY similarity DESC, d.id)
"""

VECTOR_CODES = f"SELECT category_name, id, codes FROM {_CODES}"

CURRENT_VECTOR_CODES = f"""
    SELECT category_name, id, _etag, codes
    FROM {encoded_vectors_sql(latest_versions_sql('vector_docs', 'vector_changes'), 'category_name, id, _etag')}
"""

_CODE_SCORE = "round(list_dot_product(q.v, d.v) / sqrt(list_dot_product(q.v, q.v)), 6)"

QUANTIZED_SHORTLIST = f"SELECT {_HIT}, score FROM {_ranked(_CODE_SCORE, _CODES, 100)}"

QUANTIZED_RECALL = f"""
    SELECT query_id, shortlist_size,
        (count(*) FILTER (WHERE s.hit_rank <= shortlist_size))::INT AS found,
        found / count(*) AS recall
    FROM (SELECT *, unnest([10, 20, 50, 100]) AS shortlist_size FROM ({NEAREST}))
    LEFT JOIN ({QUANTIZED_SHORTLIST}) s USING (query_id, category_name, id)
    GROUP BY query_id, shortlist_size
"""
