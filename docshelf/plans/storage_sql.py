"""DuckDB SQL reference queries for the storage jobs."""

from docshelf.plans.catalog_sql import CONTENT_COLUMNS, REVIEWS
from docshelf.plans.json_sql import string_at, whole_number_at
from docshelf.plans.storage import SPOT_CHECK_KEYS

_EMBEDDING = "$.vectorEmbeddingPolicy.vectorEmbeddings[0]"
_INDEX = "$.indexingPolicy.vectorIndexes[0]"

PROVISIONED_COLLECTIONS = f"""
    SELECT {string_at('spec', '$.id')} AS collection_name,
        {string_at('spec', '$.partitionKey.paths[0]')} AS partition_key_path,
        {string_at('spec', '$.conflictResolutionPolicy.conflictResolutionPath')} AS conflict_path,
        coalesce(spec ->> '$.indexingPolicy.excludedPaths[*].path', []) AS excluded_paths,
        {string_at('spec', _EMBEDDING + '.path')} AS vector_path,
        ({whole_number_at('spec', _EMBEDDING + '.dimensions')})::INT AS dimensions,
        {string_at('spec', _EMBEDDING + '.distanceFunction')} AS distance_function,
        {string_at('spec', _INDEX + '.type')} AS vector_index_type,
        ({whole_number_at('spec', _INDEX + '.quantizationByteSize')})::INT AS code_bytes
    FROM (SELECT spec_id, try_cast(spec_json AS JSON) AS spec FROM collection_specs)
    WHERE collection_name != '' AND partition_key_path IS NOT NULL
        AND json_array_length(spec, '$.partitionKey.paths') = 1
    QUALIFY row_number() OVER (PARTITION BY collection_name ORDER BY spec_id) = 1
"""

SCANNED_PARTITIONS = f"""
    SELECT category_name, id, {CONTENT_COLUMNS}, _ts, _etag
    FROM catalog_docs WHERE category_name IN {SPOT_CHECK_KEYS}
"""

CATALOG_BY_PRODUCT = """
    SELECT product_id, id, category_name, doc_type, _ts, _etag,
        count(*) OVER (PARTITION BY product_id, id) AS source_count
    FROM catalog_docs WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, id ORDER BY _ts DESC, _etag DESC, category_name)
"""

ENTITY_TABLES = """
    SELECT CASE doc_type WHEN 'product' THEN 'products' WHEN 'review' THEN 'reviews'
            ELSE 'others' END AS target_table,
        category_name, id, product_id,
        CASE WHEN target_table != 'reviews' THEN name END AS name,
        CASE WHEN target_table != 'reviews' THEN current_price END AS current_price,
        CASE WHEN target_table != 'products' THEN stars END AS stars
    FROM catalog_docs
"""

COLOCATED_ENTITIES = f"""
    SELECT category_name, id, 'product' AS doc_type, product_id, name, current_price,
        NULL::BIGINT AS stars, len(vectors)::INT AS vector_size
    FROM vector_docs
    UNION ALL
    SELECT category_name, id, doc_type, product_id, NULL, NULL, stars, NULL
    FROM {REVIEWS} ANTI JOIN vector_docs USING (category_name, id)
"""
