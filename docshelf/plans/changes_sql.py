"""DuckDB reference queries for the jobs that apply and audit writes."""

from docshelf.plans.catalog_sql import CONTENT_COLUMNS

HAS_KEY = "category_name IS NOT NULL AND id IS NOT NULL"
_LATEST_FIRST = "_ts DESC NULLS LAST, _etag DESC NULLS LAST, change_id DESC NULLS FIRST"


def latest_versions_sql(*tables: str) -> str:
    """Build a subquery that selects each document's latest version across ``tables``."""
    union_sql = " UNION ALL BY NAME ".join(f"SELECT * FROM {table}" for table in tables)
    return f"""(
        SELECT * FROM ({union_sql}) WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY category_name, id ORDER BY {_LATEST_FIRST}) = 1)"""


CURRENT_CATALOG = latest_versions_sql("catalog_docs", "catalog_changes")

LAST_WRITTEN_VERSIONS = f"""
    SELECT category_name, id, change_id, {CONTENT_COLUMNS}, _ts, _etag
    FROM {latest_versions_sql('catalog_changes')}
"""

INSERT_CONFLICTS = f"""
    SELECT change_id, category_name, id,
        CASE WHEN NOT ({HAS_KEY}) THEN 'missing_key'
            WHEN held THEN 'exists'
            WHEN count(*) OVER (PARTITION BY category_name, id) > 1 THEN 'repeated' END AS reason
    FROM (SELECT DISTINCT change_id, category_name, id FROM catalog_changes)
    LEFT JOIN (SELECT category_name, id, true AS held FROM catalog_docs) USING (category_name, id)
    QUALIFY reason IS NOT NULL
"""

CATALOG_AFTER_INSERTS = f"""
    SELECT category_name, id, doc_type, current_price, stars, change_id
    FROM (SELECT * FROM catalog_docs UNION ALL BY NAME SELECT * FROM catalog_changes)
    WHERE {HAS_KEY}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY category_name, id ORDER BY received_at NULLS FIRST, change_id)
"""

MERGED_CATALOG = f"""
    SELECT category_name, id, {CONTENT_COLUMNS}, _ts, _etag,
        CASE WHEN change_id IS NULL THEN 'unchanged' WHEN held THEN 'updated'
            ELSE 'inserted' END AS merge_action
    FROM {CURRENT_CATALOG}
    LEFT JOIN (SELECT category_name, id, true AS held FROM catalog_docs) USING (category_name, id)
"""

WRITE_OUTCOMES = f"""
    WITH versions AS (
        SELECT *, dense_rank() OVER (ORDER BY _ts NULLS FIRST, _etag NULLS FIRST) AS height
        FROM (
            SELECT category_name, id, _ts, _etag FROM catalog_docs
            UNION ALL BY NAME
            SELECT DISTINCT category_name, id, _ts, _etag, change_id, received_at, writer_region
            FROM catalog_changes)),
    met AS (
        SELECT *, max(height) OVER earlier AS met_height, max(_ts) OVER earlier AS met_ts
        FROM versions
        WINDOW earlier AS (
            PARTITION BY category_name, id ORDER BY received_at NULLS FIRST, change_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT change_id, writer_region,
        CASE WHEN NOT ({HAS_KEY}) THEN 'rejected' WHEN met_height IS NULL THEN 'created'
            WHEN height > met_height THEN 'replaced' WHEN height = met_height THEN 'repeat'
            ELSE 'lost' END AS outcome,
        CASE WHEN outcome = 'lost' THEN met_ts - _ts END AS seconds_behind
    FROM met WHERE change_id IS NOT NULL
"""

DOCUMENT_HISTORY = f"""
    WITH kept AS (
        SELECT * FROM (SELECT * FROM catalog_docs UNION ALL BY NAME SELECT * FROM catalog_changes)
        WHERE {HAS_KEY} AND _ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY category_name, id, _ts ORDER BY {_LATEST_FIRST}) = 1)
    SELECT category_name, id, _ts AS valid_from, lead(_ts) OVER timeline AS valid_to,
        (row_number() OVER timeline)::INT AS version_no, _etag, current_price, inventory, stars
    FROM kept
    WINDOW timeline AS (PARTITION BY category_name, id ORDER BY _ts)
"""

CATALOG_AS_OF = f"""
    WITH stored AS (FROM catalog_docs WHERE _ts <= epoch(TIMESTAMP '2025-07-07')),
    written AS (FROM catalog_changes WHERE _ts <= epoch(TIMESTAMP '2025-07-07'))
    SELECT category_name, id, {CONTENT_COLUMNS}, _ts, _etag, change_id
    FROM {latest_versions_sql('stored', 'written')}
"""

_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
    for name in CONTENT_COLUMNS.replace(",", " ").split()
)

CHANGED_PROPERTIES = f"""
    SELECT category_name, id, change_id,
        list_sort(list_filter([{_CHANGED_COLUMN_NAMES}], lambda n: n IS NOT NULL)) AS changed_columns
    FROM {CURRENT_CATALOG} w JOIN catalog_docs d USING (category_name, id)
    WHERE change_id IS NOT NULL
"""

_TEXT_COLUMNS = "category_name id doc_type product_id name description review_date review_text".split()
_NUMERIC_COLUMNS = "current_price inventory stars _ts".split()
_TOP_LEVEL_VALUES = " UNION ALL ".join(
    [
        f"SELECT category_name, id, '/{n}', {n}::VARCHAR, NULL FROM documents"
        for n in _TEXT_COLUMNS
    ]
    + [
        f"SELECT category_name, id, '/{n}', NULL, {n}::DOUBLE FROM documents"
        for n in _NUMERIC_COLUMNS
    ]
)

CURRENT_CATALOG_PATHS = f"""
    WITH documents AS {CURRENT_CATALOG},
    entries AS (SELECT category_name, id, unnest(price_history) AS entry FROM documents),
    leaves (category_name, id, property_path, string_value, number_value) AS (
        SELECT category_name, id, '/price_history/[]/since', entry.since::VARCHAR, NULL::DOUBLE
        FROM entries
        UNION ALL
        SELECT category_name, id, '/price_history/[]/price', NULL, entry.price FROM entries
        UNION ALL {_TOP_LEVEL_VALUES})
    SELECT * FROM leaves WHERE string_value IS NOT NULL OR isfinite(number_value)
"""
