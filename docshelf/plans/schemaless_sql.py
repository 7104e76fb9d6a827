"""DuckDB SQL reference queries for the schemaless document jobs."""

from docshelf.plans.json_sql import (
    boolean_at,
    number_at,
    string_at,
    type_name,
    whole_number_at,
)

_PARSED = "(SELECT *, try_cast(body AS JSON) AS doc FROM open_docs)"

SOLD_OUT_DOCUMENTS = f"""
    SELECT category_name, id, body FROM {_PARSED}
    WHERE {string_at('doc', '$.docType')} = 'product' AND {number_at('doc', '$.inventory')} = 0
"""

TYPED_PROPERTIES = f"""
    SELECT category_name, id, {string_at('doc', '$.name')} AS name,
        {number_at('doc', '$.currentPrice')} AS current_price,
        {whole_number_at('doc', '$.inventory')} AS inventory,
        {string_at('doc', '$.specs.colour')} AS colour,
        {number_at('doc', '$.specs.size.widthCm')} AS width_cm,
        {boolean_at('doc', '$.verified')} AS verified,
        CASE WHEN current_price IS NOT NULL THEN 'ok'
            WHEN json_type(doc, '$.currentPrice') IS NULL THEN 'missing'
            WHEN json_type(doc, '$.currentPrice') = 'NULL' THEN 'null'
            ELSE 'wrong_type' END AS price_state
    FROM {_PARSED}
"""

_NODES = f"""
    RECURSIVE nodes (category_name, id, doc_type, property_path, node) AS (
        SELECT category_name, id, {string_at('doc', '$.docType')}, '', doc
        FROM {_PARSED} WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT n.category_name, n.id, n.doc_type, n.property_path || CASE
                WHEN starts_with(child.fullkey, '$[') THEN '/[]'
                WHEN regexp_full_match(child.key, '[A-Za-z0-9_]+') THEN '/' || child.key
                ELSE '/"' || child.key || '"' END,
            child.value
        FROM (SELECT * FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')) n,
            json_each(n.node) child)"""

OBSERVED_SCHEMA = f"""
    WITH {_NODES}
    SELECT doc_type, property_path, {type_name('node')} AS json_type,
        count(DISTINCT (category_name, id)) AS documents, count(*) AS occurrences
    FROM nodes WHERE property_path != '' GROUP BY 1, 2, 3
"""

_INDEXED = f"""{_NODES},
    indexed AS (
        SELECT category_name, id, property_path, {type_name('node')} AS value_type,
            {string_at('node', '$')} AS string_value,
            {number_at('node', '$')} AS number_value,
            {boolean_at('node', '$')} AS boolean_value
        FROM nodes
        WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
            AND property_path NOT IN ('/_etag', '/vectors')
            AND NOT starts_with(property_path, '/vectors/'))"""

PATH_INDEX = f"WITH {_INDEXED} SELECT * FROM indexed"

_MATCHES = f"""{_INDEXED},
    probes AS MATERIALIZED (SELECT *, row_number() OVER () AS probe_no FROM path_probes),
    matches AS (
        SELECT DISTINCT lookup_id, probe_no, category_name, id
        FROM probes JOIN indexed USING (property_path, value_type)
        WHERE coalesce(string_value, (number_value + 0)::VARCHAR, boolean_value::VARCHAR, '')
            = CASE probes.value_type WHEN 'null' THEN ''
                WHEN 'number' THEN (try_cast(value_text AS DOUBLE) + 0)::VARCHAR
                ELSE value_text END)"""

DOCUMENTS_MATCHING_ANY_PROBE = f"""
    WITH {_MATCHES}
    SELECT category_name, id, count(DISTINCT lookup_id) AS lookups FROM matches GROUP BY ALL
"""

LOOKUPS_WITH_ALL_CONDITIONS_MET = f"""
    WITH {_MATCHES}
    SELECT lookup_id, count(id) AS documents, min(id) AS first_id
    FROM (SELECT lookup_id, count(*) AS conditions FROM probes GROUP BY ALL)
    LEFT JOIN (
        SELECT lookup_id, category_name, id, count(*) AS conditions FROM matches GROUP BY ALL
    ) USING (lookup_id, conditions)
    GROUP BY lookup_id
"""
