"""DuckDB expressions that extract a JSON property only if it has the expected type."""


def string_at(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN ({value} ->> '{path}') END"


def boolean_at(value: str, path: str) -> str:
    return f"""CASE WHEN json_type({value}, '{path}') = 'BOOLEAN'
        THEN ({value} ->> '{path}') = 'true' END"""


def number_at(value: str, path: str) -> str:
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast({value} ->> '{path}' AS DOUBLE) END"""


def whole_number_at(value: str, path: str) -> str:
    return f"""CASE WHEN {number_at(value, path)} % 1 = 0
        THEN try_cast({value} ->> '{path}' AS BIGINT) END"""


def type_name(value: str) -> str:
    return f"""CASE json_type({value})
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""
