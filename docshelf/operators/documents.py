"""Filtering, projecting and reshaping typed documents."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from docshelf.functions.scalars import quoted
from docshelf.naming import property_name
from docshelf.operators.joins import union_all


def check_limit(limit: int) -> int:
    """Validate that ``limit`` is a non-negative integer and return it."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(
            f"the limit must be a whole number of at least 0, not {limit!r}"
        )
    return limit


def require_values(parameters: Mapping[str, Any]) -> None:
    """Raise ValueError if any parameter is None, since it would silently match nothing."""
    if missing := sorted(name for name, value in parameters.items() if value is None):
        raise ValueError(f"no value was given for {', '.join(missing)}")


def find(
    documents: DataFrame,
    where: Mapping[str, Any] | None = None,
    select: Sequence[str] | None = None,
    order_by: Sequence[str | Column] = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter documents by the equality conditions in ``where``, projecting ``select`` if given."""
    require_values(where or {})
    for name, value in (where or {}).items():
        documents = documents.where(F.col(name) == F.lit(value))
    if order_by:
        documents = documents.orderBy(*order_by)
    if limit is not None:
        documents = documents.limit(check_limit(limit))
    return documents if select is None else documents.select(*select)


def query(documents: DataFrame, sql: str, parameters: Mapping[str, Any]) -> DataFrame:
    """Run Spark SQL in which ``{documents}`` is the table and ``:name`` is a named parameter.

    Values are bound after the query is parsed, which prevents SQL injection.
    """
    require_values(parameters)
    template = re.sub(
        r"\{documents\}|([{}])", lambda m: m[0] * 2 if m[1] else m[0], sql
    )
    return documents.sparkSession.sql(
        template, args=dict(parameters), documents=documents
    )


def of_type(documents: DataFrame, doc_type: str) -> DataFrame:
    """Filter a mixed collection to a single ``doc_type``."""
    return find(documents, {"doc_type": doc_type})


def without_system_columns(documents: DataFrame) -> DataFrame:
    """Drop every column whose name starts with an underscore. Nested fields are preserved."""
    return documents.drop(*(name for name in documents.columns if name.startswith("_")))


def colocate(
    entities: Mapping[str, DataFrame], partition_key: str = "category_name"
) -> DataFrame:
    """Union entities with different schemas into one table, tagging each with its ``doc_type``.

    If several inputs contain the same (partition key, id), the first input takes precedence.
    """
    key_columns = [partition_key, "id"]
    parts, seen_keys = [], []
    for doc_type, df in entities.items():
        if missing := [name for name in key_columns if name not in df.columns]:
            raise ValueError(f"the {doc_type!r} input lacks the columns {missing}")
        part = df.withColumn("doc_type", F.lit(doc_type))
        parts.append(
            part.join(union_all(seen_keys), key_columns, "left_anti")
            if seen_keys
            else part
        )
        seen_keys.append(df.select(*key_columns))
    return union_all(parts)


def split_by_type(
    documents: DataFrame, columns_by_type: Mapping[str, Sequence[str]]
) -> dict[str | None, DataFrame]:
    """Return one table per ``doc_type`` in ``columns_by_type``, without the other types' columns.

    Documents of any other type keep all their columns and are returned under the key None.
    """
    type_columns = {name for names in columns_by_type.values() for name in names}
    tables: dict[str | None, DataFrame] = {
        doc_type: of_type(documents, doc_type).drop(*type_columns.difference(names))
        for doc_type, names in columns_by_type.items()
    }
    discriminator = F.col("doc_type")
    tables[None] = documents.where(
        discriminator.isNull() | ~discriminator.isin(*columns_by_type)
    )
    return tables


def json_document(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as one line of JSON with camelCase property names.

    Null fields are omitted, as are NaN and infinite values, which JSON can't represent.
    """
    options = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}
    return F.to_json(F.expr(_json_object("", schema)), options)


def _json_object(prefix: str, schema: StructType) -> str:
    fields = (
        f"{_json_value(prefix + quoted(field.name), field.dataType)}"
        f" AS {quoted(property_name(field.name))}"
        for field in schema
    )
    return f"struct({', '.join(fields)})"


def _json_value(value: str, data_type: DataType) -> str:
    if isinstance(data_type, DoubleType | FloatType):
        return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, _item -> {_json_value('_item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        return f"CASE WHEN {value} IS NOT NULL THEN {_json_object(value + '.', data_type)} END"
    return value
