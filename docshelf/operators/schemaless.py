"""Typed extraction, filtering, cleaning and profiling of documents stored as JSON in ``body``.

Names are case-sensitive, a missing property differs from a JSON null, and types are not coerced.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

from docshelf.functions import json_text
from docshelf.functions import json_values as J
from docshelf.functions.scalars import quoted
from docshelf.operators.documents import require_values

# 2 ** 14 HLL registers give a 0.8% standard error, and exact counts up to a few thousand values.
SKETCH_BITS = 14

_JSON_SCALARS = {
    str: StringType(),
    bool: BooleanType(),
    int: LongType(),
    float: DoubleType(),
}


def extract_properties(
    documents: DataFrame,
    properties: Mapping[str, tuple[str, DataType]],
    status_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a column for each entry in ``properties``, a mapping of column name to (path, type).

    A JSON type mismatch yields null. ``status_cols`` maps additional column names to keys of
    ``properties``; each reports that property's status: 'ok', 'missing', 'null' or 'wrong_type'.
    """
    variants = {name: J.at("_document", path) for name, (path, _) in properties.items()}
    columns = {
        name: J.as_type(variants[name], data_type)
        for name, (_, data_type) in properties.items()
    }
    for status_col, name in (status_cols or {}).items():
        columns[status_col] = f"""CASE
            WHEN {variants[name]} IS NULL THEN 'missing'
            WHEN is_variant_null({variants[name]}) THEN 'null'
            WHEN {columns[name]} IS NULL THEN 'wrong_type'
            ELSE 'ok' END"""
    return (
        J.with_parsed_json(documents, "body", "_document")
        .withColumns({name: F.expr(expr) for name, expr in columns.items()})
        .drop("_document")
    )


def find_by_paths(documents: DataFrame, filters: Mapping[str, Any]) -> DataFrame:
    """Return documents matching all ``filters``, which map paths to a string, number or boolean."""
    require_values(filters)
    conditions = {
        f"_wanted_{i}": condition for i, condition in enumerate(filters.items())
    }
    properties = {
        name: (path, _JSON_SCALARS[type(value)])
        for name, (path, value) in conditions.items()
    }
    documents = extract_properties(documents, properties)
    for name, (_, value) in conditions.items():
        documents = documents.where(F.col(name) == F.lit(value))
    return documents.drop(*conditions)


def without_system_properties(documents: DataFrame) -> DataFrame:
    """Remove the top-level properties that start with an underscore from each ``body``.

    Adds ``kept_names`` and ``removed_count``. Rows whose body isn't a JSON object are dropped.
    """
    other_cols = [quoted(name) for name in documents.columns if name != "body"]
    verbatim_body = f"coalesce({json_text.verbatim('body')}, _document)"
    return (
        J.with_parsed_json(documents, "body", "_document")
        .where(J.is_object("_document"))
        .withColumn("_all", F.expr(J.members(verbatim_body)))
        .withColumn(
            "_kept",
            F.expr("map_filter(_all, (name, value) -> NOT startswith(name, '_'))"),
        )
        .selectExpr(
            *other_cols,
            "sort_array(map_keys(_kept)) AS kept_names",
            "size(_all) - size(_kept) AS removed_count",
            f"{json_text.to_json_text('_kept')} AS body",
        )
    )


def describe_values(df: DataFrame, variant: str) -> DataFrame:
    """Add a variant's ``json_type`` and, for objects, ``property_count`` and ``null_count``."""
    return df.withColumn(
        "_values", F.expr(f"map_values({J.members(variant)})")
    ).selectExpr(
        *map(quoted, df.columns),
        f"{J.json_type(variant)} AS json_type",
        "array_size(_values) AS property_count",
        "array_size(filter(_values, value -> is_variant_null(value))) AS null_count",
    )


def property_cardinalities(documents: DataFrame) -> DataFrame:
    """Return the document count and approximate cardinality of each top-level scalar property.

    A good partition key is present in every document and has high cardinality. Values are counted
    with mergeable HyperLogLog sketches, so shuffle size doesn't grow with the number of documents.
    """
    # Adding zero normalizes -0.0 to 0.0. The type prefixes keep 5, "5" and true distinct.
    tagged_value = f"""coalesce(
        's' || {J.as_string('value')},
        'n' || CAST({J.as_double('value')} + 0D AS STRING),
        'b' || CAST({J.as_boolean('value')} AS STRING))"""
    return (
        J.with_parsed_json(documents.select("body"), "body", "_document")
        .selectExpr(f"explode({J.members('_document')}) AS (property_name, value)")
        .where("NOT startswith(property_name, '_')")
        .selectExpr("property_name", f"{tagged_value} AS value")
        .groupBy("property_name")
        .agg(
            F.count("value").alias("documents"),
            F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )
        .where("documents > 0")
    )
