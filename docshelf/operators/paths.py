"""Flatten documents into tables of property paths and values according to an indexing policy."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from docshelf.functions.matrices import split_batches
from docshelf.functions.scalars import quoted, string_literal
from docshelf.naming import ANY_ELEMENT, canonical_path, path_step, property_name
from docshelf.operators.joins import union_all
from docshelf.policies import SCALAR_SUFFIX, SUBTREE_SUFFIX, PathPolicy
from docshelf.schemas import DOCUMENT_KEY, struct_of

# A value in a typed document: (SQL expression, data type, property path).
_Value = tuple[str, DataType, str]

VALUE_FIELDS = struct_of(
    property_path=StringType(),
    value_type=StringType(),
    string_value=StringType(),
    number_value=DoubleType(),
    boolean_value=BooleanType(),
)
_SHAPE_FIELDS = struct_of(
    property_path=StringType(), json_type=StringType(), occurrences=LongType()
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def is_indexed(path: Column, policy: PathPolicy) -> Column:
    """Return the column-expression equivalent of :meth:`PathPolicy.covers`."""
    predicate = F.lit(False)
    for root, indexed in sorted(
        policy.rules(SUBTREE_SUFFIX).items(), key=lambda rule: len(rule[0])
    ):
        predicate = F.when(
            (path == root) | path.startswith(root + "/"), indexed
        ).otherwise(predicate)
    for exact_path, indexed in policy.rules(SCALAR_SUFFIX).items():
        predicate = F.when(path == exact_path, indexed).otherwise(predicate)
    return predicate


def flatten_columns(
    documents: DataFrame,
    policy: PathPolicy,
    key: Sequence[str] = DOCUMENT_KEY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Flatten typed documents to one row per indexed scalar, like :func:`flatten_bodies` for JSON.

    Paths and policies use property names, so ``current_price`` becomes ``/currentPrice``. Dates
    are cast to strings, and nulls and non-finite numbers are dropped. Columns that the policy
    excludes, such as embeddings, are pruned from the scan.
    """
    output_cols = ", ".join(VALUE_FIELDS.names)

    def unpivot(df: DataFrame, values: Iterable[_Value]) -> Iterator[DataFrame]:
        stack_rows = []
        for expr, data_type, path in values:
            if isinstance(data_type, ArrayType):
                exploded = df.selectExpr(*key, f"explode({expr}) AS _item")
                yield from unpivot(
                    exploded,
                    _values("_item", data_type.elementType, path + ANY_ELEMENT),
                )
            elif policy.covers(path):
                stack_rows.append(
                    f"{string_literal(path)}, {_typed_value(expr, data_type)}"
                )
        if stack_rows:
            yield df.selectExpr(
                *key,
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({output_cols})",
            )

    empty_df = documents.limit(0).selectExpr(
        *key, f"stack(1, '', '', '', 0D, true) AS ({output_cols})"
    )
    schema = documents.select(*columns or "*").schema
    leaves = union_all([empty_df, *unpivot(documents, _values("", schema, ""))])
    return leaves.where("""string_value IS NOT NULL OR boolean_value IS NOT NULL
        OR abs(number_value) < double('Infinity')""")


def by_column_names(paths: DataFrame) -> DataFrame:
    """Convert a typed path table to column-name paths (``/current_price``) and string booleans."""
    return paths.selectExpr(
        *(quoted(name) for name in paths.columns if name not in VALUE_FIELDS.names),
        "lower(regexp_replace(property_path, '[A-Z]', '_$0')) AS property_path",
        "coalesce(string_value, string(boolean_value)) AS string_value",
        "number_value",
    )


def _values(expr: str, data_type: DataType, path: str) -> Iterator[_Value]:
    """Recursively yield a struct's non-struct fields, or the value itself if it isn't a struct."""
    if not isinstance(data_type, StructType):
        yield expr, data_type, path
        return
    for field in data_type:
        field_expr = f"{expr}.{quoted(field.name)}".removeprefix(".")
        yield from _values(
            field_expr, field.dataType, path + path_step(property_name(field.name))
        )


def _typed_value(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, MapType | VariantType | BinaryType):
        raise TypeError(
            f"{expr} has no fixed JSON shape; flatten the JSON text instead"
        )
    if isinstance(data_type, NumericType):
        return f"'number', string(NULL), double({expr}), boolean(NULL)"
    if isinstance(data_type, BooleanType):
        return f"'boolean', string(NULL), double(NULL), {expr}"
    return f"'string', string({expr}), double(NULL), boolean(NULL)"


def flatten_bodies(
    documents: DataFrame, policy: PathPolicy, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Flatten each JSON ``body`` to one row per indexed scalar at any depth, including nulls."""
    walker = _JsonWalker(policy)

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, paths, values = walker.walk(batch["body"], containers=False)
            columns = [
                _to_arrow_strings(paths),
                _type_names(values),
                _to_arrow_strings([v if type(v) is str else None for v in values]),
                pa.array(
                    [v if type(v) is float else None for v in values], pa.float64()
                ),
                pa.array([v if type(v) is bool else None for v in values], pa.bool_()),
            ]
            keys = batch.select(key).take(row_indices).columns
            yield pa.record_batch([*keys, *columns], [*key, *VALUE_FIELDS.names])

    schema = struct_of(documents.select(*key).schema, VALUE_FIELDS)
    return documents.select(*key, "body").mapInArrow(flatten_batches, schema)


def observed_schema(documents: DataFrame, type_path: str = "/docType") -> DataFrame:
    """Count documents and value occurrences by entity type, path and JSON type.

    Values are pre-aggregated within each document, so no distinct count of documents is needed.
    """
    walker, type_path = _JsonWalker(PathPolicy()), canonical_path(type_path)

    def count_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, paths, values = walker.walk(batch["body"], containers=True)
            occurrences = pa.table(
                {
                    "row": row_indices,
                    "path": _to_arrow_strings(paths),
                    "type": _type_names(values),
                }
            )
            counts = occurrences.group_by(occurrences.column_names, use_threads=False)
            counts = counts.aggregate([("row", "count")])
            doc_type_by_row = [None] * batch.num_rows
            for i in pc.indices_nonzero(
                pc.equal(_to_arrow_strings(paths), type_path)
            ).to_pylist():
                doc_type_by_row[row_indices[i].as_py()] = (
                    values[i] if type(values[i]) is str else None
                )
            doc_types = _to_arrow_strings(doc_type_by_row).take(
                counts["row"].combine_chunks()
            )
            columns = [doc_types, counts["path"], counts["type"], counts["row_count"]]
            yield from pa.table(
                columns, ["doc_type", *_SHAPE_FIELDS.names]
            ).to_batches()

    return (
        documents.select("body")
        .mapInArrow(
            count_path_types, struct_of(struct_of(doc_type=StringType()), _SHAPE_FIELDS)
        )
        .groupBy("doc_type", "property_path", "json_type")
        .agg(F.count("*").alias("documents"), F.sum("occurrences").alias("occurrences"))
    )


class _JsonWalker:
    """Traverses JSON documents, skipping the subtrees that a policy excludes.

    Needed because Spark's generators unnest only one level each, while documents can nest to any
    depth.
    """

    def __init__(self, policy: PathPolicy) -> None:
        self._subtrees = policy.rules(SUBTREE_SUFFIX)
        self._scalars = policy.rules(SCALAR_SUFFIX)
        included = [
            p for rules in (self._subtrees, self._scalars) for p in rules if rules[p]
        ]
        # Ancestors of included paths must be traversed even if they are excluded themselves.
        self._passages = {
            p[: slash.start()] for p in included for slash in re.finditer("/", p)
        }

    def walk(
        self, bodies: pa.Array, containers: bool
    ) -> tuple[pa.Array, list[str], list[Any]]:
        """Return the row indices, paths and values of all indexed nodes below each body's root."""
        row_indices = []
        paths = []
        values = []
        step_cache = {}
        decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
        for row_index, body in enumerate(bodies.to_pylist()):
            stack = [("", _parse_object(decoder, body), self._subtrees.get("", False))]
            while stack:
                parent_path, node, parent_indexed = stack.pop()
                children = (
                    node.items() if type(node) is dict else ((None, v) for v in node)
                )
                for name, value in children:
                    path = parent_path + (
                        step_cache.get(name)
                        or step_cache.setdefault(name, path_step(name))
                    )
                    indexed = self._subtrees.get(path, parent_indexed)
                    if type(value) in (dict, list):
                        if indexed or path in self._passages:
                            stack.append((path, value, indexed))
                        indexed = indexed and containers
                    else:
                        indexed = self._scalars.get(path, indexed)
                    if indexed:
                        paths.append(path)
                        values.append(value)
            row_indices += [row_index] * (len(paths) - len(row_indices))
        return pa.array(row_indices, pa.int32()), paths, values


def _parse_object(decoder: json.JSONDecoder, body: str | None) -> dict[str, Any]:
    try:
        document = decoder.decode(body or "")
    except RecursionError:
        raise ValueError(f"JSON nested too deeply to be indexed: {body[:80]}") from None
    except ValueError:
        return {}
    return document if type(document) is dict else {}


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _type_names(values: list[Any]) -> pa.Array:
    return pa.array([_JSON_TYPES[type(value)] for value in values], pa.string())


def _to_arrow_strings(texts: list[str | None]) -> pa.Array:
    """Build an Arrow string array. Unpaired surrogates become '?', as in Spark's JSON parser."""
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )
