"""Strictly typed JSON accessors built on Spark's variant type.

Spark's built-in casts are lenient: they coerce ``"5"`` to a number and truncate 2.5 to 2, and the
parser ignores trailing content after the first complete value. These accessors return null unless
the value has the requested JSON type.

The accessors take and return SQL expression strings. Expressions nest deeply, and a string needs
one JVM call where the equivalent tree of ``Column`` objects would need hundreds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from docshelf.functions.json_text import over_limit, parse_json_strict
from docshelf.functions.scalars import quoted, string_literal
from docshelf.naming import PLAIN_NAME, path_names, property_name
from docshelf.schemas import VECTOR
from docshelf.session import configure_session

_NUMBER_TYPES = "(BIGINT|DECIMAL|DOUBLE)"


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into variant ``output_col``; null unless it is one complete JSON value.

    The job fails on potentially valid JSON that exceeds the parser's limits.
    """
    column = quoted(input_col)
    limit_error = f"raise_error('JSON over the limits of name length or size: ' || left({column}, 80))"
    parsed = f"coalesce({parse_json_strict(column)}, if({over_limit(column)}, {limit_error}, NULL))"
    return with_column_evaluated_once(df, output_col, parsed)


def with_parsed_json_array(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into an array of variants; null unless it is one complete JSON array.

    Input that exceeds the parser's limits also yields null. The size limit applies per element.
    """
    return with_column_evaluated_once(
        df, output_col, parse_json_strict(quoted(input_col), "ARRAY<VARIANT>")
    )


def with_column_evaluated_once(df: DataFrame, output_col: str, value: str) -> DataFrame:
    """Add an expensive column via a generator, so predicate pushdown cannot duplicate it."""
    configure_session(df.sparkSession)
    return df.withColumn(output_col, F.expr(f"explode(array({value}))"))


def member(value: str, name: str) -> str:
    """Extract an object property. A missing one yields SQL null; a JSON null stays a variant."""
    if PLAIN_NAME.fullmatch(name):
        return f"try_variant_get({value}, '$.{name}')"
    return f"try_element_at({members(value)}, {string_literal(name)})"


def at(value: str, path: str) -> str:
    """Extract the value at a slash-separated path that traverses only objects."""
    for name in path_names(path):
        if name is None:
            raise ValueError(f"{path!r} names every element of an array, not one value")
        value = member(value, name)
    return value


def members(value: str) -> str:
    """Cast an object to a map from name to variant; null for any other value."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def elements(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other value."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def is_object(value: str) -> str:
    """Check whether the value is an object without traversing its contents. Never null."""
    return f"(try_cast({value} AS STRUCT<_: VARIANT>) IS NOT NULL)"


def is_absent_or_null(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def _scalar_type(value: str) -> str:
    """Return a scalar's Spark type name. Containers are skipped to avoid recursing into them."""
    is_scalar = f"{elements(value)} IS NULL AND NOT {is_object(value)}"
    return f"CASE WHEN {is_scalar} THEN schema_of_variant({value}) END"


def json_type(value: str) -> str:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null if absent."""
    return f"""CASE
        WHEN {is_object(value)} THEN 'object'
        WHEN {elements(value)} IS NOT NULL THEN 'array'
        ELSE decode(schema_of_variant({value}),
            'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', NULL, NULL, 'number') END"""


def as_string(value: str) -> str:
    return (
        f"CASE WHEN {_scalar_type(value)} = 'STRING' THEN CAST({value} AS STRING) END"
    )


def as_boolean(value: str) -> str:
    return f"CASE WHEN {_scalar_type(value)} = 'BOOLEAN' THEN try_cast({value} AS BOOLEAN) END"


def as_double(value: str) -> str:
    return f"""CASE WHEN {_scalar_type(value)} RLIKE '^{_NUMBER_TYPES}'
        THEN try_cast({value} AS DOUBLE) END"""


def as_long(value: str) -> str:
    """Cast an integral number that fits in 64 bits to long. Accepts 5, 5.0 and 5e0, but not 2.5."""
    double = f"try_cast({value} AS DOUBLE)"
    return f"""CASE WHEN {_scalar_type(value)} RLIKE '^(BIGINT|DECIMAL.[0-9]+,0.)$'
        OR ({_scalar_type(value)} = 'DOUBLE' AND {double} % 1 = 0 AND {double} < pow(2, 63))
        THEN try_cast({value} AS BIGINT) END"""


def as_int(value: str) -> str:
    return f"try_cast({as_long(value)} AS INT)"


def as_date(value: str) -> str:
    """Parse a 'YYYY-MM-DD' string as a date; null if invalid."""
    pattern = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
    return f"try_cast(regexp_substr({as_string(value)}, r'{pattern}') AS DATE)"


def as_vector(value: str) -> str:
    """Convert an array of nullable numbers to 32-bit floats; null for any other value."""
    # Serializing and reparsing is twice as fast as a cast, which is interpreted per element.
    array_json = rf"regexp_substr(to_json({value}), r'^\[(?:[-+.\dE,]++|null|\"-?Infinity\")*+\]$')"
    return f"from_json({array_json}, 'ARRAY<FLOAT>')"


_CONVERSIONS = {
    StringType(): as_string,
    BooleanType(): as_boolean,
    DoubleType(): as_double,
    LongType(): as_long,
    IntegerType(): as_int,
    DateType(): as_date,
    VECTOR: as_vector,
}


def as_type(value: str, data_type: DataType) -> str:
    """Convert the value to ``data_type``. Mismatched values become null at any nesting level.

    Struct fields are read from the corresponding camelCase properties.
    """
    if data_type in _CONVERSIONS:
        return _CONVERSIONS[data_type](value)
    if isinstance(data_type, ArrayType):
        return f"transform({elements(value)}, _item -> {as_type('_item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{as_field(value, field)} AS `{field.name}`" for field in data_type
        )
        return f"CASE WHEN {is_object(value)} THEN struct({fields}) END"
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")


def as_field(value: str, field: StructField) -> str:
    """Extract the object property that maps to ``field`` and convert it to the field's type."""
    return as_type(member(value, property_name(field.name)), field.dataType)
