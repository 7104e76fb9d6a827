"""Tests for valid JSON at parser limits, using synthetic documents."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from docshelf.functions.json_text import PARSED_DEPTH
from docshelf.operators.paths import flatten_bodies
from docshelf.operators.schemaless import extract_properties, without_system_properties
from docshelf.policies import PathPolicy
from docshelf.schemas import OPEN_DOCUMENT, VECTOR_DOCUMENT
from tests.helpers import make_df, collect_sorted

EXTREME_NUMBERS = [
    "1e400",
    "-2.5E-400",
    "1" * 43,
    "0." + "3" * 1200,
    "1.2345678901234567891e5",
    "-7e2",
]


def make_json_document(id_, value, name="v"):
    return f'{{"categoryName":"c","id":"{id_}","{name}":{value}}}'


def nested(depth):
    return "[" * depth + '"x"' + "]" * depth


def files(spark, *payloads):
    return make_df(spark, "file_id BIGINT, payload STRING", list(enumerate(payloads)))


def parse_json_with_decimals(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


@pytest.mark.parametrize(("opening", "closing"), ["[]", ('{"a":', "}")])
@pytest.mark.parametrize("depth", [PARSED_DEPTH - 2, PARSED_DEPTH - 1, 20_000])
def test_deeply_nested_value_extracts_as_null_and_preserves_body(
    spark, opening, closing, depth
):
    body = make_json_document(
        "a", opening * depth + r'[1e400,"] \" \\"]' + closing * depth
    )
    properties = {field.name: ("/v", field.dataType) for field in VECTOR_DOCUMENT}
    extracted_df = extract_properties(
        make_df(spark, "body STRING", [(body,)]), properties
    )
    assert collect_sorted(extracted_df, *properties) == [(None,) * len(properties)]
    assert without_system_properties(extracted_df).first().body == body


def test_flatten_bodies_raises_on_excessive_nesting(spark):
    df = make_df(
        spark, OPEN_DOCUMENT, [("c", "a", make_json_document("a", nested(200_000)))]
    )
    with pytest.raises(PySparkException, match="nested too deeply"):
        flatten_bodies(df, PathPolicy()).collect()
