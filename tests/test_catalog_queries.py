"""Tests for the two catalog queries and generic document operations on a hand-written catalog."""

from math import nan

import pytest
from pyspark.errors import AnalysisException

from docshelf.operators.catalog import product_and_reviews, top_products
from docshelf.operators.documents import colocate, find, query, split_by_type
from docshelf.plans.catalog import search_top_products, sorted_price_listing
from docshelf.policies import CATALOG
from docshelf.sources.collection import Database
from tests.helpers import make_df, get_physical_plan, collect_sorted, settings

TOOLS_CATEGORY = "Tools, Hand"
DOCUMENT_SCHEMA = """category_name STRING, id STRING, doc_type STRING, product_id STRING, name STRING,
    current_price DOUBLE, _note STRING, meta STRUCT<_kept: BOOLEAN>"""
DOCUMENTS = [
    (TOOLS_CATEGORY, "p2", "product", "2", "plane", 30.0),
    (TOOLS_CATEGORY, "p1", "product", "1", "saw", 30.0, "dropped"),
    (TOOLS_CATEGORY, "p3", "product", "3", "vice", 55.5),
    (TOOLS_CATEGORY, "p5", "product", "5", "rasp", nan),
    (TOOLS_CATEGORY, "p4", "product", "4", "awl", None),
    ("007", "p1", "product", "1", "pen", 99.0),
    ("", "p6", "product", "6", "' OR '1'='1", 1.0),
    (TOOLS_CATEGORY, "r1", "review", "1", None, None, None, {"_kept": True}),
    (TOOLS_CATEGORY, "r2", "review", "1", None, 500.0),
    (TOOLS_CATEGORY, "r3", "review", "9"),
]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    database = Database(spark, str(tmp_path_factory.mktemp("catalog")))
    return database.store(CATALOG, make_df(spark, DOCUMENT_SCHEMA, DOCUMENTS))


@pytest.mark.parametrize(
    ("category", "limit", "names"),
    [
        (TOOLS_CATEGORY, 2, ["vice", "saw"]),
        (TOOLS_CATEGORY, 9, ["vice", "saw", "plane", "awl", "rasp"]),
        (TOOLS_CATEGORY, 0, []),
        (TOOLS_CATEGORY.lower(), 5, []),
        ("007", 5, ["pen"]),
        ("7", 5, []),
    ],
)
def test_top_products(collection, category, limit, names):
    top_df = top_products(collection.scan(category), category, limit)
    assert collect_sorted(top_df, "price_rank", "name") == list(enumerate(names, 1))


@pytest.mark.parametrize(
    ("category", "limit"), [(TOOLS_CATEGORY, -1), (TOOLS_CATEGORY, None), (None, 5)]
)
def test_top_products_rejects_invalid_arguments(collection, category, limit):
    with pytest.raises(ValueError):
        top_products(collection.read(), category, limit)


@pytest.mark.parametrize(
    ("product", "ids"), [("1", ["p1", "r1", "r2"]), ("2", ["p2"]), ("9", ["r3"])]
)
def test_product_and_reviews(collection, product, ids):
    result_df = product_and_reviews(
        collection.scan(TOOLS_CATEGORY), TOOLS_CATEGORY, product
    )
    assert sorted(row.id for row in result_df.collect()) == ids
    assert "_note" not in result_df.columns
    assert result_df.schema["meta"].dataType.names == ["_kept"]
    assert "Exchange" not in get_physical_plan(result_df)


def test_top_products_uses_pruned_scan_without_shuffle(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(search_top_products(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "EqualTo(doc_type,product)" in plan and "review_text" not in plan


def test_find_filters_sorts_limits_and_projects(collection):
    result_df = find(
        collection.read(), {"doc_type": "review"}, ["id"], order_by=["id"], limit=2
    )
    assert result_df.collect() == [("r1",), ("r2",)]


def test_query_parameters_prevent_sql_injection(collection):
    sql = "SELECT id, '{kept}' FROM {documents} WHERE name = :name LIMIT :most"
    result_df = query(collection.read(), sql, {"name": "' OR '1'='1", "most": 9})
    assert collect_sorted(result_df) == [("p6", "{kept}")]


def test_query_rejects_unbound_or_null_parameters(collection):
    sql = "SELECT id FROM {documents} WHERE name = :name"
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        query(collection.read(), sql, {"other": 1})
    with pytest.raises(ValueError, match="name"):
        query(collection.read(), sql, {"name": None})


def test_colocate_requires_partition_key(collection):
    with pytest.raises(ValueError, match="review.*category_name"):
        colocate(
            {
                "product": collection.read(),
                "review": collection.read().drop("category_name"),
            }
        )


def test_split_by_type_drops_columns_of_other_types(collection):
    tables = split_by_type(collection.read(), {"product": ["name"], "review": ["meta"]})
    dropped = {
        kind: set(collection.schema.names) - set(tables[kind].columns)
        for kind in tables
    }
    assert dropped == {"product": {"meta"}, "review": {"name"}, None: set()}


def test_price_listing_files_are_globally_sorted_by_rank(spark, data_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        listing_df = sorted_price_listing(spark, data_dir, str(tmp_path / "list"))
    files = sorted((tmp_path / "list").glob("part-*"))
    ranks = [
        row.price_rank
        for file in files
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, listing_df.count() + 1))
