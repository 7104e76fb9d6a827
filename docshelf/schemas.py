"""Schemas for the catalog's documents and logs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A document is identified by its partition key and its id; the id alone is not unique.
DOCUMENT_KEY = ("category_name", "id")
# Join key between reviews and products.
PRODUCT_JOIN_KEY = ("category_name", "product_id")

PRODUCT = "product"
REVIEW = "review"


def struct_of(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by ``fields``, all nullable."""
    merged = {
        field.name: field.dataType for schema in schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


VECTOR = ArrayType(FloatType())

COMMON_FIELDS = struct_of(
    category_name=StringType(),
    id=StringType(),
    doc_type=StringType(),
    product_id=StringType(),
)
OFFER_FIELDS = struct_of(
    name=StringType(),
    description=StringType(),
    current_price=DoubleType(),
    inventory=LongType(),
)
PRODUCT_FIELDS = struct_of(
    OFFER_FIELDS,
    price_history=ArrayType(struct_of(since=DateType(), price=DoubleType())),
)
REVIEW_FIELDS = struct_of(
    stars=LongType(), review_date=DateType(), review_text=StringType()
)
SYSTEM_FIELDS = struct_of(_ts=LongType(), _etag=StringType())

# The whole document as JSON text.
BODY_FIELDS = struct_of(body=StringType())
# A loaded document's source file and its position in that file's array.
SOURCE_FIELDS = struct_of(file_id=LongType(), element_no=IntegerType())
# Lineage metadata: the source file position or originating change. Not document properties.
LINEAGE_FIELDS = struct_of(SOURCE_FIELDS, change_id=LongType())
# The envelope of one write sent to a collection.
DELIVERY_FIELDS = struct_of(
    change_id=LongType(), received_at=TimestampNTZType(), writer_region=StringType()
)

CATALOG_DOCUMENT = struct_of(
    COMMON_FIELDS, PRODUCT_FIELDS, REVIEW_FIELDS, SYSTEM_FIELDS
)
VECTOR_DOCUMENT = struct_of(
    COMMON_FIELDS, OFFER_FIELDS, struct_of(vectors=VECTOR), SYSTEM_FIELDS
)
OPEN_DOCUMENT = struct_of(
    struct_of(category_name=StringType(), id=StringType()), BODY_FIELDS
)

# Collections that are loaded from files.
LOADED_CATALOG = struct_of(CATALOG_DOCUMENT, SOURCE_FIELDS)
LOADED_VECTOR_CATALOG = struct_of(VECTOR_DOCUMENT, BODY_FIELDS, SOURCE_FIELDS)
# Whole documents, with typed copies of the properties that the two queries filter and sort on.
SEARCHABLE_CATALOG = struct_of(COMMON_FIELDS, OFFER_FIELDS, BODY_FIELDS, SOURCE_FIELDS)

TABLES = {
    "catalog_docs": CATALOG_DOCUMENT,
    "vector_docs": VECTOR_DOCUMENT,
    "open_docs": OPEN_DOCUMENT,
    "catalog_changes": struct_of(DELIVERY_FIELDS, CATALOG_DOCUMENT),
    "vector_changes": struct_of(DELIVERY_FIELDS, VECTOR_DOCUMENT),
    "load_files": struct_of(
        file_id=LongType(),
        file_name=StringType(),
        collection_name=StringType(),
        landed_at=TimestampNTZType(),
        payload=StringType(),
    ),
    "write_refusals": struct_of(
        category_name=StringType(),
        id=StringType(),
        target_name=StringType(),
        attempt_no=IntegerType(),
        status_code=IntegerType(),
        retry_after_ms=IntegerType(),
    ),
    "query_requests": struct_of(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        caller_id=LongType(),
        call_name=StringType(),
        category_name=StringType(),
        product_id=StringType(),
        row_limit=IntegerType(),
        bearer_token=StringType(),
    ),
    "path_probes": struct_of(
        lookup_id=LongType(),
        property_path=StringType(),
        value_type=StringType(),
        value_text=StringType(),
    ),
    "collection_specs": struct_of(spec_id=LongType(), spec_json=StringType()),
    "vector_queries": struct_of(
        query_id=LongType(),
        category_name=StringType(),
        max_price=DoubleType(),
        vectors=VECTOR,
    ),
    "starter_centroids": struct_of(centroid_id=LongType(), vectors=VECTOR),
    "embedding_model": struct_of(
        token_id=LongType(), token=StringType(), vectors=VECTOR
    ),
}
