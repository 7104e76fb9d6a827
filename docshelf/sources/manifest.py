"""Read and validate JSON manifests, and provision the collections they declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions import json_values as J
from docshelf.operators.ranking import first_per_group
from docshelf.policies import CollectionSpec
from docshelf.sources.collection import Database
from docshelf.sources.json_files import read_json_files


def read_manifest(
    spark: SparkSession, path: str, list_path: str = "/containers"
) -> DataFrame:
    """Read a manifest file's collection declarations as ``spec_id`` and ``spec_json``."""
    manifest = J.with_parsed_json(read_json_files(spark, path), "payload", "manifest")
    entries = J.elements(J.at("manifest", list_path))
    required_entries = (
        f"coalesce({entries}, raise_error(file_name || ' lists no collections'))"
    )
    declarations = manifest.selectExpr(
        f"posexplode({required_entries}) AS (place, declared)"
    )
    return declarations.selectExpr(
        "BIGINT(place) AS spec_id", "to_json(declared) AS spec_json"
    )


def validate_declarations(declarations: DataFrame) -> DataFrame:
    """Parse each declaration into ``spec``, and record any validation error in ``problem``.

    A setting that is missing or has the wrong JSON type is null.
    """
    array_paths = {
        "_keys": "/partitionKey/paths",
        "_included": "/indexingPolicy/includedPaths",
        "_excluded": "/indexingPolicy/excludedPaths",
        "_indexes": "/indexingPolicy/vectorIndexes",
        "_embeddings": "/vectorEmbeddingPolicy/vectorEmbeddings",
    }

    def extract_string(value: str, path: str = "") -> str:
        return J.as_string(J.at(value, path))

    def extract_patterns(entries: str) -> str:
        return f"array_compact(transform({entries}, entry -> {extract_string('entry', '/path')}))"

    embedding = "get(_embeddings, 0)"
    index = "get(_indexes, 0)"
    spec_expr = f"""struct(
        {extract_string('_json', '/id')} AS name,
        CASE WHEN array_size(_keys) = 1 THEN {extract_string('get(_keys, 0)')} END AS partition_key_path,
        {extract_string('_json', '/conflictResolutionPolicy/conflictResolutionPath')} AS conflict_path,
        struct(
            coalesce({extract_patterns('_included')}, array('/*')) AS included,
            coalesce({extract_patterns('_excluded')}, array()) AS excluded) AS paths,
        CASE WHEN {J.is_object(embedding)} THEN struct(
            {extract_string(embedding, '/path')} AS path,
            {extract_string(embedding, '/dataType')} AS data_type,
            {J.as_int(J.at(embedding, '/dimensions'))} AS dimensions,
            {extract_string(embedding, '/distanceFunction')} AS distance_function) END AS vectors,
        CASE WHEN {J.is_object(index)} THEN struct(
            {extract_string(index, '/type')} AS kind,
            {J.as_int(J.at(index, '/quantizationByteSize'))} AS code_bytes) END AS vector_index)"""
    error_expr = f"""CASE
        WHEN NOT {J.is_object('_json')} THEN 'not_an_object'
        WHEN coalesce(spec.name, '') = '' THEN 'no_name'
        WHEN spec.partition_key_path IS NULL THEN 'no_single_partition_key' END"""
    return (
        J.with_parsed_json(declarations, "spec_json", "_json")
        .withColumns(
            {
                name: F.expr(J.elements(J.at("_json", path)))
                for name, path in array_paths.items()
            }
        )
        .withColumn("spec", F.expr(spec_expr))
        .withColumn("problem", F.expr(error_expr))
        .drop("_json", *array_paths)
    )


def provision(database: Database, validated_declarations: DataFrame) -> None:
    """Create an empty collection from the first valid declaration per name, unless it exists.

    New collections are schemaless and index every write according to their policies.
    """
    valid_specs = validated_declarations.where("problem IS NULL").select(
        "spec_id", "spec.*"
    )
    for spec_row in first_per_group(
        valid_specs, ["name"], ["spec_id"]
    ).toLocalIterator():
        database.create(
            CollectionSpec.from_dict(spec_row.asDict(recursive=True)), indexed=True
        )
