"""Command-line interface to run a job by name, or create, load and query collections."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from docshelf import plans
from docshelf.operators.loading import load
from docshelf.plans.loading import export_top_products
from docshelf.sources.collection import Database
from docshelf.sources.json_files import read_json_files, read_json_lines
from docshelf.sources.manifest import validate_declarations, provision, read_manifest
from docshelf.sources.parquet import save

# Job parameters of these types are exposed as command-line options.
_OPTION_TYPES = {"str": str, "str | None": str, "int": int, "float": float}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`docshelf.plans` that take ``data_dir``, by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("docshelf").setLevel(logging.INFO)
    command, output_dir, num_rows = (
        options.pop(name) for name in ("command", "save", "show")
    )
    result = command(SparkSession.builder.appName("docshelf").getOrCreate(), **options)
    if result is not None:
        (save(result, output_dir) if output_dir else result).show(num_rows, truncate=40)


def _provision(spark: SparkSession, manifest: str, database: str) -> DataFrame:
    """Create the collections declared in a manifest file and report validation errors."""
    validated_df = validate_declarations(read_manifest(spark, manifest))
    provision(Database(spark, database), validated_df)
    return validated_df.select(
        "spec_id", "spec.name", "spec.partition_key_path", "problem"
    )


def _load(
    spark: SparkSession,
    database: str,
    collection: str,
    folder: str,
    lines: bool = False,
) -> None:
    """Load a directory of JSON array or JSON Lines files into an existing collection."""
    reader = read_json_lines if lines else read_json_files
    load(Database(spark, database).open(collection), reader(spark, folder))


def _scan(
    spark: SparkSession,
    database: str,
    collection: str,
    key: str | None = None,
    cross_partition: bool = False,
) -> DataFrame:
    """Read the documents with one partition key, or on request all of them."""
    return Database(spark, database).open(collection).scan(key, cross_partition)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docshelf", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_command(subparsers, "provision", _provision)
    _add_command(subparsers, "load", _load)
    _add_command(subparsers, "scan", _scan)
    _add_command(subparsers, "export-top-products", export_top_products)
    run_parser = subparsers.add_parser(
        "run", help="Run a job on a folder of the catalog's Parquet tables."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        _add_command(job_subparsers, name, job)
    return parser


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> None:
    """Register a function as a subcommand, exposing parameters after the session as arguments."""
    summary = inspect.getdoc(function).splitlines()[0]
    parser = subparsers.add_parser(
        name, help=summary, description=inspect.getdoc(function)
    )
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation == "bool":
            parser.add_argument(option, action="store_true")
        elif option_type := _OPTION_TYPES.get(parameter.annotation):
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option, type=option_type, default=parameter.default, help=help_text
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.set_defaults(command=function)
