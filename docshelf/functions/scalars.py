"""Scalar expression helpers for numbers, keys and timestamps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a SQL string constant, hex-encoded to prevent SQL injection."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def is_finite(number: Column) -> Column:
    """Check that a number is not NaN or infinite (Spark sorts NaN above infinity); null if null."""
    return F.abs(number) < float("inf")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column, interpreted as UTC, to fractional Unix epoch seconds.

    The result is independent of the session time zone.
    """
    return F.expr(
        f"CAST({quoted(timestamp_col)} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(26, 6))"
    )


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the columns to a pseudorandom number from 0 to 1, stable across runs and retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5
