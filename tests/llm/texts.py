"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña ré ßo".split()
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "document document_ digest node words hash place value name size start end length count "
    "features candidates scores suffix_1 _join_key a.b"
).split()


def prose(seed: object, length: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng.random(), 1)
    return " ".join(words)


def make_rows_with_edge_cases(
    texts: Iterable[str],
) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0, then add null and duplicate IDs and null, blank and long texts."""
    rows = list(enumerate(texts))
    first_text = rows[0][1]
    return [
        *rows,
        rows[0],
        (0, prose("same id", 60)),
        (None, first_text),
        (None, prose("no id", 60)),
        (None, None),
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "\x00 a\u00a0b \x1c 😀 İSTANBUL ΟΔΟΣ \u212a"),
        (-5, f"\n {first_text}\t\n"),
        (2**63 - 1, f"{prose('long', 40_000)} {first_text}"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = {name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES}
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3).withColumns(extra_columns)
    )


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Assert that the extra columns are preserved, then return a row multiset of ``columns``."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert set(INTERNAL_COLUMN_NAMES) <= set(df.columns)
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return to_multiset([row[name] for name in columns] for row in rows)


def to_multiset(rows: Iterable) -> Counter:
    return Counter(map(_to_hashable, rows))


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
