"""Place documents in shards through a lookup table, with built-in expressions only.

The table has a prime number of slots. Each shard prefers them in an order that follows from its
name alone, and the shards take turns claiming their best free slot (Eisenbud and others, "Maglev",
NSDI 2016). Shares are therefore even, and adding or removing a shard moves few other documents.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import hash_bucket, quoted
from docshelf.llm.corpus import text_or_empty

DEFAULT_SLOTS = 65_537
# The table is broadcast, so its size has a fixed bound.
MAX_SLOTS = 1 << 20

Shards = int | Mapping[int, float]


def build_lookup_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[int]:
    """The shard of every slot. ``shards`` is their count, or maps their numbers to weights."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime number up to {MAX_SLOTS}")
    if not 0 < len(weights) <= slots or not all(
        weight > 0 for weight in weights.values()
    ):
        raise ValueError(
            f"there must be 1 to {slots} shards, each with a positive weight"
        )
    preferences = {shard: _slot_permutation(shard, slots) for shard in weights}
    turns = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    owners: dict[int, int] = {}
    while len(owners) < slots:
        _, shard, turn = turns[0]
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
        heapq.heapreplace(turns, ((turn + 1) / weights[shard], shard, turn + 1))
    return [owners[slot] for slot in range(slots)]


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Every slot once, since any step is coprime to a prime."""
    drawn = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    first = drawn % slots
    step = drawn // slots % (slots - 1) + 1
    return (slot % slots for slot in itertools.count(first, step))


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    key: Sequence[str] | None = None,
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, without a shuffle.

    Rows with equal ``key`` columns, nulls included, share a shard. By default a row is placed by
    its ``doc_id``, or by its text if it has no id, so that rows without ids don't pile up.
    """
    owners = ",".join(map(str, build_lookup_table(shards, slots)))
    listed = F.posexplode(F.split(F.lit(owners), ",").cast("array<int>")).alias(
        "slot", "shard"
    )
    table = docs.sparkSession.range(1, numPartitions=1).select(listed)
    by_document = ["doc_id", F.when(F.isnull("doc_id"), text_or_empty())]
    slot = hash_bucket(slots, *(by_document if key is None else map(quoted, key)))
    placed = docs.withColumn("slot", slot).drop("shard")
    return placed.join(F.broadcast(table), "slot").select(
        *map(quoted, placed.columns), "shard"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Shards,
    key: Sequence[str] | None = None,
    slots: int = DEFAULT_SLOTS,
) -> None:
    """Write one folder per shard under a new ``path``. A large shard is written by many tasks."""
    placed = assign_shards(docs, shards, key, slots)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
