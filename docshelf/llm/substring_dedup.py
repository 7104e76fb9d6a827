"""Remove long duplicate word sequences by matching against suffix automata.

Matching every document against every corpus shard would take quadratic time, so texts are first
split into passages by seed. A window's seed is its minimizer (the smallest hash of its word
n-grams), and a passage covers consecutive windows that share that n-gram. Equal windows have equal
seeds, so a passage is matched only against the reference shard for its seed, and passages whose seed
occurs once are skipped. Hashes are only used for partitioning: the automata compare actual words.

Automata for the most frequent seeds are broadcast, up to a size limit, and their passages are
matched map-side. The remaining passages are shuffled to the task that builds their shard's automaton.
Skewed seeds with too many passages for either strategy fall back to counting individual windows.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import hash_bucket
from docshelf.llm.corpus import (
    join_findings,
    document_key,
    stage,
    stage_with_node_ids,
    text_digest,
    fetch_texts,
    text_or_empty,
)
from docshelf.llm.spans import covered_length, uncovered_spans, remove_word_spans
from docshelf.llm.suffix_automaton import SuffixAutomaton
from docshelf.llm.words import (
    Words,
    sizes_to_offsets,
    ngram_hashes,
    iter_slices,
    to_list_array,
    slice_ranges,
    split_words,
)
from docshelf.operators.joins import broadcast_if_small, join_lookup, union_all

WINDOW_WORDS = 35
# Matches everything except ASCII whitespace.
WORD = r"[!-\x{10FFFF}\x00-\x08\x0E-\x1F]+"
SHARD_WORDS = 20_000
# Total word limit across all broadcast automata (about 40 MB per worker).
MAX_BROADCAST_WORDS = 100_000
# Maximum number of passages per seed that are sent to a single task.
MAX_SEED_PASSAGES = 500
_MAX_BROADCAST_SEEDS = 1_000_000
# Materialize passages in batches because they overlap, and a periodic text produces one per word.
_PASSAGE_BATCH_SIZE = 10_000
_SPAN_SCHEMA = "node BIGINT, start INT, end INT"


def remove_duplicate_substrings(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    seed_passages: int = MAX_SEED_PASSAGES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window_size`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, whether
    in other rows, duplicate rows or the same text. Null texts and texts shorter than a window are
    unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``removed`` (maximal spans of
    word indices). ``broadcast_words`` and ``seed_passages`` only affect the execution strategy.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    texts = _distinct_texts(docs, window_size)
    passages = stage(_passages(docs, texts, window_size))
    duplicate_spans = _repeated_spans(
        passages, window_size, broadcast_words, seed_passages
    )
    per_text = duplicate_spans.groupBy("node").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    full_span = "array(struct(0 AS start, int(n_words) AS end))"
    spans = F.expr(
        f"if(copies > 1 AND n_words >= {window_size}, {full_span}, nvl(spans, array()))"
    )
    length = F.col("n_words")
    removals = texts.join(per_text, "node", "left").select(
        "digest",
        "n_words",
        covered_length(spans, length).alias("n_removed"),
        uncovered_spans(uncovered_spans(spans, length), length).alias("removed"),
    )
    doc_digests = docs.select(document_key(), text_digest()).distinct()
    findings = stage(join_lookup(doc_digests, removals, ["digest"]).drop("digest"))
    cleaned_text = remove_word_spans(F.col("text"), F.col("removed"), WORD)
    return join_findings(docs, findings).withColumn("text", cleaned_text)


def _split_passages(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and seed of each passage. Every window belongs to exactly one passage."""
    ngram_size = math.ceil(window_size / 3)
    hashes = seeds = ngram_hashes(words.hashes, ngram_size)
    width = 1
    ngrams_per_window = window_size - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        seeds = np.minimum(seeds[:-step], seeds[step:])
        width = width + step
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[: len(seeds)]
    is_start = np.ones(len(seeds), bool)
    # A passage also ends when its seed n-gram leaves the window, so it has no duplicate windows.
    is_start[1:] = (seeds[1:] != seeds[:-1]) | (hashes[: len(seeds)] == seeds)[:-1]
    is_start[1:] |= text_ends[1:] != text_ends[:-1]
    starts = np.flatnonzero(is_start)
    ends = np.minimum(
        np.append(starts, len(seeds))[1:] + window_size - 1, text_ends[starts]
    )
    has_full_window = ends - starts >= window_size
    return (
        starts[has_full_window],
        ends[has_full_window],
        seeds[starts[has_full_window]],
    )


def _distinct_texts(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one ``node`` per distinct text, with a representative ``document``, ``copies`` and ``seeds``."""

    @F.arrow_udf("n_words BIGINT, seeds ARRAY<BIGINT>")
    def compute_seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            words = split_words(texts)
            starts, _, seeds = _split_passages(words, window_size)
            seed_lists = to_list_array(seeds, np.searchsorted(starts, words.bounds))
            yield pa.StructArray.from_arrays(
                [np.diff(words.bounds), seed_lists], ["n_words", "seeds"]
            )

    with_seeds = docs.select(
        document_key(), text_digest(), compute_seeds(text_or_empty()).alias("cut")
    )
    return stage_with_node_ids(
        with_seeds.groupBy("digest").agg(
            F.min("document").alias("document"),
            F.count("*").alias("copies"),
            F.first("cut.n_words").alias("n_words"),
            F.first("cut.seeds").alias("seeds"),
        )
    )


def _passages(docs: DataFrame, texts: DataFrame, window_size: int) -> DataFrame:
    """Return each ``passage`` with a repeated ``seed``, along with its text's ``node`` and its ``offset``."""
    occurrences = texts.select("node", F.explode("seeds").alias("seed"))
    repeated_seeds = (
        occurrences.groupBy("seed").count().where("count > 1").select("seed")
    )
    per_text = join_lookup(occurrences, repeated_seeds, ["seed"], "left_semi").groupBy(
        "node"
    )
    seeds_per_text = per_text.agg(F.collect_set("seed").alias("seeds"))
    candidates = stage(
        seeds_per_text.join(texts.select("node", "document", "copies"), "node")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_ranges(batch["text"]):
                yield from _extract_passages(batch[row_slice], window_size)

    schema = "node BIGINT, copies BIGINT, offset BIGINT, length BIGINT, seed BIGINT, passage STRING"
    return fetch_texts(docs, candidates).drop("document").mapInArrow(extract, schema)


def _extract_passages(
    batch: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    passages = np.stack(_split_passages(words, window_size))
    candidates = passages[:, np.isin(passages[2], batch["seeds"].flatten().to_numpy())]
    for batch_start in range(0, candidates.shape[1], _PASSAGE_BATCH_SIZE):
        starts, ends, seeds = candidates[
            :, batch_start : batch_start + _PASSAGE_BATCH_SIZE
        ]
        row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        lengths = ends - starts
        bounds = sizes_to_offsets(lengths)
        passage_words = words.strings.take(
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
        )
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "copies": batch["copies"].take(row_indices),
                "offset": starts - words.bounds[row_indices],
                "length": lengths,
                "seed": seeds,
                "passage": pc.binary_join(
                    to_list_array(passage_words, bounds),
                    pa.scalar(" ", passage_words.type),
                ),
            }
        )


def _repeated_spans(
    passages: DataFrame, window_size: int, broadcast_words: int, seed_passages: int
) -> DataFrame:
    """Route each seed to broadcast matching, sharded matching or window counting, and union the spans."""
    passage_counts = passages.groupBy("seed", F.xxhash64("passage"), "length").count()
    seed_stats = stage(
        passage_counts.groupBy("seed").agg(
            F.sum("count").alias("uses"), F.sum("length").alias("words")
        )
    )
    broadcastable = seed_stats.where(
        F.col("words") <= min(SHARD_WORDS, broadcast_words)
    )
    top_seeds = broadcastable.orderBy(F.desc("uses"), "seed").take(
        broadcast_words // window_size
    )
    cumulative_words = accumulate(row.words for row in top_seeds)
    broadcast_seeds = [
        row.seed
        for row, total in zip(top_seeds, cumulative_words)
        if total <= broadcast_words
    ]
    is_broadcast = F.expr(
        f"seed IN ({', '.join(map(str, broadcast_seeds))})"
        if broadcast_seeds
        else "false"
    )
    span_dfs = [
        _match_by_broadcast(
            passages.where(is_broadcast), _shard_id(broadcast_words), window_size
        )
    ]

    remaining = passages.where(~is_broadcast)
    remaining_words, max_uses = (
        seed_stats.where(~is_broadcast).agg(F.sum("words"), F.max("uses")).first()
    )
    if remaining_words and max_uses > seed_passages:
        skewed_seeds = seed_stats.where(
            ~is_broadcast & (F.col("uses") > seed_passages)
        ).select("seed")
        skewed_lookup = broadcast_if_small(skewed_seeds, _MAX_BROADCAST_SEEDS)
        span_dfs.append(
            _count_windows(
                remaining.join(skewed_lookup, "seed", "left_semi"), window_size
            )
        )
        remaining = remaining.join(skewed_lookup, "seed", "left_anti")
    if remaining_words:
        span_dfs.append(
            _match_in_shards(remaining, _shard_id(remaining_words), window_size)
        )
    return union_all(map(stage, span_dfs))


def _shard_id(reference_words: int) -> Column:
    return hash_bucket(reference_words // SHARD_WORDS + 1, "seed")


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    occurrences: Counter[str] = Counter()
    for passage, copies in zip(
        shard["passage"].to_pylist(), shard["copies"].to_pylist()
    ):
        occurrences[passage] += copies
    return SuffixAutomaton.of(occurrences)


def _match_passages(
    passages: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    window_size: int,
) -> pa.RecordBatch:
    """Return the repeated spans in each passage as word offsets into its source text."""

    @cache
    def find_spans(shard: int, passage: str) -> list[tuple[int, int]]:
        return get_automaton(shard).repeated_spans(passage, window_size)

    columns = (
        passages[name].to_pylist() for name in ("node", "offset", "shard", "passage")
    )
    spans = [
        (node, offset + start, offset + end)
        for node, offset, shard, passage in zip(*columns)
        for start, end in find_spans(shard, passage)
    ]
    span_type = pa.struct({"node": pa.int64(), "start": pa.int32(), "end": pa.int32()})
    return pa.RecordBatch.from_struct_array(pa.array(spans, span_type))


def _match_by_broadcast(
    passages: DataFrame, shard: Column, window_size: int
) -> DataFrame:
    def build_serialized_automaton(rows: pa.Table) -> pa.Table:
        serialized = pickle.dumps(tuple(_build_automaton(rows)))
        return pa.table({"shard": rows["shard"][:1], "automaton": [serialized]})

    sharded = passages.withColumn("shard", shard)
    reference = sharded.groupBy("shard", "passage").agg(F.sum("copies").alias("copies"))
    automata_df = reference.groupBy("shard").applyInArrow(
        build_serialized_automaton, "shard INT, automaton BINARY"
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = cache(
            lambda shard_id: SuffixAutomaton(*pickle.loads(automata.value[shard_id]))
        )
        return (
            _match_passages(batch, load_automaton, window_size) for batch in batches
        )

    return sharded.mapInArrow(match_batches, _SPAN_SCHEMA)


def _match_in_shards(passages: DataFrame, shard: Column, window_size: int) -> DataFrame:
    def match_shard(rows: pa.Table) -> pa.Table:
        automaton = _build_automaton(rows)
        return pa.table(_match_passages(rows, lambda _: automaton, window_size))

    return (
        passages.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(match_shard, _SPAN_SCHEMA)
    )


def _count_windows(passages: DataFrame, window_size: int) -> DataFrame:
    passage_counts = passages.groupBy("passage").agg(F.sum("copies").alias("copies"))
    starts = F.explode(F.expr(f"sequence(0, size(words) - {window_size})"))
    exploded = passage_counts.withColumn("words", F.split("passage", " ")).withColumn(
        "start", starts
    )
    windows = exploded.selectExpr(
        "unhex(sha2(passage, 256)) AS digest",
        "copies",
        "start",
        f"array_join(slice(words, start + 1, {window_size}), ' ') AS run",
    )
    window_counts = windows.groupBy("run").agg(F.sum("copies").alias("total"))
    repeated = join_lookup(
        windows, window_counts.where("total > 1"), ["run"], "left_semi"
    )
    per_passage = repeated.groupBy("digest").agg(
        F.collect_list("start").alias("starts")
    )
    occurrences = passages.selectExpr(
        "node", "offset", "unhex(sha2(passage, 256)) AS digest"
    )
    matched = join_lookup(occurrences, per_passage, ["digest"]).withColumn(
        "start", F.explode("starts")
    )
    return matched.selectExpr(
        "node",
        "int(offset + start) AS start",
        f"int(offset + start + {window_size}) AS end",
    )
