"""Score toxicity by comparing compressed window sizes under two zstandard dictionaries.

Toxic texts consist mostly of non-toxic words, so dictionaries trained directly on each class
differ mainly by noise. Instead, both share a background dictionary trained on non-toxic text,
extended with hard negatives (benign words that resemble toxic ones). The toxic dictionary also
holds the discriminative toxic words. A window's gain is the number of bytes the toxic dictionary
saves, which is 0 for most non-toxic windows. A logistic regression fitted on labelled texts maps
the size and frequency of those gains to a probability.
"""

from __future__ import annotations

import bisect
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docshelf.llm.calibration import fit_logistic
from docshelf.llm.corpus import stage, text_or_empty
from docshelf.llm.words import sizes_to_offsets, iter_slices, to_list_array
from docshelf.operators.ranking import first_per_group
from docshelf.session import run_concurrently

# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 10_000
WINDOW_BYTES = 384
WINDOW_OVERLAP = 24
# Gain thresholds in bytes. The fraction of a text's windows that reach each one is a feature.
GAIN_THRESHOLDS = (2, 4, 7)

BACKGROUND_BYTES = 8192
# Limits on the dictionary inputs: stems, toxic words and background words.
MAX_STEMS = 2000
MAX_WORDS = 4000
MAX_ORDINARY_WORDS = 50_000
MAX_WORD_LENGTH = 32
# Minimum ratio of a candidate stem's frequency in toxic examples to that in non-toxic ones.
MIN_LIFT = 25
# An example with this many selected stems is covered and no longer counts towards new stems.
COVERAGE_THRESHOLD = 2
# A stem that occurs in this fraction of toxic examples is selected regardless of coverage.
PREVALENCE_THRESHOLD = 0.1

_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_OTHER_PUNCTUATION = r"[\xA0-\xBF\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Padding keeps a window's block compressible and both ends searchable, so every match counts.
_PADDING_TEMPLATE = bytes(1) + b"%b" + bytes(32)
_MAX_GAIN = 12


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and the logistic regression weights (intercept last)."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: tuple[float, ...] = ()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to at most ``max_examples`` documents with ``labels`` (doc_id, toxic 0 or 1).

    Null ids and labels are ignored, and an id with conflicting labels counts as toxic. If a class
    is missing or no discriminative stems are found, the model scores every text 0.
    """
    examples = stage(_sample_examples(docs, labels, max_examples))
    occurrences = examples.select("example", "toxic", F.explode("words").alias("word"))
    occurrences = occurrences.where(F.length("word") <= MAX_WORD_LENGTH)
    class_counts = F.sum("toxic").alias("toxic"), F.expr("sum(1 - toxic) AS ordinary")
    word_counts = stage(occurrences.groupBy("word").agg(*class_counts))
    stems, ordinary_words = run_concurrently(
        docs.sparkSession,
        lambda: _select_covering_stems(
            _rank_toxic_stems(occurrences.where("toxic = 1"), word_counts)
        ),
        lambda: _most_frequent_words(word_counts, "ordinary", MAX_ORDINARY_WORDS),
    )
    if not stems:
        return ToxicityModel()
    toxic_words = _most_frequent_words(
        word_counts.where(F.arrays_overlap(_stems(), F.lit(stems))), "toxic", MAX_WORDS
    )
    benign_words = sorted(set(ordinary_words) - set(toxic_words))
    model = ToxicityModel(
        *_build_dictionaries(
            toxic_words, _find_hard_negatives(toxic_words, benign_words), ordinary_words
        )
    )
    feature_rows = examples.select(
        "example", "toxic", _compression_features(model)
    ).collect()
    _, targets, features = zip(*sorted(feature_rows))
    weights = fit_logistic(np.array(features), np.array(targets))
    return replace(model, weights=tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, based only on its text.

    Null text is scored as an empty string, which has one window with zero gain.
    """
    return docs.withColumn("score", _predict_probability(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that :func:`score_toxicity` scores below ``threshold``."""
    return docs.where(_predict_probability(model) < threshold)


def _normalize_text() -> Column:
    return F.regexp_replace(F.lower(text_or_empty()), _OTHER_PUNCTUATION, " ")


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts by id hash and add their distinct ``words``.

    Near-duplicates are removed by keeping one text per MinHash of its word trigrams.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) AS toxic"))
    sampled = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    trigram_hashes = "transform(words, (w, i) -> xxhash64(toxic, w, get(words, i + 1), get(words, i + 2)))"
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(_normalize_text(), F.lit(_WORD), 0)
    )
    hashed = tokenized.withColumn(
        "example", F.expr(f"coalesce(array_min({trigram_hashes}), toxic)")
    )
    with_distinct_words = hashed.withColumn("words", F.array_distinct("words"))
    deduplicated = first_per_group(with_distinct_words, ["example"], ["doc_id", "text"])
    return first_per_group(deduplicated, ["doc_id"], ["example"])


def _stems() -> Column:
    """Return the prefixes of ``word`` from length 3 up. A trailing space marks the whole word."""
    lengths = "sequence(3, greatest(length(word) + 1, 3))"
    return F.expr(f"transform({lengths}, n -> left(concat(word, ' '), n))")


def _most_frequent_words(
    word_counts: DataFrame, count_column: str, limit: int
) -> list[str]:
    ranked = (
        word_counts.where(F.col(count_column) > 0)
        .orderBy(F.desc(count_column), "word")
        .limit(limit)
    )
    return ranked.select("word").toArrow()["word"].to_pylist()


def _rank_toxic_stems(
    toxic_occurrences: DataFrame, word_counts: DataFrame
) -> list[Row]:
    """Return the stems overrepresented in toxic examples, best first, with their ``examples``."""
    toxic_total, ordinary_total = word_counts.agg(
        F.sum("toxic"), F.sum("ordinary")
    ).first()
    if not toxic_total or not ordinary_total:
        return []
    per_stem = word_counts.withColumn("stem", F.explode(_stems())).groupBy("stem")
    counts = per_stem.agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    surplus = F.col("toxic") - (F.col("ordinary") + 0.5) * (
        MIN_LIFT * toxic_total / ordinary_total
    )
    order = F.desc("surplus"), F.desc(F.length("stem")), "stem"
    candidates = counts.withColumn("surplus", surplus).where(
        "surplus > 0 AND toxic >= 3"
    )
    top_stems = F.broadcast(
        candidates.orderBy(*order).limit(MAX_STEMS).select("stem", "surplus")
    )
    matches = toxic_occurrences.select(
        "example", F.explode(_stems()).alias("stem")
    ).join(top_stems, "stem")
    per_example = (
        matches.groupBy("stem", "surplus", "example").count().groupBy("stem", "surplus")
    )
    examples = F.map_from_entries(F.collect_list(F.struct("example", "count"))).alias(
        "examples"
    )
    return per_example.agg(examples).orderBy(*order).take(MAX_STEMS)


def _select_covering_stems(candidates: Sequence[Row]) -> list[str]:
    """Greedily select stems that add coverage or are prevalent among toxic examples.

    This excludes the incidental words of a toxic text that has many near-duplicates.
    """
    selected: list[str] = []
    coverage: Counter[int] = Counter()
    prevalence_cutoff = PREVALENCE_THRESHOLD * len(
        {example for row in candidates for example in row.examples}
    )
    for stem, _, examples in candidates:
        if len(examples) < 2 or stem.startswith(tuple(selected)):
            continue
        if any(other.startswith(stem) for other in selected):
            continue
        added_coverage = sum(
            count
            for example, count in examples.items()
            if coverage[example] < COVERAGE_THRESHOLD
        )
        if added_coverage >= 2 or len(examples) >= prevalence_cutoff:
            selected.append(stem)
            coverage.update(examples)
    return selected


def _find_hard_negatives(
    toxic_words: Sequence[str], benign_words: Sequence[str]
) -> list[str]:
    """Match each toxic word by longest common prefix in ``benign_words``, which must be sorted."""
    negatives = set()
    for word in toxic_words:
        index = bisect.bisect(benign_words, word)
        neighbours = benign_words[max(index - 1, 0) : index + 1]
        negatives.add(
            max(
                neighbours,
                key=lambda n: len(os.path.commonprefix([n, word])),
                default="",
            )
        )
    return sorted(negatives)


def _build_dictionaries(
    toxic_words: Sequence[str],
    hard_negatives: Sequence[str],
    ordinary_words: Sequence[str],
) -> tuple[bytes, bytes]:
    samples = _encode_word_prefixes(
        [" ".join(ordinary_words[start::256]).encode() for start in range(256)]
    )
    background = b"".join(samples)
    if len(background) > 4 * BACKGROUND_BYTES:
        background = zstandard.train_dictionary(
            BACKGROUND_BYTES, samples, k=32, d=6
        ).as_bytes()
    # Matches near the end of a dictionary are cheapest, so the most frequent words go last.
    encoded_toxic, encoded_negatives = _encode_word_prefixes(
        [" ".join(words).encode() for words in (toxic_words[::-1], hard_negatives)]
    )
    ordinary_content = background + encoded_negatives + b"\x01" * 8
    return encoded_toxic + ordinary_content, ordinary_content


def _encode_word_prefixes(texts: Sequence[bytes]) -> list[bytes]:
    """Encode texts so that the compressor only matches word prefixes.

    Each byte of a word becomes a two-byte checksum of the prefix up to it, and each separator two
    spaces. Doubling the length makes even a short word save more bytes than its match costs.
    """
    data = np.frombuffer(b"".join(b" %b " % text for text in texts), np.uint8)
    offsets = sizes_to_offsets([len(text) + 2 for text in texts])
    in_word = _IS_WORD_BYTE[data]
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask]
    in_word = in_word[keep_mask]
    positions = np.arange(len(data), dtype=np.int32)
    word_starts = np.maximum.accumulate(np.where(in_word, 0, positions))
    weights = (positions - word_starts).astype(np.uint16) ** 3 * 40_502 + 12_345
    prefix_sums = np.cumsum(data * weights, dtype="<u2")
    encoded = (prefix_sums - prefix_sums[word_starts] + 0x2020).tobytes()
    sizes = 2 * np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    return [encoded[start:end] for start, end in pairwise(sizes_to_offsets(sizes))]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        window_log=19,
        hash_log=17,
        chain_log=16,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compression_features(model: ToxicityModel) -> Column:
    """Compute a text's top two gains, length, and fraction of windows reaching each threshold."""

    @F.arrow_udf("ARRAY<DOUBLE>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_toxic = _build_compressor(model.toxic).compress
        compress_ordinary = _build_compressor(model.ordinary).compress
        for texts in iter_slices(batches):
            text_windows = [
                _split_windows(text)
                for text in _encode_word_prefixes(texts.cast(pa.binary()).to_pylist())
            ]
            gains = [
                len(compress_ordinary(w)) - len(compress_toxic(w))
                for windows in text_windows
                for w in windows
            ]
            features = _summarize_gains(
                np.array(gains), np.array([len(windows) for windows in text_windows])
            )
            yield to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
            )

    return extract_features(_normalize_text())


def _split_windows(text: bytes) -> list[bytes]:
    window_size = WINDOW_BYTES + WINDOW_OVERLAP
    return [
        _PADDING_TEMPLATE % text[start : start + window_size]
        for start in range(0, len(text), WINDOW_BYTES)
    ]


def _summarize_gains(gains: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    meets_threshold = gains[:, None] >= np.arange(1, _MAX_GAIN + 1)
    counts = np.add.reduceat(
        meets_threshold, sizes_to_offsets(window_counts)[:-1], dtype=np.int64
    )
    fractions = counts[:, np.array(GAIN_THRESHOLDS) - 1] / window_counts[:, None]
    max_gain = (counts >= 1).sum(axis=1)
    second_gain = (counts >= 2).sum(axis=1)
    return np.column_stack(
        [max_gain, second_gain, np.log(window_counts), 4 * np.sqrt(fractions)]
    )


def _predict_probability(model: ToxicityModel) -> Column:
    if not model.weights:
        return F.lit(0.0)
    *weights, intercept = model.weights
    terms = F.zip_with(
        _compression_features(model),
        F.lit(weights),
        lambda value, weight: value * weight,
    )
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term))
    )
