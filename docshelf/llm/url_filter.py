"""Classify URLs with explicit rules, falling back to boosted trees on lexical features.

Features, rules and trees are all built-in expressions. The only join is a broadcast of the suffix
statistics, whose size is bounded by that of the training sample, so pages are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import hash_bucket, quoted
from docshelf.llm.boosting import BoostedTrees
from docshelf.llm.calibration import best_threshold
from docshelf.llm.corpus import unique_column_name, stage
from docshelf.llm.spans import let

# Maximum number of labelled URLs used for training.
MAX_EXAMPLES = 30_000
# Statistics are kept for the last one, two and three DNS labels of a host.
SUFFIX_LABELS = (1, 2, 3)
# Pseudo-count used to smooth a suffix's block rate towards the global rate.
PRIOR_EXAMPLES = 2
# Terms common in the hostnames of gambling, pornography, drug, piracy and advertising sites.
ABUSE_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "torrent",
    "viagra",
    "warez",
    "xxx",
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    threshold: float
    suffixes: pa.Table
    block_rate: float


def label_by_terms(pages: DataFrame, terms: Sequence[str] = ABUSE_TERMS) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: ``blocked`` if a host token is in ``terms``.

    The terms are not model features, so the trees generalize to structurally similar hosts.
    """
    host_tokens = F.split(_host(), "[.0-9_-]+")
    return pages.select(
        "url", F.arrays_overlap(host_tokens, F.lit(list(terms))).alias("blocked")
    )


def train_url_model(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> UrlModel:
    """Fit a model to at most ``max_examples`` distinct URLs of ``labelled`` (url, blocked).

    Suffix statistics, trees and threshold are fitted on separate folds to avoid label leakage.
    Nulls are ignored, and a URL with conflicting labels counts as blocked.
    Without blocked examples the model allows everything.
    """
    valid = labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
    deduplicated = valid.groupBy("url").agg(F.expr("max(int(blocked)) AS blocked"))
    sampled = deduplicated.orderBy(F.xxhash64("url"), "url").limit(max_examples)
    examples = stage(sampled.withColumn("fold", hash_bucket(5, "url")))

    stats_examples = examples.where("fold < 2")
    block_rate = stats_examples.agg(F.avg("blocked")).first()[0] or 0.0
    suffixes = stats_examples.select(
        "blocked", F.explode(F.array(*_suffix_hashes())).alias("suffix")
    )
    smoothed_rate = (F.sum("blocked") + PRIOR_EXAMPLES * block_rate) / (
        F.count("*") + PRIOR_EXAMPLES
    )
    statistics = suffixes.groupBy("suffix").agg(
        F.array(smoothed_rate, F.count("*")).alias("statistics")
    )
    suffix_stats = statistics.toArrow()

    featurized = _with_features(
        examples.where("fold >= 2"), "features", suffix_stats, block_rate
    )
    rows = sorted(featurized.select("features", "blocked", "fold").collect())
    if not rows:
        return UrlModel(
            BoostedTrees.fit(np.empty((0, 0)), np.empty(0)),
            0.5,
            suffix_stats,
            block_rate,
        )
    features, labels, folds = map(np.array, zip(*rows))
    holdout = folds == 4
    trees = BoostedTrees.fit(features[~holdout], labels[~holdout])
    trees = trees.calibrated(features[holdout], labels[holdout])
    threshold = best_threshold(trees.probabilities(features[holdout]), labels[holdout])
    return UrlModel(trees, threshold, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, the model's ``score``, the matched ``rule`` and the ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. If the URL is null or has no ``://``,
    host and path are empty and the model decides. The longest matching rule takes precedence, with
    ties going to the first; ``rule`` is null if none matches. Rows are classified independently,
    regardless of URL length.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    features_column = unique_column_name(pages, "features")
    featurized = _with_features(
        pages, features_column, model.suffixes, model.block_rate
    )
    num_features = len(_lexical_features()) + 2 * len(SUFFIX_LABELS)
    score = F.expr(
        model.trees.sql([f"{features_column}[{n}]" for n in range(num_features)])
    )
    scored = featurized.withColumns({"host": _host(), "path": _path(), "score": score})
    model_verdict = F.when(F.col("score") >= model.threshold, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        F.when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    return scored.drop(features_column).withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*rule_verdicts, model_verdict),
        }
    )


def _url() -> Column:
    return F.coalesce("url", F.lit(""))


def _host() -> Column:
    host = F.regexp_extract(_url(), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _path() -> Column:
    return F.regexp_extract(_url(), "://[^/?#]*([^?#]*)", 1)


def _matches_rule(rule: Rule) -> Column:
    host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
    return host_matches & F.col("path").startswith(rule.path)


def _suffix_hashes() -> list[Column]:
    return [
        F.xxhash64(F.substring_index(_host(), ".", -n), F.lit(n)) for n in SUFFIX_LABELS
    ]


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def entropy_from_run_ends(run_ends: Column) -> Column:
        run_lengths = F.transform(
            run_ends, lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
        )
        probabilities = F.transform(
            run_lengths, lambda length: length / F.element_at(run_ends, -1)
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    def entropy_from_sorted_chars(chars: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(chars))
        run_ends = F.filter(
            positions, lambda n: ~chars[n - 1].eqNullSafe(F.get(chars, n))
        )
        return let(run_ends, entropy_from_run_ends)

    return let(F.sort_array(F.split(text, "")), entropy_from_sorted_chars)


def _lexical_features() -> list[Column]:
    url, host, path = _url(), _host(), _path()
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return [
        *(F.length(part) for part in (url, host, path, query)),
        _count_characters(host, "."),
        _count_characters(path, "/"),
        _count_characters(host, "-"),
        _count_characters(url, "%@~_"),
        *(
            _count_characters(part, string.digits) / (F.length(part) + 1)
            for part in (url, host)
        ),
        _entropy(url),
        _entropy(host),
        F.regexp_count(query, F.lit("[^&]+")),
        F.lower(url).startswith("https:"),
    ]


def _with_features(
    df: DataFrame, output_column: str, suffix_stats: pa.Table, block_rate: float
) -> DataFrame:
    """Add all features as one array column. Unseen suffixes get the global rate and a 0 count."""
    stats_df = df.sparkSession.createDataFrame(suffix_stats)
    feature_arrays = [F.array(*(value.cast("double") for value in _lexical_features()))]
    joined = df
    for num_labels, suffix_hash in zip(SUFFIX_LABELS, _suffix_hashes(), strict=True):
        join_key = unique_column_name(df, f"suffix_{num_labels}")
        stats_column = unique_column_name(df, f"statistics_{num_labels}")
        lookup = F.broadcast(stats_df.toDF(join_key, stats_column))
        joined = joined.withColumn(join_key, suffix_hash).join(lookup, join_key, "left")
        feature_arrays.append(F.coalesce(stats_column, F.lit([block_rate, 0.0])))
    return joined.select(
        *map(quoted, df.columns), F.concat(*feature_arrays).alias(output_column)
    )
