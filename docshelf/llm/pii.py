"""Find and redact personal data, with built-in expressions only and without a shuffle.

Base patterns with strict checks are always reported. Looser generators then propose overlapping
candidates, such as local phone numbers, disguised addresses and mistyped cards. Boosted trees score
each on its format and the words around it, and a calibrated threshold for each kind selects them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.functions.scalars import hash_bucket
from docshelf.llm.boosting import BoostedTrees
from docshelf.llm.calibration import best_threshold
from docshelf.llm.corpus import unique_column_name, text_or_empty
from docshelf.llm.spans import let, matches, redact_spans, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
# The most candidates that a model is fitted to.
MAX_EXAMPLES = 20_000
# Leaving personal data in costs more than redacting a harmless number.
RECALL_WEIGHT = 2.0

# Look-behinds and possessive loops change no match. They keep very long runs from taking quadratic
# time or overflowing the stack.
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_AT = r"(?:\x20?(?:@|[\[(]at[\])])\x20?|\x20at\x20)"
_DOT = r"(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)"
_DOMAIN = rf"(?:[\w-]{{1,63}}+{_DOT}){{1,4}}[a-z]{{2,24}}"
_IPV4 = r"(?:\d{1,3}\[?\.\]?){3}\d{1,3}"
_IPV6 = r"(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}"
_CANDIDATE_PATTERNS = {
    "email": rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+(?i:{_AT}{_DOMAIN})",
    "ip": rf"(?<![\w:.])(?:{_IPV6}|{_IPV4})(?!\w)",
    "card": r"(?<!\d)\d{4}(?:[\x20.-]?\d){9,15}(?!\d)",
    "phone": r"(?<![\d+(])[+(]{0,2}\d(?:[\x20()./-]{0,2}\d){6,14}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}[\x20-]?\d{2}[\x20-]?\d{4}(?![\d-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?\d{1,3})?(?!\w)",
}

# Words shortly before a value that announce each kind, or something that isn't personal.
_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|correo|courriel",
    "ip": r"\bip|address|client|host|from",
    "card": "card|visa|amex|paid|payment|karte|carte|tarjeta",
    "phone": "phone|call|t[eé]l|mobile|fax|handy|móvil",
    "ssn": "ssn|social|taxpayer",
    "iban": "iban|account|transfer|konto|cuenta|compte",
}
_NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|serial|version|build|track|sku|total|price|\b(?:id|ref|date)\b"
)
_UNITS = r"^\x20?(?:%|[$€£]|(?:usd|eur|km|kg|ms|bytes|units|people)\b)"


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    thresholds: tuple[float, ...]


def train_pii_model(annotated: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Fit a model to at most ``max_examples`` candidates from texts whose ``spans`` are known.

    A candidate is right if a span has its kind, start and end; null lists have none. A quarter of
    the texts is held back to calibrate. Without right candidates, the model selects nothing.
    """
    offered = annotated.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        F.explode(_generate_candidates()).alias("c"),
    )
    same = F.exists(
        "spans",
        lambda span: (span["kind"] == _kind_name(F.col("c.kind")))
        & (span["start"] == F.col("c.start"))
        & (span["end"] == F.col("c.end")),
    )
    drawn = offered.orderBy("draw", "c.kind", "c.start").limit(max_examples)
    right = F.coalesce(same, F.lit(False)).cast("int")
    rows = drawn.select(
        "c.features", right, "c.kind", hash_bucket(4, "draw") == 0
    ).collect()
    if not rows:
        return PiiModel(
            BoostedTrees.fit(np.empty((0, 0)), np.empty(0)), (0.5,) * len(KINDS)
        )
    features, labels, kinds, held = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(features[~held], labels[~held], trees=30, depth=5)
    trees = trees.calibrated(features[held], labels[held])
    scores = trees.probabilities(features)
    per_kind = (held & (kinds == number) for number in range(len(KINDS)))
    thresholds = (
        best_threshold(scores[own], labels[own], RECALL_WEIGHT) for own in per_kind
    )
    return PiiModel(trees, tuple(thresholds))


def find_pii(docs: DataFrame, model: PiiModel, into: str = "pii") -> DataFrame:
    """Add the column ``into``: spans in code points, in the order of ``KINDS`` and then by start.

    Each has its ``kind``, whether it is a ``base`` match, and its ``score`` (1 for those). A
    candidate that lies within another reported span is left out. Null and empty texts get an empty
    list. Each row is searched alone, so ids and repeats play no part.
    """
    proposed = unique_column_name(docs, "candidates")
    scores = unique_column_name(docs, "scores")
    features = [f"c.features[{n}]" for n in range(len(_FEATURES))]
    scored = docs.withColumn(proposed, _generate_candidates()).withColumn(
        scores, F.expr(f"transform({proposed}, c -> {model.trees.sql(features)})")
    )
    candidates = F.zip_with(
        proposed, scores, lambda c, score: _make_span(c, c["kind"], False, score)
    )
    thresholds = F.lit(list(model.thresholds))
    selected = F.filter(
        candidates, lambda span: span["score"] >= thresholds[span["kind"]]
    )
    spans = F.concat(*(_base_spans(kind) for kind in _BASE_PATTERNS), selected)
    return scored.withColumn(into, _finalize_spans(spans)).drop(proposed, scores)


def redact_pii(docs: DataFrame, model: PiiModel, mark: str = "[PERSONAL]") -> DataFrame:
    """All rows, with ``mark`` in place of what :func:`find_pii` finds. Null stays null."""
    spans = unique_column_name(docs, "pii")
    found = find_pii(docs, model, spans)
    return found.withColumn(
        "text", redact_spans(F.col("text"), F.col(spans), mark)
    ).drop(spans)


def _kind_name(number: Column) -> Column:
    return F.lit(list(KINDS))[number]


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = F.transform(
        digits,
        lambda digit, i: F.when((i % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(
            digit
        ),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: (total + term) % 10) == 0


def _passes_validation(kind: str, value: Column) -> Column:
    match kind:
        case "ip":
            return F.concat(value, F.lit(".")).rlike(
                r"^(?:0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?\.){4}$"
            )
        case "card":
            return _count_matches(value, "[0-9]").between(16, 19) & _passes_luhn(value)
        case "phone":
            return _count_matches(value, "[0-9]").between(8, 15)
    return F.lit(True)


def _prefilter_text(kind: str) -> Column:
    """The text, or nothing if a quick look shows that it can't hold this kind."""
    sign = r"@|[\[(][aA][tT]|\x20[dD][oO][tT]\x20" if kind == "email" else "[0-9]"
    return F.when(text_or_empty().rlike(sign), text_or_empty()).otherwise("")


def _make_span(place: Column, kind: Column, base: bool, score: Column) -> Column:
    """A struct that sorts by start, then with the longest, the base and the surest first."""
    return F.struct(
        place["start"].alias("start"),
        F.array(-place["end"], F.lit(int(not base)), -score).alias("order"),
        kind.alias("kind"),
        place["end"].alias("end"),
        F.lit(base).alias("base"),
        score.alias("score"),
    )


def _base_spans(kind: str) -> Column:
    found = matches(_prefilter_text(kind), _BASE_PATTERNS[kind])
    passed = F.filter(found, lambda match: _passes_validation(kind, match["value"]))
    number = F.lit(KINDS.index(kind))
    return F.transform(
        passed, lambda match: _make_span(match, number, True, F.lit(1.0))
    )


def _match_count_feature(pattern: str) -> Callable[[Column], Column]:
    return lambda candidate: _count_matches(candidate["value"], pattern)


def _match_length_feature(pattern: str) -> Callable[[Column], Column]:
    return lambda candidate: F.length(F.regexp_extract(candidate["value"], pattern, 0))


_FEATURES: tuple[Callable[[Column], Column], ...] = (
    lambda c: c["kind"],
    *map(
        _match_count_feature,
        (".", r"\d", r"\d+", "[A-Za-z]", r"\x20", "-", r"\.", ":", "/", r"[+(\[@]"),
    ),
    *map(_match_length_feature, (r"\d+", r"\d+$")),
    lambda c: F.size(F.array_distinct(F.split(c["value"], ""))),
    lambda c: _passes_luhn(c["value"]),
    lambda c: F.regexp_like(
        F.lower(c["before"]), F.lit([_CONTEXT_PATTERNS[k] for k in KINDS])[c["kind"]]
    ),
    lambda c: F.lower(c["before"]).rlike(_NON_PII_CONTEXT_PATTERN),
    lambda c: F.lower(c["after"]).rlike(_UNITS),
    lambda c: c["before"].rlike(r"(?:[\w/$€£]|\d[\x20.,:-])\z"),
    lambda c: c["after"].rlike(r"^(?:[\w/]|[\x20.,:-]\d)"),
)


def _generate_candidates() -> Column:
    """What the generators propose: ``kind`` (its number), ``start``, ``end`` and ``features``."""

    def proposals(kind: str) -> Column:
        found = matches(_prefilter_text(kind), _CANDIDATE_PATTERNS[kind])
        return F.transform(
            found, lambda match: match.withField("kind", F.lit(KINDS.index(kind)))
        )

    def described(candidate: Column) -> Column:
        features = F.array(
            *(feature(candidate).cast("double") for feature in _FEATURES)
        )
        place = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*place, features.alias("features"))

    return F.transform(F.concat(*map(proposals, KINDS)), described)


def _finalize_spans(spans: Column) -> Column:
    """Drop the candidates that add nothing, and put the rest in their final form and order."""

    def fields(span: Column, kind: Column) -> Column:
        rest = (span[name].alias(name) for name in ("start", "end", "base", "score"))
        return F.struct(kind.alias("kind"), *rest)

    def outermost(spans: Column) -> Column:
        return let(
            F.array_prepend(prefix_scan(spans["end"], F.greatest), 0),
            lambda reached: F.filter(
                spans, lambda s, i: s["base"] | (s["end"] > reached[i])
            ),
        )

    kept = F.transform(
        let(F.sort_array(spans), outermost), lambda s: fields(s, s["kind"])
    )
    return F.transform(F.sort_array(kept), lambda s: fields(s, _kind_name(s["kind"])))
