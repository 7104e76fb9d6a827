"""Find, merge and remove text spans within a row using built-in Spark expressions.

A span is a struct with zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 32
# Spark scans from the start of a string to find a code point, so split long texts into pages first.
_PAGE_CHARACTERS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Doubling the stride at each step takes O(n log n) work. Appending to an array would take O(n^2).
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        strides = F.transform(steps, lambda step: F.pow(2.0, step).cast("int"))
        return F.aggregate(strides, values, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with code point offsets.

    Each span also has the matched ``value`` and some unmatched context ``before`` and ``after`` it.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def uncovered_spans(spans: Column, length: Column) -> Column:
    """Return the sorted, non-empty intervals of ``[0, length)`` that no span covers.

    With starts and ends sorted independently, a gap can only lie between the i-th end and the next start.
    """
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), length.cast("int"))
    gaps = F.zip_with(
        ends, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def covered_length(spans: Column, length: Column) -> Column:
    """Count the positions in ``[0, length)`` covered by at least one span."""
    return F.aggregate(
        uncovered_spans(spans, length),
        length,
        lambda acc, gap: acc - (gap["end"] - gap["start"]),
    )


def remove_word_spans(text: Column, spans: Column, word_pattern: str) -> Column:
    """Remove from ``text`` the matches of ``word_pattern`` whose word indices fall in a span.

    Each word is removed along with its trailing separator. All other formatting is preserved.
    """

    def rebuild(words: Column, separators: Column) -> Column:
        retained_spans = uncovered_spans(spans, F.size(words))
        word_indices = F.flatten(
            F.transform(retained_spans, lambda s: F.sequence(s["start"], s["end"] - 1))
        )
        segments = F.transform(
            word_indices, lambda i: F.concat(words[i], separators[i + 1])
        )
        return F.concat(separators[0], F.array_join(segments, ""))

    cleaned_text = let(
        F.regexp_extract_all(text, F.lit(word_pattern), 0),
        lambda words: let(
            F.split(text, word_pattern), lambda separators: rebuild(words, separators)
        ),
    )
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(text)


def redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range of code points covered by ``spans`` with one ``replacement``."""

    def rebuild(spans: Column) -> Column:
        gaps = uncovered_spans(spans, F.length(text))
        segments = let(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0),
            lambda pages: F.transform(gaps, lambda gap: _extract_span_text(pages, gap)),
        )
        leading_pad = F.array(F.when(F.array_min(spans["start"]) == 0, ""))
        trailing_pad = F.array(F.when(F.array_max(spans["end"]) == F.length(text), ""))
        redacted = F.array_join(
            F.concat(leading_pad, segments, trailing_pad), replacement
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(spans, rebuild)


def _extract_span_text(pages: Column, span: Column) -> Column:
    first_page, last_page = (
        (span[field] / _PAGE_CHARACTERS).cast("int") for field in ("start", "end")
    )
    page_text = F.array_join(
        F.transform(F.sequence(first_page, last_page), lambda i: F.get(pages, i)), ""
    )
    return page_text.substr(
        span["start"] % _PAGE_CHARACTERS + 1, span["end"] - span["start"]
    )
