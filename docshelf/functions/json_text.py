"""SQL expressions for lossless conversion between JSON text and variants.

Variants round very long numbers, and their nesting depth is limited because Spark traverses them
recursively. In the rare inputs affected, such numbers and subtrees are encoded as sentinel-prefixed
strings, which :func:`to_json_text` restores to their original form.
"""

from __future__ import annotations

# Maximum variant depth, well within the JVM's default stack size. Deeper levels are kept as text.
PARSED_DEPTH = 500
# Built-in limits of Spark's parser.
MAX_NAME_LENGTH = 50_000
MAX_VALUE_BYTES = 128 * 2**20

_UNLIMITED = 2**31 - 1
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches the start of a number that may not fit in either a decimal or a double.
_LONG_NUMBER = r"[\d.]{39}|[\d.]{19,}+[eE]|[\d.]++[eE][+-]?\d{3}"
_NEXT_LONG_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|-?+(?!{_LONG_NUMBER})[-+.\deE]++)*+)(-?\d[-+.\deE]*+)'
)
# Random, to avoid collisions with real data. A one-letter suffix identifies what it encodes.
_SENTINEL = "6f1c0d9e4b7a42d3~"


def parse_json_strict(text: str, data_type: str = "VARIANT") -> str:
    """Parse text as ``data_type``; null unless it is one complete JSON value of that type."""
    should_retry = f"length({text}) > {PARSED_DEPTH} AND {_is_valid_json(text)}"
    fallback = _parse_with_checksum(_stringify_deep_containers(text), data_type)
    return f"coalesce({_parse_with_checksum(text, data_type)}, CASE WHEN {should_retry} THEN {fallback} END)"


def verbatim(text: str, data_type: str = "VARIANT") -> str:
    """Reparse valid JSON for :func:`to_json_text`, preserving long numbers verbatim.

    If the text has no long numbers, parsing is skipped and the result is null.
    """

    def quote_and_parse(valid_json: str) -> str:
        quoted_json = f"""regexp_replace({valid_json}, r'{_NEXT_LONG_NUMBER}', '$1"{_SENTINEL}v$2"')"""
        return _parse_with_checksum(quoted_json, data_type)

    reparsed = f"coalesce({quote_and_parse(text)}, {quote_and_parse(_stringify_deep_containers(text))})"
    return (
        rf"CASE WHEN {text} RLIKE r'(?<![\d.])(?:{_LONG_NUMBER})' THEN {reparsed} END"
    )


def to_json_text(value: str) -> str:
    """Serialize a parsed value, or a map or struct of parsed values, to JSON text."""
    unwrapped = f"""regexp_replace(to_json({value}), '"{_SENTINEL}v([^"]++)"', '$1')"""
    return f"""replace(replace({unwrapped}, '{_SENTINEL}q', '"'), '{_SENTINEL}b', char(92))"""


def over_limit(text: str) -> str:
    """Check whether text that failed to parse is valid JSON over the size or name length limit."""
    strings = rf"regexp_extract_all({text}, r'{_STRING}?\s*+:?', 0)"
    has_long_name = f"exists({strings}, s -> endswith(s, ':') AND octet_length(s) > {MAX_NAME_LENGTH})"
    # A variant can be several times the size of its text.
    is_large = f"octet_length({text}) > {MAX_VALUE_BYTES // 4}"
    stripped_json = f"""regexp_replace({text}, r'{_STRING}?', '""')"""
    may_exceed_limit = (
        f"octet_length({text}) > {MAX_NAME_LENGTH} AND ({is_large} OR {has_long_name})"
    )
    return f"coalesce({may_exceed_limit} AND {_is_valid_json(stripped_json)}, false)"


def _is_valid_json(text: str) -> str:
    """Validate JSON of any depth as an unknown field, which Spark checks without recursion."""
    wrapped = f"""concat('{{"v":', {text}, ',"ok":true}}')"""
    return f"{_from_json(wrapped, 'ok BOOLEAN', _UNLIMITED)}.ok"


def _from_json(text: str, data_type: str, max_depth: int) -> str:
    return f"""from_json({text}, '{data_type}', map(
        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}',
        'maxNestingDepth', '{max_depth}'))"""


def _parse_with_checksum(text: str, data_type: str) -> str:
    """Parse ``[<text>,[<hash of text>]]``; the checksum is second only if the text is one value."""
    checksum = "concat('[', xxhash64(_text), ']')"
    wrapped = f"concat('[', _text, ',', {checksum}, ']')"
    pair = _from_json(wrapped, f"ARRAY<{data_type}>", PARSED_DEPTH + 1)
    is_valid = f"array_size(_pair) = 2 AND to_json(get(_pair, 1)) = {checksum}"
    return _let(
        "_text",
        text,
        _let("_pair", pair, f"CASE WHEN {is_valid} THEN get(_pair, 0) END"),
    )


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _stringify_deep_containers(text: str) -> str:
    """In valid JSON, encode containers deeper than ``PARSED_DEPTH`` as sentinel-prefixed text."""
    tokens = (
        rf"""regexp_extract_all({text}, r'{_STRING}|[\[\]{{}}]|[^\s"\[\]{{}}]++', 0)"""
    )
    deltas = (
        f"transform({tokens}, t -> decode(t, '[', 1, '{{', 1, ']', -1, '}}', -1, 0))"
    )
    # Compute prefix sums by doubling the stride; appending to an array would take quadratic time.
    depths = f"""aggregate(sequence(0, int(log2(length({text})))), {deltas}, (sums, power) ->
        transform(sums, (total, i) -> total + coalesce(get(sums, i - shiftleft(1, power)), 0)))"""
    return f"""array_join(zip_with({tokens}, {depths}, (t, depth) -> CASE
        WHEN depth = {PARSED_DEPTH + 1} AND t IN ('[', '{{') THEN '"{_SENTINEL}v' || t
        WHEN depth = {PARSED_DEPTH} AND t IN (']', '}}') THEN t || '"'
        WHEN depth > {PARSED_DEPTH} THEN replace(replace(t, char(92), '{_SENTINEL}b'), '"', '{_SENTINEL}q')
        ELSE t END), '')"""
