"""Find credentials, including those whose parts look harmless alone, with built-in expressions.

A credential is a secret together with what it unlocks: an identifier or an endpoint. Base patterns
are reported wherever they occur. Weak ones, such as a user name, a URL or a random-looking string,
are reported only if an interval join finds a complementary part nearby in the same scope.
"""

from __future__ import annotations

import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshelf.llm.corpus import (
    join_findings,
    document_key,
    unique_column_name,
    stage,
    text_or_empty,
)
from docshelf.llm.spans import let, matches, redact_spans, prefix_scan

# Parts belong together when at most this many code points lie between them.
MAX_PART_DISTANCE = 200
# A scope is a paragraph, a section of a settings file or a YAML document.
SCOPE_BREAK = r"\n(?:[\x20\t\r]*+\n|\[|---)"


class SecretPart(NamedTuple):
    """A match of ``pattern`` counts if ``check`` is found in it."""

    kind: str
    role: str
    base: bool
    pattern: str
    check: str = ""


def _assignment_pattern(names: str, value: str) -> str:
    return rf"""(?i:{names})["']?\x20*[:=]\x20*["']?{value}"""


_VALUE = "[A-Za-z0-9+/_.=-]"
_KEY_NAMES = "pass(?:wd|word)?|pwd|secret|token|key|auth"
_LOGIN_NAMES = (
    "user(?:_?name)?|login|account(?:_?name)?|(?:account|app|client|key|user)_?s?id"
)

SECRET_PARTS = (
    SecretPart(
        "assign",
        "secret",
        True,
        _assignment_pattern("password|passwd|secret|token|api_?key", f"{_VALUE}+"),
        check="^" + _assignment_pattern("[a-z_]+", f"{_VALUE}{{6}}"),
    ),
    SecretPart("access", "identifier", True, "AKIA[A-Z0-9]{16,}"),
    SecretPart("hex", "secret", True, "[0-9a-f]{24,}"),
    SecretPart(
        "key",
        "secret",
        False,
        _assignment_pattern(f"(?<![a-z])(?:{_KEY_NAMES})", r"[!#-&*-:=?-~]{3,}"),
    ),
    SecretPart(
        "random",
        "secret",
        False,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}=*",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{32,128}$",
    ),
    SecretPart(
        "login",
        "identifier",
        False,
        _assignment_pattern(f"(?<![a-z])(?:{_LOGIN_NAMES})", r"[\w.@+-]+"),
    ),
    SecretPart(
        "endpoint", "endpoint", False, r"(?<![a-z])[a-z][a-z0-9+]{1,15}://[\w.:@%+~-]+"
    ),
    SecretPart(
        "host",
        "endpoint",
        False,
        _assignment_pattern("(?<![a-z])(?:host(?:name)?|server)", r"[\w.:-]+"),
    ),
)
_SPAN_FIELDS = ("start", "part", "end", "kind", "base")


def find_secrets(docs: DataFrame, reach: int = MAX_PART_DISTANCE) -> DataFrame:
    """Add ``secrets``: spans in code points, by start and then in the order of ``PARTS``.

    Each has its ``kind``, whether that is a ``base`` kind, and whether it is ``linked`` to a
    complementary part. A weak part that lies within a base one is not listed again. Null and empty
    texts get an empty list, and repeated rows get the same list.
    """
    found = join_findings(docs, _collect_secret_spans(docs, reach))
    return found.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame, mark: str = "[SECRET]", reach: int = MAX_PART_DISTANCE
) -> DataFrame:
    """All rows, with ``mark`` in place of what :func:`find_secrets` finds. Null stays null."""
    spans = unique_column_name(docs, "secrets")
    found = join_findings(
        docs, _collect_secret_spans(docs, reach).withColumnRenamed("secrets", spans)
    )
    return found.withColumn(
        "text", redact_spans(F.col("text"), F.col(spans), mark)
    ).drop(spans)


def _match_spans(number: int, pattern: str, check: str = "") -> Column:
    passed = F.filter(
        matches(text_or_empty(), pattern), lambda match: match["value"].rlike(check)
    )
    return F.transform(
        passed,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(number).alias("part"),
            match["end"].alias("end"),
        ),
    )


def _find_parts(docs: DataFrame) -> DataFrame:
    """The parts of each document, each with the number of its ``scope``."""
    telling = []
    supporting = [_match_spans(-1, SCOPE_BREAK)]
    for number, part in enumerate(SECRET_PARTS):
        marks = _match_spans(number, part.pattern, part.check)
        (telling if part.base or part.role == "secret" else supporting).append(marks)

    def with_scopes(marks: Column) -> Column:
        breaks = F.transform(marks, lambda mark: (mark["part"] < 0).cast("int"))
        scopes = prefix_scan(breaks, operator.add)
        return F.zip_with(
            marks, scopes, lambda mark, scope: mark.withField("scope", scope)
        )

    def completed(found: Column) -> Column:
        """Most texts have nothing that could be reported, and are not searched any further."""
        in_order = F.sort_array(F.concat(found, *supporting))
        return F.when(F.size(found) > 0, let(in_order, with_scopes))

    rows = docs.select(document_key(), "text")
    found = rows.select("document", F.inline(let(F.concat(*telling), completed)))
    traits = {
        name: F.lit([getattr(part, name) for part in SECRET_PARTS])[F.col("part")]
        for name in ("kind", "role", "base")
    }
    return found.where("part >= 0").distinct().withColumns(traits)


def _explode_to_bins(parts: DataFrame, reach: int, margin: int) -> DataFrame:
    """One row for each cell of ``reach`` code points that a part touches, with its margin."""
    cells = f"sequence(greatest(start - {margin}, 0) DIV {reach}, (end + {margin}) DIV {reach})"
    return parts.withColumn("cell", F.explode(F.expr(cells)))


def _collect_secret_spans(docs: DataFrame, reach: int) -> DataFrame:
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = stage(_find_parts(docs))
    # A cell has room for a bounded number of parts, so the join grows in step with the text.
    own = _explode_to_bins(parts, reach, reach).alias("own")
    other = _explode_to_bins(parts, reach, 0)
    nearby = own.join(other.alias("other"), ["document", "scope", "cell"])
    gap = "greatest(other.start - own.end, own.start - other.end)"
    complementary = "(own.role = 'secret') != (other.role = 'secret')"
    per_part = nearby.groupBy("document", *(f"own.{name}" for name in _SPAN_FIELDS))
    judged = per_part.agg(
        F.expr(f"any({complementary} AND {gap} BETWEEN 0 AND {reach}) AS linked"),
        F.expr(
            "any(other.base AND other.start <= own.start AND own.end <= other.end) AS within"
        ),
    )
    in_order = f"sort_array(collect_list(struct({', '.join(_SPAN_FIELDS)}, linked)))"
    listed = (
        f"transform({in_order}, s -> struct(s.kind, s.start, s.end, s.base, s.linked))"
    )
    reported = judged.where("base OR linked AND NOT within")
    return reported.groupBy("document").agg(F.expr(listed).alias("secrets"))
