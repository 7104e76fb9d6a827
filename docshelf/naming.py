"""Property naming conventions: camelCase in JSON, snake_case in columns, slash-separated paths.

A path prefixes each property name with ``/`` and uses ``/[]`` for any array element. A name that
is empty or contains anything but ASCII letters, digits and underscores is double-quoted.
"""

from __future__ import annotations

import re

ANY_ELEMENT = "/[]"
PLAIN_NAME = re.compile(r"[A-Za-z0-9_]+")
_PATH_SEGMENT = re.compile(r'/(?:"(.*?)"|([^/]*))(?=/|\Z)', re.DOTALL)


def property_name(column: str) -> str:
    """Convert ``category_name`` to ``categoryName``, preserving any leading underscore."""
    return re.sub(r"(?<=[A-Za-z0-9])_([a-z])", lambda match: match[1].upper(), column)


def column_name(path: str) -> str:
    """``/categoryName`` becomes ``category_name`` and ``/specs/colour`` ``specs_colour``."""
    flattened = "_".join(PLAIN_NAME.findall(path))
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", flattened).lower()


def path_step(name: str | None) -> str:
    """Return the path segment for a property name, or the array wildcard for None."""
    if name is None:
        return ANY_ELEMENT
    return f"/{name}" if PLAIN_NAME.fullmatch(name) else f'/"{name}"'


def path_names(path: str) -> list[str | None]:
    """Parse ``path`` into property names, with None for an array element."""
    if path and not path.startswith("/"):
        raise ValueError(f"a property path starts with '/': {path!r}")
    return [
        None if unquoted == "[]" else quoted or unquoted
        for quoted, unquoted in _PATH_SEGMENT.findall(path)
    ]


def canonical_path(path: str) -> str:
    """Quote segments of ``path`` only where needed, so that equivalent paths compare equal."""
    return "".join(path_step(name) for name in path_names(path))
