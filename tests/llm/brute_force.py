"""Brute-force reference implementations that give the expected output of each operator."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def build_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return (
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        if size
        else []
    )


def contamination(texts: list, items: list[tuple], window: int = 10) -> list[tuple]:
    """Return each text's words, contaminated word positions and matching benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for ngram in build_ngrams(words, min(window, len(words))):
            items_by_ngram[ngram].add(item_id)
    results, sizes = [], set(map(len, items_by_ngram))
    for words in map(plain_words, texts):
        hits = [
            (i, ngram)
            for n in sizes
            for i, ngram in enumerate(build_ngrams(words, n))
            if ngram in items_by_ngram
        ]
        positions = {i + offset for i, ngram in hits for offset in range(len(ngram))}
        results.append(
            (
                words,
                positions,
                {item_id for _, ngram in hits for item_id in items_by_ngram[ngram]}
                - {None},
            )
        )
    return results


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    matches = [
        ("assign", m)
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Return each row's document ID, shingle count, link count and connected component ID."""
    tokenized_docs = [split_on_whitespace(lowercase_ascii(text)) for _, text in rows]
    shingle_sets = [
        set(map(" ".join, build_ngrams(words, min(shingle_size, len(words)))))
        for words in tokenized_docs
    ]
    neighbors = defaultdict(list)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_percent * (
                len(left) + len(right) - overlap
            ):
                neighbors[i].append(j)
                neighbors[j].append(i)
    results = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier:
            frontier = {j for node in frontier for j in neighbors[node]} - visited
            visited |= frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        results.append((doc_id, len(shingle_sets[i]), len(neighbors[i]), component_id))
    return results


def remove_repeated_ngrams(texts: list, window: int) -> list[tuple[int, list[str]]]:
    """Return each text's word count and the words not covered by any repeated n-gram."""
    tokenized_docs = [split_on_whitespace(text) for text in texts]
    counts = Counter(
        ngram for words in tokenized_docs for ngram in build_ngrams(words, window)
    )
    results = []
    for words in tokenized_docs:
        starts = [
            i
            for i, ngram in enumerate(build_ngrams(words, window))
            if counts[ngram] > 1
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        results.append(
            (
                len(words),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return results
