"""Byte-pair encoding and decoding using the vocabulary file of a public tokenizer.

Each word starts as a doubly linked list of bytes. Adjacent pairs are popped from a priority queue
by merge rank, skipping stale entries whose symbols have changed. Output matches the
``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.words import sizes_to_offsets, iter_slices, to_list_array

# Limits for the per-task token id cache. It is cleared when full, and longer words are not cached.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 64

# Default byte-level pre-tokenizer pattern, used when the tokenizer file does not specify one.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


class BytePairTokenizer:
    """Column functions for a ``tokenizer.json`` file, which is loaded on the driver and broadcast.

    Null text is treated as empty and encodes to no ids. Null lists decode to an empty string, and
    null or unknown ids are skipped. Rows are processed independently, without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = spark.sparkContext.broadcast(
            _tables(json.loads(Path(path).read_bytes()))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        tables = self._tables

        @F.arrow_udf("ARRAY<INT>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(tables.value)
            return (
                _unpack_ids(encoder.encode(texts)) for texts in iter_slices(batches)
            )

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens."""
        tables = self._tables

        @F.arrow_udf("STRING")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_build_decoder(tables.value), batches)

        return decode(F.coalesce(ids, F.array()))

    def encode_and_decode(self, text: Column | str) -> Column:
        """Compute ``packed_ids`` (32-bit little-endian) and the ``decoded`` text in one pass."""
        tables = self._tables

        @F.arrow_udf("packed_ids BINARY, decoded STRING")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(tables.value)
            decode = _build_decoder(tables.value)
            for texts in iter_slices(batches):
                packed = encoder.encode(texts)
                columns = [pa.array(packed, pa.binary()), decode(_unpack_ids(packed))]
                yield pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

        return round_trip(text)


def _get_steps(section: dict | None, steps_key: str) -> list[dict]:
    return [] if section is None else section.get(steps_key, [section])


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": word},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return word
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return functools.partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return functools.partial(
                regex.compile(pattern).sub, content.replace("\\", r"\\")
            )
        case {"type": "Lowercase"}:
            # Lowercase per character: a word-final capital sigma must not become a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"unsupported normalizer: {step}")


def _tables(spec: dict) -> dict:
    """Build plain-data lookup tables from a tokenizer spec. Raise on unsupported settings."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = (spec["decoder"] or {}).get("type")
    unsupported = [
        model["type"] != "BPE" or decoder not in (None, "ByteLevel"),
        *map(
            model.get,
            ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges"),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(token["normalized"] and spec["normalizer"] for token in added_tokens),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE models are supported")
    normalizers = _get_steps(spec["normalizer"], "normalizers")
    for step in normalizers:
        _build_normalizer(step)

    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
    suffix = model["end_of_word_suffix"] or ""
    id_to_bytes: list[bytes | None] = [None] * (
        max((vocab | special_tokens).values()) + 1
    )
    for token, token_id in (vocab | special_tokens).items():
        is_byte_level = decoder and all(char in _CHAR_TO_BYTE for char in token)
        id_to_bytes[token_id] = (
            bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
        )
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return {
        "normalizers": normalizers,
        "word": _word_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers")),
        "recent": _version_dependent_char_pattern(),
        "splitter": json.dumps(spec | empty_model),
        "special": special_tokens,
        "inner_bytes": [vocab[char] for char in alphabet],
        "last_bytes": [vocab[char + suffix] for char in alphabet],
        "ranks": {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        "merged": [vocab[left + right] for left, right in merges],
        "spellings": pa.array(id_to_bytes, pa.binary()),
        "separator": b"" if decoder else b" ",
    }


@functools.cache
def _version_dependent_char_pattern() -> str:
    """Build a regex matching characters whose properties may depend on the Unicode version."""
    is_stable = [
        unicodedata.ucd_3_2_0.category(char) != "Cn"
        or unicodedata.category(char) == "So"
        for char in map(chr, range(0x20000))
    ]
    ranges = np.flatnonzero(np.diff(is_stable, prepend=False, append=False)).reshape(
        -1, 2
    )
    return (
        "[^" + "".join(rf"\U{start:08x}-\U{end - 1:08x}" for start, end in ranges) + "]"
    )


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first on ties, until no merges apply."""
    get_rank, count = ranks.get, len(symbols)
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    queue = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(queue)
    # One sentinel node marks both ends of the list. It and deleted nodes are -1, which never merges.
    nodes = [*symbols, -1]
    prev_idx = [*range(-1, count)]
    next_idx = [*range(1, count + 1)]
    while queue:
        rank, left = heappop(queue)
        right = next_idx[left]
        if nodes[left] < 0 or get_rank((nodes[left], nodes[right])) != rank:
            continue
        symbol = nodes[left] = merged_ids[rank]
        nodes[right] = -1
        predecessor = prev_idx[left]
        successor = next_idx[right]
        next_idx[left], prev_idx[successor] = successor, left
        if (rank := get_rank((nodes[predecessor], symbol))) is not None:
            heappush(queue, (rank, predecessor))
        if (rank := get_rank((symbol, nodes[successor]))) is not None:
            heappush(queue, (rank, left))
    return [symbol for symbol in nodes if symbol >= 0]


class _Encoder(dict):
    """Per-task encoder that also acts as a cache from word to packed token ids."""

    def __init__(self, tables: dict) -> None:
        super().__init__()
        self.tables = tables
        self.normalizers = [_build_normalizer(step) for step in tables["normalizers"]]
        self.word = regex.compile(tables["word"])
        self.recent = re.compile(tables["recent"])
        special_tokens = sorted(tables["special"], key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.splitter = tokenizers.Tokenizer.from_str(tables["splitter"])

    def __missing__(self, word: str) -> bytes:
        tables, word_bytes = self.tables, word.encode()
        symbols = [*map(tables["inner_bytes"].__getitem__, word_bytes)]
        symbols[-1] = tables["last_bytes"][word_bytes[-1]]
        ids = merge_symbols(symbols, tables["ranks"], tables["merged"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [b"".join(self._pieces(text or "")) for text in texts.to_pylist()]

    def _pieces(self, text: str) -> Iterator[bytes]:
        for index, part in enumerate(self.special.split(text)):
            if index % 2:
                yield struct.pack("<I", self.tables["special"][part])
            else:
                yield b"".join(map(self.__getitem__, self._words(part)))

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and self.recent.search(text):
            return self._words_by_library(text)
        for normalize in self.normalizers:
            text = normalize(text)
        return self.word.findall(text, concurrent=False)

    def _words_by_library(self, text: str) -> list[str]:
        """Pre-tokenize with ``tokenizers``. Slower, but uses the reference Unicode tables."""
        if self.splitter.normalizer:
            text = self.splitter.normalizer.normalize_str(text)
        pre_tokens = self.splitter.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(_CHAR_TO_BYTE.get, word)).decode() for word, _ in pre_tokens]


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), "<i4")
    return to_list_array(ids, sizes_to_offsets([len(row) // 4 for row in packed]))


def _build_decoder(tables: dict) -> Callable[[pa.ListArray], pa.Array]:
    id_to_bytes = tables["spellings"]
    in_vocab = np.append(id_to_bytes.is_valid().to_numpy(zero_copy_only=False), False)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = in_vocab[np.clip(ids, -1, len(id_to_bytes))]
        offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(id_to_bytes.take(ids[is_known]), offsets), tables["separator"]
        )
        return pa.array(
            [row.decode(errors="replace") for row in joined.to_pylist()], pa.string()
        )

    return decode
