import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from docshelf.llm.bpe import BytePairTokenizer, merge_symbols
from tests.helpers import make_df
from tests.llm.texts import (
    to_multiset,
    collect_row_multiset,
    documents,
    make_rows_with_edge_cases,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_texts():
    rng = random.Random(2)
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        "It's 2024, they'LL say: e\u0301 = é ≠ E\u0301, ½ ² ٣",
        "ǅ ß ẞ ΣΟΦΟΣ\x85\x1f\u2028\u200b\ufeff!",
        "<|endoftext|>before<|startoftext|> <|ENDOFTEXT|> after<|endoftext|>",
        "a" * 30_001,
        *(" a".join(chars[start : start + 64]) for start in range(0, len(chars), 64)),
        *("".join(rng.choices(chars[:0x400], k=60)) for _ in range(300)),
        *("".join(rng.choices("ab '\nst1.\u0301Σé", k=60)) for _ in range(300)),
    ]


def test_lower_ranks_merge_first_and_stale_pairs_are_skipped():
    assert merge_symbols([1, 2, 3], {(2, 3): 0, (1, 2): 1}, [23, 12]) == [1, 23]
    assert merge_symbols([1] * 5, {(1, 1): 0, (11, 1): 1}, [11, 111]) == [11, 111]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rows = make_rows_with_edge_cases(make_edge_case_texts())
    tokenizer = BytePairTokenizer(spark, get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encoded_df = documents(spark, rows).withColumn("ids", tokenizer.encode("text"))
    actual = collect_row_multiset(
        encoded_df.withColumn("back", tokenizer.decode("ids")), "doc_id", "ids", "back"
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert actual == to_multiset(
        (doc_id, token_ids, reference.decode(token_ids, skip_special_tokens=False))
        for (doc_id, _), token_ids in zip(rows, expected_ids)
    )


def test_byte_level_round_trip_is_lossless(spark):
    rows = make_rows_with_edge_cases(make_edge_case_texts()[:50])
    round_trip = BytePairTokenizer(
        spark, get_tokenizer_path(TOKENIZER_FILES[1])
    ).encode_and_decode("text")
    actual = collect_row_multiset(
        documents(spark, rows).withColumn("back", round_trip["decoded"]), "back"
    )
    assert actual == to_multiset((text or "",) for _, text in rows)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_skips_null_and_unknown_ids(spark, name):
    ids_df = make_df(
        spark, "ids ARRAY<INT>", [(None,), ([],), ([127, None, -4, 999_999, 64],)]
    )
    decoded = ids_df.select(
        BytePairTokenizer(spark, get_tokenizer_path(name)).decode("ids")
    ).collect()
    expected = Tokenizer.from_file(get_tokenizer_path(name)).decode([127, 64])
    assert [row[0] for row in decoded] == ["", "", expected]


def test_rejects_unsupported_normalizer(spark, tmp_path):
    spec = json.loads(Path(get_tokenizer_path(TOKENIZER_FILES[0])).read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        BytePairTokenizer(spark, str(tmp_path / "other.json"))


def test_handles_empty_input(spark):
    ids = BytePairTokenizer(spark, get_tokenizer_path(TOKENIZER_FILES[0])).encode(
        "text"
    )
    assert not collect_row_multiset(documents(spark, []).withColumn("ids", ids), "ids")
