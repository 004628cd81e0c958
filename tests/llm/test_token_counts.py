import os
import random
import sys
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lidwise.llm.token_counts import count_piece_tokens, count_tokens, read_tokenizer
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    collect_and_check_rows,
)


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def assert_matches_reference_tokenizer(spark, rows):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    for row in collect_and_check_rows(count_tokens(make_corpus_df(spark, rows)), rows):
        assert row["n_tokens"] == len(
            tokenizer.encode(row["text"] or "", add_special_tokens=False)
        )


def test_token_counts_match_reference_tokenizer(spark):
    rng = random.Random(0)
    parts = [*"ab1 \n\t'\x1c\x85\xa0\u200b\u3000é²😀."]
    parts += ["  ", "'s", "'LL", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        "a" * 100_001,
        " " * 5000 + "x",
        "=" * 4097,
        "<|endoftext|>" * 3,
        "<|endoftext",
    ]
    assert_matches_reference_tokenizer(
        spark,
        [make_document(*pair) for pair in enumerate(texts)] + make_edge_case_rows(),
    )


def test_character_classes_match_reference_tokenizer(spark):
    # Pre-tokenization splits a contraction unless it follows a letter, a digit or whitespace.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    blocks = [
        code_points[start : start + 4096] for start in range(0, len(code_points), 4096)
    ]
    rows = [
        make_document(block[0], "".join(f"{chr(code)}'s" for code in block))
        for block in blocks
    ]
    assert_matches_reference_tokenizer(spark, rows)


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    a, b, c = b"abc"
    assert (
        count_piece_tokens(
            b"abc", {(a, b): (0, 256), (b, c): (1, 257), (256, c): (2, 258)}
        )
        == 1
    )
    assert (
        count_piece_tokens(
            b"abc", {(a, b): (1, 256), (b, c): (0, 257), (256, c): (2, 258)}
        )
        == 2
    )
    assert count_piece_tokens(b"aaa", {(a, a): (0, 256), (a, 256): (1, 257)}) == 2
    assert count_piece_tokens(b"", {}) == 0


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
