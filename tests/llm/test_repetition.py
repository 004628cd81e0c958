import random
import re
from collections import Counter

import pytest

from lidwise.llm.repetition import NGRAM_LIMITS, evaluate_repetition
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    generate_text,
    collect_and_check_rows,
    split_words,
)


def reference_repetition_stats(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )

    def find_repeated_positions(n):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }

    dup_line_chars = sum(
        n * sum(map(len, split_words(line))) for line, n in line_counts.items() if n > 1
    )
    dup_ngram_chars = [
        sum(len(words[pos]) for pos in find_repeated_positions(n))
        for n in sorted(NGRAM_LIMITS)
    ]
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_repeated_positions(3)),
        "line_coverage": pytest.approx(dup_line_chars / max(word_chars, 1)),
        "ngram_coverage": pytest.approx(
            [covered / max(word_chars, 1) for covered in dup_ngram_chars]
        ),
    }


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "A ", "é# ", "a", "<b> ", "\n", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    rows = [make_document(*pair) for pair in enumerate(texts)] + make_edge_case_rows()
    for row in collect_and_check_rows(
        evaluate_repetition(make_corpus_df(spark, rows)), rows
    ):
        expected = reference_repetition_stats(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_filter_flags_at_threshold_boundaries(spark):
    def make_text(num_unique, num_repeated):
        words = [f"w{n:03}" for n in range(num_unique + num_repeated)]
        return " ".join(words + words[:num_repeated])

    banner = "\n" + "x" * 400 + "\n"
    cases = {
        make_text(49, 0): (True, False),
        make_text(50, 0): (False, True),
        make_text(80, 10): (False, True),
        make_text(79, 10): (False, False),
        make_text(50, 25): (False, False),
        make_text(49, 25): (True, False),
        banner.join(generate_text(seed, 20) for seed in range(3)): (False, False),
        None: (True, False),
    }
    result_df = evaluate_repetition(
        make_corpus_df(spark, [make_document(1, text) for text in cases])
    )
    assert {
        row.text: (row.base_failed, row.kept) for row in result_df.collect()
    } == cases
