import random
import re

import pytest

from lidwise.llm.license_templates import COMMON_NAMES, NOTICES, Template
from lidwise.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    lower_ascii,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_and_check_rows,
)


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def test_finds_all_exact_template_matches(spark):
    templates = [
        *COMMON_NAMES,
        Template("one", "gnu"),
        Template("overlap", "mit mit mit mit"),
    ]
    rng = random.Random(0)
    vocabulary = (
        "MIT mit mit License license Apache general public gnu MİT licenseé 2".split()
    )
    texts = [
        "".join(word + rng.choice(" _-\n,") for word in rng.choices(vocabulary, k=n))
        for n in range(150)
    ]
    null_id_rows = [make_document(None, "MIT license, MIT license")] * 2 + [
        make_document(None, "general public")
    ]
    rows = (
        [make_document(*pair) for pair in enumerate(texts)]
        + null_id_rows
        + make_edge_case_rows()
    )
    scanned_df = scan_licenses(make_corpus_df(spark, rows), templates)
    assert not any(
        operator in get_executed_plan(scanned_df)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )
    for row in collect_and_check_rows(scanned_df, rows):
        words = split_license_words(row["text"])
        expected = [
            (start, start + len(phrase), index, templates[index].label, 1.0)
            for index, phrase in enumerate(
                split_license_words(template.text) for template in templates
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        assert [tuple(match.values()) for match in row["licenses"]] == sorted(expected)


def test_edited_notices_are_scored_by_word_edit_distance(spark):
    notice = split_license_words(
        next(template.text for template in NOTICES if template.label == "mit")
    )
    num_words = len(notice)
    cases = [
        (notice, [1]),
        (notice + notice, [1, 1]),
        (
            notice[:10] + ["quite", "freely"] + notice[10:30] + notice[31:],
            [1 - 3 / num_words],
        ),
        (notice[:10] + ["x", notice[11], "y"] + notice[13:], [1 - 2 / num_words]),
        (notice[: num_words // 2], []),
        (notice[24:] + notice[:24], []),
        (sorted(notice), []),
    ]
    rows = [
        make_document(
            n, f"{generate_text(n, 7)} {' '.join(words).upper()}. {generate_text(n, 5)}"
        )
        for n, (words, _) in enumerate(cases)
    ]
    for row in scan_licenses(make_corpus_df(spark, rows)).collect():
        assert [match.score for match in row.licenses] == pytest.approx(
            cases[row.doc_id][1]
        )
        assert all(
            (match.label, match.first_word) == ("mit", 7) for match in row.licenses[:1]
        )


def min_edit_distance(template: list[str], words: list[str], anywhere: bool) -> int:
    """Return the edit distance to ``words``, or to its best-matching span if ``anywhere`` is set."""
    costs = [0 if anywhere else n for n in range(len(words) + 1)]
    for template_word in template:
        prev_costs, costs = costs, [costs[0] + 1]
        for n, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[n] + (word != template_word),
                    prev_costs[n + 1] + 1,
                    costs[n] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


def test_fuzzy_matching_agrees_with_brute_force_on_random_edits(spark):
    # Corrupt the notices with random edits, biased toward the start and end.
    rng, cases, rows = random.Random(0), [], []
    for n in range(840):
        notice = split_license_words(NOTICES[n % 7].text)
        words = list(notice)
        for _ in range(rng.randint(1, len(notice) // 5 + 2)):
            pos = rng.choice([0, 2, len(words) - 3, *rng.sample(range(len(words)), 4)])
            new_words = [rng.choice(["other", *notice[::9]])]
            words[pos : pos + 1] = rng.choice(
                [[], new_words, new_words + words[pos : pos + 1]]
            )
        prefix_len, suffix_len = (
            rng.choice([0, 0, 1, 30, 30, 30, length]) for length in (1010, 5)
        )
        rows.append(
            make_document(
                n,
                f"{generate_text(n, prefix_len)} {' '.join(words)} {generate_text(n, suffix_len)}",
            )
        )
        cases.append((notice, min_edit_distance(notice, words, anywhere=True)))
    num_matches = 0
    for row in scan_licenses(make_corpus_df(spark, rows), NOTICES).collect():
        notice, distance = cases[row.doc_id]
        expected = [(row.doc_id % 7, 1 - distance / len(notice))] * (
            distance <= len(notice) // 5
        )
        assert [(match.template, match.score) for match in row.licenses] == expected
        for match in row.licenses:
            span = split_license_words(row.text)[match.first_word : match.end_word]
            assert min_edit_distance(notice, span, anywhere=False) == distance
            num_matches += 1
    assert 600 < num_matches < 840
