"""Test secret scanning. All credentials are synthetic, built from seeded random characters."""

import random
from itertools import combinations, pairwise, product
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from lidwise.llm.secret_scan import (
    _build_features,
    build_corpus_dictionary,
    find_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    generate_text,
    collect_and_check_rows,
)

WORDS = "your token here request handler default example client builder factory".split()


def make_labelled_document(doc_id):
    """Build a document, with a secret if its ID is odd. Classifying it needs shape, context and path."""
    rng = random.Random(doc_id)
    token = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
    digest = rng.randbytes(20).hex()
    identifier = "".join(word.title() for word in rng.sample(WORDS, 4))
    secrets = [(f'token = "{token}"', "src/app"), (f"api_key: {digest}", "src/app")]
    non_secrets = [
        (f'token = "{token}"', "docs/samples"),
        (f"commit {digest}", "src/app"),
        (f'token = "{identifier}"', "src/app"),
        (f'token = "{"x" * len(token)}"', "src/app"),
    ]
    line, path = rng.choice(secrets if doc_id % 2 else non_secrets)
    return make_document(
        doc_id,
        f"{generate_text(doc_id, 8)}\n{line}\n{generate_text(doc_id + 1, 8)}",
        source=path,
    )


def make_labelled_findings(spark, doc_ids):
    candidates_df = find_candidates(
        make_corpus_df(spark, [make_labelled_document(n) for n in doc_ids])
    )
    return candidates_df.withColumn("is_secret", F.col("doc_id") % 2 == 1)


def dictionary(spark, words=WORDS):
    return spark.createDataFrame([(word,) for word in words], "word string")


@pytest.fixture(scope="module")
def secret_filter(spark):
    return train_secret_filter(
        make_labelled_findings(spark, range(700)), dictionary(spark), max_findings=600
    )


def test_classifies_held_out_findings(spark, secret_filter):
    scored_rows = secret_filter.score(
        make_labelled_findings(spark, range(1000, 1400))
    ).collect()
    assert len(scored_rows) == 400
    for label in (True, False):
        assert (
            sum(
                row.is_secret == label == (row.probability >= 0.5)
                for row in scored_rows
            )
            >= 194
        )


def test_secrets_are_located_and_redacted(spark, secret_filter):
    value = "q7Zk2LmX9vB4nTc8RwY1dHs5"
    text = f'😀 {generate_text(1, 5000)} token = "{value}" {generate_text(2, 9)} token = "{"x" * 24}"'
    rows = [make_document(None, text, source="src/app")] * 2 + make_edge_case_rows()
    scanned_df = scan_secrets(make_corpus_df(spark, rows), secret_filter)
    for row in collect_and_check_rows(scanned_df, rows):
        values = [
            row["text"][secret["start"] : secret["end"]] for secret in row["secrets"]
        ]
        assert (row["n_candidates"], values) == (
            (2, [value]) if row["text"] == text else (0, [])
        )
    redacted_row = rows[0] | {"text": text.replace(value, "[SECRET]")}
    collect_and_check_rows(
        redact_secrets(scanned_df), [redacted_row] * 2 + make_edge_case_rows()
    )


def test_finds_each_candidate_type(spark):
    pem_body = "QUJD" * 16 + "\n" + "REVG" * 4 + "==\n"
    cases = {
        "Incomprehensibilities are only words": [],
        "password = 'tr0ub4dor&3'": ["tr0ub4dor&3"],
        "postgres://admin:hunter2024@db.example.com": ["hunter2024"],
        "key QUJDREVGR0hJSktMTU5PUA== ends": ["QUJDREVGR0hJSktMTU5PUA=="],
        "SOME_LONG_SETTING_NAME=a1b2c3d4e5": ["SOME_LONG_SETTING_NAME", "a1b2c3d4e5"],
        f"-----BEGIN MADE UP KEY-----\n{pem_body}-----END MADE UP KEY-----": [pem_body],
    }
    candidates = find_candidates(
        make_corpus_df(spark, [make_document(*pair) for pair in enumerate(cases)])
    ).collect()
    values = [
        [row.value for row in candidates if row.doc_id == n] for n in range(len(cases))
    ]
    assert values == list(cases.values())


def test_filter_trained_on_single_class_flags_all_candidates(spark):
    fallback_filter = train_secret_filter(
        make_labelled_findings(spark, [0, 2]), dictionary(spark, [])
    )
    assert {
        row.probability
        for row in fallback_filter.score(
            make_labelled_findings(spark, [0, 1])
        ).collect()
    } == {1}


def test_corpus_dictionary_contains_repeated_alphabetic_words(spark):
    texts = ["Rice rice of of of field", "field water rice. a1b2 a1b2 a1b2", None]
    docs_df = make_corpus_df(spark, [make_document(*pair) for pair in enumerate(texts)])
    assert {word for (word,) in build_corpus_dictionary(docs_df).collect()} == {
        "rice",
        "field",
    }


def test_features_match_python_reference(spark):
    words = [*WORDS, "hand", "erex", "a" * 16]
    rng = random.Random(0)
    fragments = [*words, "Token", "aaa", "7", "_", "é", "\n", "XY"]
    values = [None, "", *("".join(rng.choices(fragments, k=n % 9)) for n in range(200))]
    rows = [(value, "a myApiKey = ", "; next_line here", None) for value in values]
    schema = "value string, before string, after string, path string"
    candidates_df = spark.createDataFrame(rows, schema)
    actual = _build_features(candidates_df, dictionary(spark, words * 2)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        value = row.candidate.value or ""
        spans = combinations(range(len(value) + 1), 2)
        covered = {
            n
            for start, end in spans
            if value[start:end].lower() in words
            for n in range(start, end)
        }
        char_classes = [
            1 if c.islower() else 2 if c.isupper() else 3 * c.isdigit() for c in value
        ]
        transitions, deltas = list(pairwise(char_classes)), [
            ord(b) - ord(a) for a, b in pairwise(value)
        ]
        counts = [
            *map(transitions.count, product(range(4), repeat=2)),
            deltas.count(0),
            deltas.count(1),
        ]
        ratios = [
            len(covered) / max(1, len(value)),
            *(n / max(1, len(deltas)) for n in counts),
        ]
        assert list(row.shape) == [len(value), *ratios]
        assert row.words == [
            "before:key",
            "before:api",
            "before:my",
            "after:next",
            "after:line",
        ]
