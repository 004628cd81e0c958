"""Test decontamination against a brute-force reference. The benchmark items are synthetic."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from lidwise.llm.decontamination import ItemIndex, _Shingled, find_contamination
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    generate_text,
    collect_and_check_rows,
)

ITEM_WORD_COUNTS = [5, 6, 12, 20, 21, 37, 60, 150, 400]
QUESTION_STEM = "Which of the following statements is true about"


def shingles(text, length):
    words = re.findall(r"\w+", (text or "").casefold())
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


def brute_force_matches(texts, items) -> list[set]:
    lengths = [min(5, len(re.findall(r"\w+", text or ""))) for _, text in items]
    shingled_items = [
        (item_id, n, shingles(text, n))
        for (item_id, text), n in zip(items, lengths)
        if n
    ]
    matches = []
    for text in texts:
        doc_shingles = {length: shingles(text, length) for length in set(lengths)}
        overlaps = (
            (item_id, len(ngrams & doc_shingles[n]) / len(ngrams))
            for item_id, n, ngrams in shingled_items
        )
        matches.append({overlap for overlap in overlaps if overlap[1] >= 0.8})
    return matches


def build_item_index(items) -> ItemIndex:
    return ItemIndex(pa.table(list(zip(*items)), ["item_id", "text"]), 0.8, 5, 1e-6)


def leaks(index, texts) -> list[set]:
    return list(map(set, index.leaks(pa.array(texts))))


@pytest.mark.parametrize("block_bytes", [8 << 20, 2000])
def test_leaks_match_brute_force(spark, block_bytes):
    items = [
        (n, generate_text(1000 + n, word_count))
        for n, word_count in enumerate(ITEM_WORD_COUNTS)
    ]
    rng, texts = random.Random(0), []
    for n in range(180):
        words = items[n % len(items)][1].split()
        if n % 4 == 1:
            words = words[: round(len(words) * rng.uniform(0.6, 1))]
        elif n % 4 == 2:
            words.insert(len(words) // 2, generate_text(n, 300))
        elif n % 4 == 3:
            words = [f"{word.upper()}!!\n" for word in words]
        texts.append(
            f"{generate_text(n, rng.randrange(200))} {' '.join(words)} {generate_text(n + 1, n)}"
        )
    texts.append(
        f"{generate_text(1, 20_000)} {items[0][1]} {generate_text(2, 20_000)} {items[3][1]}"
    )
    rows = [make_document(*pair) for pair in enumerate(texts)] + [
        make_document(None, items[2][1])
    ] * 2
    rows += make_edge_case_rows()
    items += [
        items[2],
        (None, items[3][1]),
        (50, None),
        (51, generate_text(9005, 4)),
        (52, "?!"),
    ]

    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    result_df = find_contamination(
        make_corpus_df(spark, rows), benchmark, block_bytes=block_bytes
    )
    output_rows = collect_and_check_rows(result_df, rows)
    for row, expected in zip(
        output_rows, brute_force_matches([row["text"] for row in output_rows], items)
    ):
        actual = [tuple(leak.values()) for leak in row["leaks"]]
        assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert 100 < sum(bool(row["leaks"]) for row in output_rows) < 170


def test_empty_benchmark_yields_no_leaks(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    output_rows = collect_and_check_rows(
        find_contamination(make_corpus_df(spark, make_edge_case_rows()), benchmark),
        make_edge_case_rows(),
    )
    assert all(row["leaks"] == [] for row in output_rows)


def test_item_shorter_than_shingle_requires_full_match():
    items = [
        (1, "Who wrote Don Quixote?"),
        (2, "Quixote"),
        (3, "wrote Don"),
        (4, "a a a"),
    ]
    texts = [
        "They ask: WHO wrote Don Quixote.",
        "who wrote",
        "don quixote",
        "a a",
        "a a a",
        "",
    ]
    matched_ids = [
        {item_id for item_id, _ in doc_leaks}
        for doc_leaks in leaks(build_item_index(items), texts)
    ]
    assert matched_ids == [{1, 2, 3}, set(), {2}, set(), {4}, set()]


def test_memory_is_bounded_for_long_item_and_short_documents():
    long_text = generate_text(0, 20_000)
    items = [(0, long_text), (1, generate_text(1, 12))]
    texts = [
        *(generate_text(n, 12) for n in range(1, 6_000)),
        long_text[: len(long_text) * 9 // 10],
        long_text[:90_000],
    ]
    tracemalloc.start()
    actual = leaks(build_item_index(items), texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == brute_force_matches(texts, items) and sum(map(len, actual)) == 2
    assert peak_bytes < 50 << 20


@pytest.mark.parametrize("own_words", [2, 6, 20])
def test_shared_question_stem_does_not_inflate_candidates(own_words):
    items = [
        (n, f"{QUESTION_STEM} {generate_text(n, own_words)}") for n in range(10_000)
    ]
    texts = [
        f"{generate_text(-n, 150)} {QUESTION_STEM} nothing at all"
        for n in range(20_000, 20_200)
    ]
    texts[:2] = items[7][1], f"{QUESTION_STEM} {items[8][1]} {items[9][1]}"
    index = build_item_index(items)
    assert leaks(index, texts) == brute_force_matches(texts, items)
    assert (
        sum(len(candidates) for *_, candidates in index.suspects(_Shingled(texts)))
        < 100
    )


def test_detects_all_leaked_items_sharing_a_passage():
    passage = generate_text(0, 60).split()
    rng = random.Random(0)
    items = [
        (n, f"{' '.join(passage)} {generate_text(n, n % 30)}") for n in range(1, 200)
    ]
    suffixes = (" ".join(passage[rng.randrange(25) :]) for _ in range(150))
    texts = [
        f"{suffix} {generate_text(n, rng.randrange(30))}"
        for n, suffix in enumerate(suffixes, 1)
    ]
    actual = leaks(build_item_index(items), texts)
    assert (
        actual == brute_force_matches(texts, items)
        and 20 < sum(map(bool, actual)) < 130
    )
