import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from lidwise.llm.components import _large_star, _small_star, connected_components
from lidwise.llm.simhash import (
    drop_near_copies,
    group_near_copies,
    find_near_fingerprints,
)
from lidwise.scratch import materialize
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    lower_ascii,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_and_check_rows,
    split_words,
)
from tests.support import settings


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_component(start, fingerprints):
    visited = [start]
    for node in visited:
        visited += [
            other
            for other in fingerprints - set(visited)
            if hamming_distance(node, other) <= 3
        ]
    return frozenset(visited)


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(0)
    texts = ["Two WORDS", "two  words", "one"]
    for seed in range(10):
        words = generate_text(seed, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [
        make_document(*pair) for pair in enumerate(texts + texts[:1] * 50)
    ] + make_edge_case_rows()
    docs = make_corpus_df(spark, rows)
    fingerprints = {row["text"]: reference_simhash(row["text"]) for row in rows}
    groups = {
        text: find_connected_component(fp, set(fingerprints.values()))
        for text, fp in fingerprints.items()
    }
    assert max(map(len, groups.values())) > 2

    min_doc_ids = {}
    for row in collect_and_check_rows(group_near_copies(docs), rows):
        group = groups[row["text"]]
        ids = {other["doc_id"] for other in rows if groups[other["text"]] == group} - {
            None
        }
        min_doc_ids[group] = min(ids, default=None)
        assert row["fingerprint"] % 2**64 == fingerprints[row["text"]]
        assert row["component_id"] == min_doc_ids[group]

    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = [
        (groups[row.text], row.doc_id) for row in deduplicated_df.collect()
    ]
    assert (
        len(representatives) == len(min_doc_ids)
        and dict(representatives) == min_doc_ids
    )


@pytest.mark.parametrize("max_distance", [1, 3, 5, 8])
def test_paged_probing_finds_exactly_the_pairs_within_max_distance(spark, max_distance):
    rng, values = random.Random(max_distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            value = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))
            )
            values.add(value - 2**64 * (value >> 63))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    actual = find_near_fingerprints(
        fingerprints_df, max_distance, page_size=4
    ).collect()
    expected = {
        frozenset(p)
        for p in combinations(values, 2)
        if hamming_distance(*p) <= max_distance
    }
    assert {
        frozenset([node, other]) for node, neighbours in actual for other in neighbours
    } == expected


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-30, 30), 60)
    edges = [(a, [b]) for a, b in pairwise(path)] + [
        (n, [500]) for n in range(100, 200)
    ]
    adjacency = spark.createDataFrame(
        edges + [(900, [])], "node bigint, neighbours array<bigint>"
    )
    actual = connected_components(adjacency.repartition(6)).collect()
    expected = [(n, -30) for n in path] + [(n, 100) for n in [*range(100, 200), 500]]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("high, low", [("id", "0L"), ("20000L", "id - 1")])
def test_skew_join_splits_edges_of_high_degree_node(spark, high, low):
    session = spark.newSession()
    # An edge table this small would otherwise be broadcast or coalesced into a single partition.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    edges = session.range(1, 20_001, numPartitions=8).selectExpr(
        f"{high} high", f"{low} low"
    )
    star = _small_star(_large_star(materialize(edges)))
    assert sorted(star.collect()) == [(node, 0) for node in range(1, 20_001)]
    assert "skew=true" in get_executed_plan(star)


def test_probe_join_is_not_broadcast_even_below_threshold(spark):
    fingerprints_df = materialize(
        spark.range(200).selectExpr("xxhash64(id) AS fingerprint")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        matches_df = find_near_fingerprints(fingerprints_df, 3)
        assert len(matches_df.collect()) == 400
        assert not re.search(
            r"BroadcastHashJoin .*page#", get_executed_plan(matches_df)
        )


@pytest.mark.parametrize("operator", [drop_near_copies, group_near_copies])
def test_document_level_tables_are_not_broadcast(spark, operator):
    rows = [make_document(doc_id, generate_text(doc_id, 60)) for doc_id in range(6)]
    result_df = operator(make_corpus_df(spark, rows))
    assert len(result_df.collect()) == len(rows)
    assert "BroadcastHashJoin" not in get_executed_plan(result_df)
