"""The prefix trie against a list of all prefixes. All chat turns here are made up."""

import random

import pytest

from lidwise.llm import prefix_trie
from lidwise.llm.conversations import MAX_CONVERSATION_BYTES
from lidwise.llm.queries import trie_report
from lidwise.settings import MAX_GROUP_ROWS
from tests.llm.chats import (
    group_by_conversation,
    make_chat_df,
    make_edge_case_turns,
    reference_trie_report,
)
from tests.support import settings

TIGHT_LIMITS = {MAX_GROUP_ROWS.key: 6, MAX_CONVERSATION_BYTES.key: 700}


def expected_trie_report(rows: list[tuple], turnless: tuple = ()) -> list[tuple]:
    chats = {
        key: [row[1:] for row in chat]
        for key, chat in group_by_conversation(rows).items()
    }
    return reference_trie_report(dict.fromkeys(turnless, []) | chats)


def make_branching_turns(conversations: int, depths: list[int]) -> list[tuple]:
    chance = random.Random(conversations)
    return [
        (
            conv_id,
            3 * turn,
            chance.choice("uuua"),
            chance.choice(["é", "é", "é", "four", ""]),
        )
        for conv_id in chance.sample(range(-50, 800), conversations)
        for turn in range(chance.choice(depths))
    ]


@pytest.mark.parametrize(
    ("limits", "rows"),
    [
        ({}, make_branching_turns(500, range(9))),
        (TIGHT_LIMITS, make_branching_turns(12, [2, 6, 7, 12])),
    ],
    ids=["usual limits", "many tiers"],
)
def test_nodes_equal_a_list_of_all_prefixes(spark, limits, rows):
    depths = {-70: 6, -60: 8, 850: 8}
    twins = [
        (key, turn, "u", "é") for key, depth in depths.items() for turn in range(depth)
    ]
    rows = rows + twins + make_edge_case_turns()
    known = make_chat_df(spark, [*rows, (-99, 0, "u", ""), (1000, 0, "u", "")])
    with settings(spark, limits):
        found = trie_report(make_chat_df(spark, rows), known).collect()
    assert sorted(map(tuple, found)) == expected_trie_report(rows, (-99, 1000))


def test_common_openings_and_copies_are_spread_and_depth_costs_no_passes(
    spark, monkeypatch
):
    rows = [(key, 0, "system", "Be kind.") for key in range(3_000)]
    rows += [(key, 1, "user", str(max(key, 1_000))) for key in range(3_000)]
    rows += [(0, turn, "user", "More.") for turn in range(2, 300)]
    passes, peel = [], prefix_trie._peel

    def bounded_peel(branches, top_depth):
        assert len(branches) < 10
        return peel(branches, top_depth)

    def counted_pass(*arguments, one_pass=prefix_trie._peel_to_crowds):
        passes.append(1)
        return one_pass(*arguments)

    bounded_peel.__module__ = prefix_trie.__name__
    monkeypatch.setattr(prefix_trie, "_peel", bounded_peel)
    monkeypatch.setattr(prefix_trie, "_peel_to_crowds", counted_pass)
    monkeypatch.setattr(prefix_trie, "_IDS_PER_CHUNK", 16)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        assert sorted(
            map(tuple, trie_report(make_chat_df(spark, rows)).collect())
        ) == expected_trie_report(rows)
    assert len(passes) == 2


def test_order_role_and_text_all_tell_prefixes_apart_but_ties_do_not(spark):
    chats = {
        1: [(0, "a", "b:c"), (1, "x", "y")],
        2: [(0, "a:b", "c"), (1, "x", "y")],
        3: [(0, "x", "y"), (1, "a", "b:c")],
        4: [(5, "p", "q"), (5, "r", "s")],
        5: [(None, "r", "s"), (None, "p", "q")],
    }
    rows = [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat]
    ends = dict(prefix_trie.build_prefix_trie(make_chat_df(spark, rows)).ends.collect())
    assert len(set(map(bytes, ends.values()))) == 4 and ends[4] == ends[5]


@pytest.mark.parametrize("limits", [{}, {MAX_CONVERSATION_BYTES.key: 700}])
def test_every_conversation_is_read_back_from_the_last_turns_of_its_nodes(
    spark, limits
):
    rows = make_branching_turns(60, range(1, 9)) + make_edge_case_turns()
    with settings(spark, limits):
        trie = prefix_trie.build_prefix_trie(make_chat_df(spark, rows))
        nodes = trie.with_last_turns().collect()
        ends = trie.ends.collect()
    said = {}
    for node in sorted(nodes, key=lambda node: node.depth):
        above = said.get((node.parent_conv_id, node.depth - 1), [])
        said[node.conv_id, node.depth] = said[bytes(node.node)] = [
            *above,
            (node.role, node.text),
        ]
    assert len(nodes) < len(rows)
    assert {conv_id: said[bytes(node)] for conv_id, node in ends} == {
        conv_id: [(None, None), *(turn[1:] for turn in chat)]
        for conv_id, chat in group_by_conversation(rows).items()
    }


def test_without_turns_there_is_at_most_a_root(spark):
    nothing = make_chat_df(spark, [])
    assert trie_report(nothing).collect() == []
    known = make_chat_df(spark, [(10, 0, "u", "x"), (9, 0, "u", "x")])
    assert list(
        map(tuple, trie_report(nothing, known).collect())
    ) == expected_trie_report([], (9, 10))
