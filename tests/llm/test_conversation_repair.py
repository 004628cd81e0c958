"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from lidwise.llm import edit_paths
from lidwise.llm.conversation_repair import repair_conversations
from lidwise.llm.conversations import MAX_CONVERSATION_BYTES
from tests.llm.chats import (
    group_by_conversation,
    make_chat_df,
    make_edge_case_turns,
    reference_repair_report,
)
from tests.llm.corpora import get_executed_plan
from tests.support import collect_records, settings

ROLES = ["system", "user", "user", "assistant", "assistant", "tool"]


def make_random_turns(conversation_count: int, max_turns: int) -> list[tuple]:
    rng = random.Random(conversation_count)

    def sample_text() -> str:
        return rng.choice(["", "Again.", "cut", *[f"Line {rng.random()}!"] * 6])

    return [
        (conv_id, turn + rng.choice([0, 0, 0, 1]), rng.choice(ROLES), sample_text())
        for conv_id in range(conversation_count)
        for turn in range(rng.randint(1, max_turns))
    ]


def collect_repair_report(repair, conversations=None) -> dict[int, dict]:
    return {
        row.pop("conv_id"): row for row in collect_records(repair.report(conversations))
    }


def test_short_sequences_get_lexicographically_first_min_cost_audit():
    for codes in (
        codes for size in range(5) for codes in product("suaoUA-", repeat=size)
    ):
        chat = [
            (n, code.lower(), "" if code == "-" else f"{n}{'.' * code.islower()}")
            for n, code in enumerate(codes)
        ]
        scripts, state = edit_paths.walk("".join(codes))
        audit = re.sub(
            "[ua]", "", "".join([*scripts, edit_paths.CLOSING_SCRIPTS[state]])
        )
        assert audit == reference_repair_report(chat)["audit"], codes


def test_walk_stores_only_sqrt_n_cost_vectors(monkeypatch):
    captured = []
    original = edit_paths._costs_after_each
    monkeypatch.setattr(
        edit_paths,
        "_costs_after_each",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    scripts, _ = edit_paths.walk("ua" * 5_000)
    assert scripts == ["K"] * 10_000 and max(map(len, captured)) <= 101


@pytest.mark.parametrize("limit", [1 << 30, 1_000], ids=["whole", "in blocks"])
def test_reports_match_exhaustive_search(spark, limit):
    rows = make_random_turns(150, 40) + make_edge_case_turns()
    with settings(spark, {MAX_CONVERSATION_BYTES.key: limit}):
        repair = repair_conversations(make_chat_df(spark, rows))
    assert (repair.oversized is None) == (limit > 1_000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_repair_report(repair)
    assert actual == {
        conv_id: reference_repair_report(chat)
        for conv_id, chat in group_by_conversation(rows).items()
    }


def test_returns_expected_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", " "),
        (1, 5, "user", "Why?"),
    ]
    repair = repair_conversations(make_chat_df(spark, rows))
    edits = (
        repair.edits()
        .orderBy("position", "step")
        .select("edit", "cost", "turn", "fault")
    )
    assert edits.collect() == [
        ("K", 1, 0, "truncated"),
        ("I", 2, None, None),
        ("K", 0, 1, None),
        ("D", 3, 2, "blank"),
        ("K", 0, 5, None),
        ("I", 2, None, None),
    ]
    assert repair.turns().orderBy("turn").collect() == [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", ""),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Why?"),
        (1, 4, "assistant", ""),
    ]
    assert get_executed_plan(repair.report()).count("Exchange hashpartitioning") == 1


def test_conversations_without_turns_are_reported_as_valid(spark):
    repair = repair_conversations(make_chat_df(spark, []))
    assert collect_repair_report(repair) == {} and repair.turns().isEmpty()
    conversations = make_chat_df(
        spark, [(7, 0, "user", "Lost."), (7, 1, None, None), (None,) * 4]
    )
    assert collect_repair_report(repair, conversations) == {
        7: reference_repair_report([])
    }
