"""Small synthetic chat datasets and pure-Python reference implementations for the tests."""

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
COLLIDING_COLUMNS = "position step code script edit cost size said tier path node depth row_id a.b".split()

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def make_edge_case_turns() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, tied turns and duplicates."""
    return [
        (901, None, None, None),
        (901, 4, "user", " \t\x0b"),
        (902, 0, "user", generate_text(1, 200_000) + "?"),
        (902, 1, "assistant", "数据 😀. "),
        (903, None, "assistant", "First! \r\n"),
        (903, 7, "user", "Twice."),
        (903, 7, "user", "Twice."),
        (903, 12, "tool", ""),
        (-904, -3, "", "No role."),
        (-904, 2, "Ärztin", "a:b."),
        (None, 0, "user", "Of no conversation."),
    ]


def make_chat_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    turns = spark.createDataFrame(table).repartition(3)
    return turns.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def group_by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Map each non-null ``conv_id`` to its sorted ``(turn, role, text)`` tuples."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            chats[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            chat, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, chat in chats.items()
    }


def reference_repair_report(chat: list[tuple]) -> dict:
    """Compute a conversation's repair report by exhaustive search over edits and role prefixes."""
    messages, faults = [row[1:] for row in chat], []
    for index, (role, text) in enumerate(messages):
        checks = {
            "blank": not text.strip(_WHITE_SPACE),
            "duplicate": (role, text) in messages[:index],
            "truncated": not text.rstrip(_WHITE_SPACE).endswith(tuple(".!?")),
        }
        faults.append(next((name for name, applies in checks.items() if applies), None))

    @cache
    def find_best_repair(
        index: int, initials: str, insertions: int
    ) -> tuple[float, str, tuple]:
        if not re.fullmatch("s?(ua)*u?", initials):
            return float("inf"), "", ()
        initials = initials.replace("uaua", "ua")
        is_complete = index == len(messages) and re.fullmatch("(s?(ua)+)?", initials)
        candidates = [(0 if is_complete else float("inf"), "", ())]

        def add_candidate(
            edit: str, cost: int, role: str | None, text: str = ""
        ) -> None:
            initial = "" if role is None else role[:1] or "?"
            next_state = (index, insertions + 1) if edit == "I" else (index + 1, 0)
            remaining_cost, audit, lines = find_best_repair(
                next_state[0], initials + initial, next_state[1]
            )
            line = () if role is None else (f"{role}:{text}",)
            candidates.append((cost + remaining_cost, edit + audit, line + lines))

        for role in ("user", "assistant") if insertions < 3 else ():
            add_candidate("I", 2, role)
        if index < len(messages):
            add_candidate("D", 3, None)
            if faults[index] in (None, "truncated"):
                penalty = faults[index] is not None
                add_candidate("K", penalty, *messages[index])
                for role in ("user", "assistant"):
                    add_candidate("R", 2 + penalty, role, messages[index][1])
        return min(candidates)

    cost, audit, lines = find_best_repair(0, "", 0)
    turns = {turn for turn, _, _ in chat if turn is not None}
    transitions = (
        previous[0][:1] + current[0][:1] for previous, current in pairwise(messages)
    )
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            transition not in ("su", "ua", "au") for transition in transitions
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(lines).encode()).hexdigest(),
    }


def reference_trie_report(chats: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the trie report for ``(role, text)`` conversations by enumerating all prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, chat in sorted(chats.items()):
        prefixes = [tuple(chat[:depth]) for depth in range(len(chat) + 1)]
        for prefix in prefixes:
            ids_by_prefix[prefix].append(conv_id)
        for parent, child in pairwise(prefixes):
            children[parent].add(child)

    def collect_subtree(prefix: tuple) -> list[tuple]:
        return [
            prefix,
            *(node for child in children[prefix] for node in collect_subtree(child)),
        ]

    def build_row(prefix: tuple, ids: list[int]) -> tuple:
        subtree = collect_subtree(prefix)
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(chats[conv_id]) == len(prefix)
        )
        return (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(*node) for node in ids_by_prefix.items())
