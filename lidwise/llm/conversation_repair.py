"""Repair conversations with minimum-cost edits, using a square-root checkpointed dynamic program.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
An ordinary conversation is shuffled once and solved in a single task. An oversized conversation of
n turns is split into blocks of about sqrt(n) turns. The blocks are solved in parallel, and only the
cost vectors at the checkpoints between them are combined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.llm import edit_paths
from lidwise.llm.conversations import (
    TURN_ORDER,
    conversation_ids,
    number_turns,
    normalize_turns,
    split_by_size,
)
from lidwise.llm.edit_paths import (
    CLOSING_SCRIPTS,
    END_COSTS,
    START,
    STATES,
    UNUSABLE,
    walk,
)
from lidwise.llm.texts import as_bytes
from lidwise.operators.groups import hash_repartition, iter_complete_groups
from lidwise.operators.numbering import number_rows_within_groups
from lidwise.scratch import materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIRS = {b"su", b"ua", b"au"}
_BLOCK_KEY = ["conv_id", "first"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RepairResult:
    """Edits for ``ordinary`` conversations (each within one partition) and ``oversized`` ones."""

    ordinary: DataFrame
    oversized: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per ``edit``: ``D`` delete, ``I`` insert, ``K`` keep or ``R`` relabel.

        ``position`` and ``step`` define the edit order. Each row has the edit's ``cost`` and the
        resulting ``role`` and ``text``. All edits except insertions also have the ``turn``,
        ``given_role`` and ``fault`` of the input row.
        """
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.union(self.oversized)
        )

    def turns(self) -> DataFrame:
        """Return the repaired conversations, with turns renumbered from 0."""
        repaired = self.edits().filter("edit != 'D'")
        repaired = repaired.selectExpr(
            "conv_id", "position AS turn", "step", "role", "text"
        )
        numbered = number_turns(materialize(repaired), ["turn", "step"])
        return numbered.selectExpr("conv_id", "position AS turn", "role", "text")

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Return fault counts, repair ``cost``, an ``audit`` trail and a digest per conversation.

        ``gaps`` counts missing turn numbers between the minimum and maximum, and ``illegal`` counts
        invalid role transitions between adjacent rows. ``audit`` lists the edits in order, and
        ``repaired_sha256`` hashes the repaired ``role:text`` lines. Hashing is sequential, so each
        oversized conversation is streamed through a single task. Ids in ``conversations`` that have
        no turns get zero counts, an empty audit trail and the hash of the empty string.
        """
        sorted_edits = self.ordinary
        if self.oversized is not None:
            repartitioned = self.oversized.repartition("conv_id")
            sorted_edits = sorted_edits.union(
                repartitioned.sortWithinPartitions("conv_id", "position", "step")
            )
        counts_schema = ", ".join(
            f"{name} bigint" for name in ("conv_id", *COUNT_COLUMNS)
        )
        report = sorted_edits.mapInArrow(
            _summarise_conversations,
            f"{counts_schema}, audit string, repaired_sha256 string",
        )
        if conversations is None:
            return report
        defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": sha256().hexdigest(),
        }
        return report.join(conversation_ids(conversations), "conv_id", "full").fillna(
            defaults
        )


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Find the minimum-cost edits that make each conversation valid, breaking ties in ASCII order.

    A row's fault is the first that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same
    role and text as an earlier row) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    Keeping a row costs 0, relabelling it as user or assistant costs 2, deleting it costs 3, and
    inserting an empty turn costs 2. Blank and duplicate rows are always deleted, and retaining a
    truncated row adds 1. Roles are classified by their first letter.

    Rows are ordered by ``turn`` (nulls first), then role, then text, so a repeated row is flagged
    as a duplicate. Null roles and texts are treated as empty, and rows with a null ``conv_id`` are
    dropped. Texts are read in full, other columns are ignored, and empty input produces no edits.
    """
    ordinary, oversized = split_by_size(normalize_turns(turns))
    sorted_turns = ordinary.repartition("conv_id").sortWithinPartitions(
        "conv_id", *TURN_ORDER
    )
    encoded = sorted_turns.withColumn("code", _encode_turn())
    schema = (
        f"{encoded.schema.toDDL()}, position bigint, repeated boolean, script string"
    )
    return RepairResult(
        _explode_edits(encoded.mapInArrow(_plan_conversations, schema)),
        None if oversized is None else _explode_edits(_plan_in_blocks(oversized)),
    )


def _encode_turn() -> Column:
    """Encode a turn as a one-character code for the dynamic program, before duplicate detection."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin(*"sua"), initial).otherwise("o")
    return (
        F.when(last_char == "", UNUSABLE)
        .when(last_char.isin(*".!?"), role)
        .otherwise(F.upper(role))
    )


def _explode_edits(planned: DataFrame) -> DataFrame:
    """Explode each row's edit script into one row per edit."""
    moves = F.posexplode(F.regexp_extract_all("script", F.lit("[DK]|[IR][ua]"), 0))
    edit = F.left("move", F.lit(1))
    code = F.col("code")
    from_input = edit != "I"
    is_truncated = code != F.lower(code)
    fault = F.when(code == UNUSABLE, "blank").when(F.col("repeated"), "duplicate")
    edit_costs = F.create_map(
        *(F.lit(x) for entry in edit_paths.EDIT_COSTS.items() for x in entry)
    )
    penalty = F.when(
        is_truncated & edit.isin(*"KR"), edit_paths.TRUNCATION_COST
    ).otherwise(0)
    role = "CASE right(move, 1) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE role END"
    return planned.select("*", moves.alias("step", "move")).select(
        "conv_id",
        "position",
        "step",
        edit.alias("edit"),
        (edit_costs[edit] + penalty).alias("cost"),
        F.expr(role).alias("role"),
        F.when(from_input, F.col("text")).otherwise("").alias("text"),
        F.when(from_input, F.col("turn")).alias("turn"),
        F.when(from_input, F.col("role")).alias("given_role"),
        F.when(from_input, fault.when(is_truncated, "truncated")).alias("fault"),
    )


def _plan_conversations(batches: Batches) -> Batches:
    """Add each row's position and edit script. Conversations must be sorted and fit in memory."""
    cached_walk = lru_cache(maxsize=256)(walk)
    for rows, starts in iter_complete_groups(batches, ["conv_id"]):
        dedup_keys = list(zip(as_bytes(rows["role"]), as_bytes(rows["text"])))
        codes = rows["code"].to_pylist()
        positions, is_duplicate, scripts = [], [], []
        for start, end in pairwise([*starts.tolist(), rows.num_rows]):
            indices, first_seen = range(start, end), {}
            positions += range(len(indices))
            is_duplicate += (
                first_seen.setdefault(dedup_keys[i], i) < i for i in indices
            )
            path, state = cached_walk(
                "".join(UNUSABLE if is_duplicate[i] else codes[i] for i in indices)
            )
            scripts += path
            scripts[-1] += CLOSING_SCRIPTS[state]
        for name, values in [
            ("position", positions),
            ("repeated", is_duplicate),
            ("script", scripts),
        ]:
            rows = rows.append_column(name, pa.array(values))
        yield from rows.to_batches()


def _plan_in_blocks(turns: DataFrame) -> DataFrame:
    """Plan edits for conversations of any size, in blocks keyed by their ``first`` position."""
    rows = number_rows_within_groups(turns, ["conv_id"], [*TURN_ORDER]).withColumn(
        "code", _encode_turn()
    )
    first_occurrences = (
        rows.groupBy("conv_id", "role", F.sha2("text", 256))
        .agg(F.min("position").alias("position"))
        .select("conv_id", "position", F.lit(False).alias("repeated"))
    )
    turn_codes = rows.select("conv_id", "position", "group_rows", "code")
    sorted_rows = F.sort_array(F.collect_list(F.struct("position", "code", "repeated")))
    blocks = materialize(
        turn_codes.join(first_occurrences, ["conv_id", "position"], "left")
        .fillna({"repeated": True})
        .withColumn(
            "code", F.when(F.col("repeated"), UNUSABLE).otherwise(F.col("code"))
        )
        .withColumn("first", F.expr("position - position % ceil(sqrt(group_rows))"))
        .groupBy(*_BLOCK_KEY)
        .agg(
            sorted_rows.alias("rows"),
            F.expr("bool_or(position = group_rows - 1) AS is_last"),
        )
        .selectExpr(
            *_BLOCK_KEY,
            "is_last",
            "array_join(rows.code, '') AS codes",
            "rows.repeated",
        )
    )

    def run_pass(
        block_fn,
        summary_schema: str,
        conversation_fn,
        result_schema: str,
        df: DataFrame,
    ) -> DataFrame:
        key_schema = "conv_id bigint, first bigint"
        summaries = hash_repartition(df, *_BLOCK_KEY).mapInArrow(
            block_fn, f"{key_schema}, {summary_schema}"
        )
        results = summaries.groupBy("conv_id").applyInArrow(
            conversation_fn, f"{key_schema}, {result_schema}"
        )
        return materialize(df.join(results, _BLOCK_KEY))

    blocks = run_pass(
        _compute_transition_costs,
        "costs array<array<long>>",
        _compute_cost_checkpoints,
        "after array<long>",
        blocks,
    )
    blocks = run_pass(
        _compute_exit_states,
        "exits array<long>",
        _compute_entry_states,
        "entry long",
        blocks,
    )
    scripts = hash_repartition(blocks, *_BLOCK_KEY).mapInArrow(
        _plan_blocks, "conv_id bigint, position bigint, repeated boolean, script string"
    )
    return rows.join(scripts, ["conv_id", "position"])


def _compute_transition_costs(batches: Batches) -> Batches:
    for blocks in batches:
        costs = [
            edit_paths.compute_transition_costs(codes.as_py())
            for codes in blocks["codes"]
        ]
        yield blocks.select(_BLOCK_KEY).append_column("costs", pa.array(costs))


def _compute_cost_checkpoints(blocks: pa.Table) -> pa.Table:
    """Compute the cost vector ``after`` each block of one conversation in a backward pass."""
    blocks = blocks.sort_by([("first", "descending")])
    vectors = [END_COSTS]
    for transition_costs in blocks["costs"].to_pylist():
        vectors.append(edit_paths.apply_transition_costs(transition_costs, vectors[-1]))
    return blocks.select(_BLOCK_KEY).append_column("after", pa.array(vectors[:-1]))


def _compute_exit_states(batches: Batches) -> Batches:
    for blocks in batches:
        exit_states = [
            [walk(codes.as_py(), state, after.as_py())[1] for state in STATES]
            for codes, after in zip(blocks["codes"], blocks["after"])
        ]
        yield blocks.select(_BLOCK_KEY).append_column("exits", pa.array(exit_states))


def _compute_entry_states(blocks: pa.Table) -> pa.Table:
    """Compute the state in which the optimal path enters each block of one conversation."""
    blocks, states = blocks.sort_by("first"), [START]
    for exit_states in blocks["exits"].to_pylist():
        states.append(exit_states[states[-1]])
    return blocks.select(_BLOCK_KEY).append_column("entry", pa.array(states[:-1]))


def _plan_blocks(batches: Batches) -> Batches:
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        scripts, state = walk(block["codes"], block["entry"], block["after"])
        scripts[-1] += CLOSING_SCRIPTS[state] if block["is_last"] else ""
        yield pa.record_batch(
            {
                "conv_id": [block["conv_id"]] * len(scripts),
                "position": range(block["first"], block["first"] + len(scripts)),
                "repeated": block["repeated"],
                "script": scripts,
            }
        )


def _summarise_conversations(batches: Batches) -> Batches:
    """Build one report row per conversation, holding at most one batch of text in memory."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        metadata = (
            batch[name].to_pylist()
            for name in ("conv_id", "edit", "cost", "turn", "fault")
        )
        return zip(
            *metadata,
            *(as_bytes(batch[name]) for name in ("given_role", "role", "text")),
        )

    report = []
    for conv_id, edits in groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(0)
    ):
        report.append({"conv_id": conv_id} | _summarise_edits(edits))
        if len(report) == 1024:
            yield pa.RecordBatch.from_pylist(report)
            report = []
    if report:
        yield pa.RecordBatch.from_pylist(report)


def _summarise_edits(edits: Iterator[tuple]) -> dict:
    counts = dict.fromkeys(COUNT_COLUMNS, 0)
    audit = bytearray()
    digest = sha256()
    prev_turn = None
    prev_initial = None
    separator = b""
    for _, edit, cost, turn, fault, given_role, role, text in edits:
        audit.append(ord(edit))
        counts["cost"] += cost
        if fault:
            counts[fault] += 1
        if turn is not None:
            counts["gaps"] += 0 if prev_turn is None else max(0, turn - prev_turn - 1)
            prev_turn = turn
        if edit != "I":
            if prev_initial is not None:
                counts["illegal"] += (
                    prev_initial + given_role[:1] not in _VALID_ROLE_PAIRS
                )
            prev_initial = given_role[:1]
        if edit != "D":
            digest.update(b"%b%b:%b" % (separator, role, text))
            separator = b"\n"
    return counts | {"audit": audit.decode(), "repaired_sha256": digest.hexdigest()}
