"""Build a trie of conversation prefixes by bottom-up aggregation (truncation peeling).

Starting at the maximum depth, conversations that end at each depth are merged with the nodes rolled
up from the level below. Each group becomes a node with aggregated metrics. Its last turn is then
truncated, and the remaining prefixes are regrouped one level up.

A shuffle per depth would take hundreds of stages, so each task rolls up whole subtrees. A prefix is
*oversized* if its subtree is too large for one task. Each pass rolls every subtree up to its
nearest oversized ancestor, where Spark merges the results using partial aggregation. This leaves
far fewer branches, so the next pass gets further, and two or three passes reach the root.

A node's ID is the XOR of the 128-bit digests of its turns and their positions. Only these digests
are shuffled, never the texts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lidwise.llm.conversations import conversation_ids, number_turns, normalize_turns
from lidwise.llm.corpus import get_shuffle_partitions
from lidwise.operators.groups import iter_complete_groups
from lidwise.operators.numbering import number_rows
from lidwise.scratch import materialize
from lidwise.settings import MAX_GROUP_ROWS

_TURN_ORDER = ("turn", "said")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NODE_COLUMNS = ("node", "depth", "conv_id", "parent_conv_id", *_SUM_COLUMNS)
# A branch awaiting rollup: a ``path`` of node IDs, the ``sizes`` of their last turns, and metrics.
_BRANCH_COLUMNS = ("path", "sizes", "conv_id", *_SUM_COLUMNS)
_ROLLUP_SCHEMA = pa.schema(
    {"path": pa.list_(pa.binary()), "sizes": pa.list_(pa.int32()), "node": pa.binary()}
    | dict.fromkeys(_NODE_COLUMNS[1:], pa.int64())
)
# Subtrees with at most this many turns are too small to justify an extra pass.
_SMALL_SUBTREE_THRESHOLD = 256
_IDS_PER_CHUNK = 4096

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one ``nodes`` row per prefix. ``ends`` maps each ``conv_id`` to its last ``node``.

    Each node has its ``depth``, the minimum ``conv_id`` of its own and of its parent's conversations,
    and counts of its conversations (``n_convs``), children and subtree leaves. ``saved_bytes`` is
    the amount of text that needs no reprocessing if every prefix in its subtree is cached.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_last_turns(self) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of their last turn (null for the root).

        Each shared turn appears once. Nodes are keyed by ``conv_id`` and ``depth``, so a
        conversation can be reconstructed by following ``parent_conv_id`` from its terminal node.
        """
        numbered_turns = number_turns(
            self.turns.withColumn("said", _turn_digest()), _TURN_ORDER
        )
        last_turns = numbered_turns.selectExpr(
            "conv_id", "position + 1 AS depth", "role", "text"
        )
        return self.nodes.join(last_turns, ["conv_id", "depth"], "left")

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the conversation IDs ending at each node.

        IDs are sorted ascending and comma-joined. For a frequently duplicated conversation, sorting
        and serialization are spread across tasks, and a single task hashes the resulting chunks.
        """
        ids_csv = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        digests = (
            number_rows(self.ends, ["node", "conv_id"], "number")
            .groupBy("node", F.expr(f"number div {_IDS_PER_CHUNK} AS chunk"))
            .agg(ids_csv.alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "chunk")
            .mapInArrow(_hash_ids, "node binary, ends_sha256 string")
        )
        return self.nodes.join(digests, "node", "left").fillna(
            sha256().hexdigest(), "ends_sha256"
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie of all distinct conversation prefixes, comparing turns by role and text.

    The root is the empty prefix, where IDs in ``conversations`` that have no turns end. Turns are
    ordered by ``turn``, nulls first, with ties broken by a digest of role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` are dropped. Texts are never truncated and other columns are ignored. If there are
    no conversations, the trie has no nodes, not even a root.

    Very long conversations are split into tiers of ``spark.lidwise.maxGroupRows`` turns, which are
    rolled up sequentially so that no task has to hold one in full.
    """
    spark = turns.sparkSession
    turns = normalize_turns(turns)
    turns_per_tier = MAX_GROUP_ROWS.get(spark)
    paths = materialize(_build_paths(turns, turns_per_tier))
    terminals = _build_terminal_branches(paths, conversations, turns_per_tier)
    [max_tier] = terminals.selectExpr("nvl(max(tier), 0)").first()
    [total_steps] = paths.selectExpr("nvl(sum(size(sizes)), 0)").first()
    limit = min(
        turns_per_tier,
        max(_SMALL_SUBTREE_THRESHOLD, total_steps // get_shuffle_partitions(spark)),
    )

    node_dfs = []
    branches = terminals.where(F.lit(False)).select(*_BRANCH_COLUMNS)
    for tier in range(max_tier, -1, -1):
        in_tier = F.col("tier") == tier
        carried_over = branches.drop("path", "sizes").join(
            paths.where(in_tier), "conv_id"
        )
        branches = terminals.where(in_tier)[[*_BRANCH_COLUMNS]].union(
            carried_over[[*_BRANCH_COLUMNS]]
        )
        remaining_depth = 1
        while remaining_depth:
            rolled_up, remaining_depth = _peel_to_crowds(
                _merge_branches(branches), tier * turns_per_tier, limit
            )
            node_dfs.append(rolled_up.where("node IS NOT NULL").select(*_NODE_COLUMNS))
            branches = rolled_up.where("node IS NULL").select(*_BRANCH_COLUMNS)

    root = _merge_branches(branches).withColumns(
        {
            "node": F.col("path")[0],
            "depth": F.lit(0),
            "parent_conv_id": F.lit(None),
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
        }
    )
    ends = terminals.select("conv_id", F.element_at("path", -1).alias("node"))
    return PrefixTrie(
        reduce(DataFrame.union, [*node_dfs, root.select(*_NODE_COLUMNS)]), ends, turns
    )


def _turn_digest() -> Column:
    """Return the SHA-256 digest of a turn's role and text."""
    return F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    )


def _build_paths(turns: DataFrame, turns_per_tier: int) -> DataFrame:
    """Build a path per conversation and tier: the starting node, followed by one node per turn."""
    size = F.octet_length("text").alias("size")
    digests = materialize(
        turns.select("conv_id", "turn", _turn_digest().alias("said"), size)
    )
    salted_hash = F.md5(
        F.concat("said", F.col("position").cast("string").cast("binary"))
    )
    hash_halves = {"high": 1, "low": 17}
    running_window = Window.partitionBy("conv_id", "tier").orderBy("position")
    tier_window = Window.partitionBy("conv_id").orderBy("tier")
    preceding_window = tier_window.rowsBetween(Window.unboundedPreceding, -1)

    def parse_hash_half(offset: int) -> Column:
        upper, lower = (
            F.conv(F.substring("salted", offset + n, 8), 16, 10) for n in (0, 8)
        )
        return F.shiftleft(upper.cast("bigint"), 32).bitwiseOR(lower.cast("bigint"))

    def compute_node_id(step: Column) -> Column:
        id_halves = (
            step[half].bitwiseXOR(F.nvl(half, F.lit(0))) for half in hash_halves
        )
        return F.unhex(
            F.concat(*(F.lpad(F.hex(value), 16, "0") for value in id_halves))
        )

    steps_sql = "array_prepend(steps, struct(-1L AS position, 0L AS high, 0L AS low, 0 AS size))"
    return (
        number_turns(digests, _TURN_ORDER)
        .withColumns(
            {"tier": F.expr(f"position div {turns_per_tier}"), "salted": salted_hash}
        )
        .withColumns(
            {
                half: F.bit_xor(parse_hash_half(offset)).over(running_window)
                for half, offset in hash_halves.items()
            }
        )
        .groupBy("conv_id", "tier")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", *hash_halves, "size"))
            ).alias("steps")
        )
        .withColumns(
            {
                half: F.bit_xor(F.element_at("steps", -1)[half]).over(preceding_window)
                for half in hash_halves
            }
        )
        .withColumns(
            {
                "is_last": F.lead("tier").over(tier_window).isNull(),
                "steps": F.expr(steps_sql),
            }
        )
        .withColumns(
            {
                "path": F.transform("steps", compute_node_id),
                "sizes": F.col("steps.size"),
            }
        )
        .select("conv_id", "tier", "is_last", "path", "sizes")
    )


def _build_terminal_branches(
    paths: DataFrame, conversations: DataFrame | None, turns_per_tier: int
) -> DataFrame:
    """Build one branch per conversation. If its last tier is full, it ends at level 0 of the next."""
    is_tier_full = f"size(path) > {turns_per_tier}"
    terminals = paths.where("is_last").selectExpr(
        "conv_id",
        f"tier + int({is_tier_full}) AS tier",
        f"if({is_tier_full}, slice(path, -1, 1), path) AS path",
        f"if({is_tier_full}, array(0), sizes) AS sizes",
    )
    if conversations is not None:
        empty_convs = materialize(
            conversation_ids(conversations).join(terminals, "conv_id", "anti")
        )
        root_branches = empty_convs.select(
            "*", F.lit(0), F.array(F.lit(bytes(16))), F.array(F.lit(0))
        )
        terminals = terminals.union(root_branches)
    return terminals.withColumns(
        {name: F.lit(name == "n_convs").cast("bigint") for name in _SUM_COLUMNS}
    )


def _merge_branches(branches: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return branches.groupBy("path", "sizes").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )


def _peel_to_crowds(
    branches: DataFrame, top_depth: int, limit: int
) -> tuple[DataFrame, int]:
    """Run one pass, rolling each subtree up to its nearest oversized ancestor or the tier's top.

    Return the completed nodes and remaining branches in one DataFrame, and the maximum remaining
    depth within the tier. Branches never share a conversation, so ``conv_id`` is a unique key.
    """
    branches = materialize(branches)
    path_nodes = branches.selectExpr(
        "conv_id", "size(path) AS n", "posexplode(path) AS (level, node)"
    )
    stop_nodes = materialize(
        path_nodes.groupBy("node", "level")
        .agg(
            F.expr(f"count(*) > 1 AND sum(n - level) > {limit} AS is_crowded"),
            F.min("conv_id").alias("above"),
        )
        .where("is_crowded OR level = 0")
    )
    stop_levels = (
        path_nodes.join(stop_nodes, ["node", "level"])
        .groupBy("conv_id")
        .agg(F.max("level").alias("stop"), F.max_by("above", "level").alias("above"))
    )
    rolled_up = (
        branches.join(stop_levels, "conv_id")
        .withColumn("subtree", F.expr("path[least(stop + 1, size(path) - 1)]"))
        .repartition("subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(
            partial(_roll_up_subtrees, top_depth), from_arrow_schema(_ROLLUP_SCHEMA)
        )
    )
    return (
        materialize(rolled_up),
        stop_nodes.selectExpr("nvl(max(level), 0)").first()[0],
    )


def _roll_up_subtrees(top_depth: int, batches: Batches) -> Batches:
    for rows, _ in iter_complete_groups(batches, ["subtree"]):
        subtrees = groupby(rows.to_pylist(), itemgetter("subtree"))
        rolled_up = [
            row for _, branches in subtrees for row in _peel(list(branches), top_depth)
        ]
        yield pa.RecordBatch.from_pylist(rolled_up, _ROLLUP_SCHEMA)


def _peel(branches: list[dict], top_depth: int) -> Iterator[dict]:
    """Yield the nodes of one subtree bottom-up, followed by its remaining branch."""
    stop_level = branches[0]["stop"]
    branches_by_level = defaultdict(list)
    for branch in branches:
        branches_by_level[len(branch["path"]) - 1].append(branch)

    def make_node(group: dict, level: int, parent_conv_id: int) -> dict:
        node_fields = {"node": group["path"][level], "depth": top_depth + level}
        return (
            group
            | node_fields
            | {"parent_conv_id": parent_conv_id, "path": None, "sizes": None}
        )

    children: Iterable[dict] = ()
    for level in range(max(branches_by_level), stop_level - 1, -1):
        groups: dict[bytes, dict] = {}
        for branch in [
            *branches_by_level.pop(level, ()),
            *(child | {"n_children": 1} for child in children),
        ]:
            if (
                group := groups.setdefault(branch["path"][level], branch)
            ) is not branch:
                group.update(
                    {name: group[name] + branch[name] for name in _SUM_COLUMNS}
                )
                group["conv_id"] = min(group["conv_id"], branch["conv_id"])
        for child in children:
            parent = groups[child["path"][level]]
            yield make_node(
                child, level + 1, parent["conv_id" if level > stop_level else "above"]
            )
        children = groups.values()
        for group in children if level > stop_level else ():
            group["n_leaves"] = max(group["n_leaves"], 1)
            group["saved_bytes"] += (group["n_convs"] - 1) * group["sizes"][level]
    [remaining] = children
    yield remaining | {
        name: remaining[name][: stop_level + 1] for name in ("path", "sizes")
    }


def _hash_ids(batches: Batches) -> Batches:
    """Hash sorted ID chunks per node, emitting each digest when the node changes or input ends."""
    current_node, digest = None, sha256()
    for batch in batches:
        completed = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            if node == current_node:
                digest.update(b",")
            else:
                completed += (
                    [{"node": current_node, "ends_sha256": digest.hexdigest()}]
                    if current_node
                    else []
                )
                current_node, digest = node, sha256()
            digest.update(ids.as_buffer())
        if completed:
            yield pa.RecordBatch.from_pylist(completed)
    if current_node:
        yield pa.record_batch(
            {"node": [current_node], "ends_sha256": [digest.hexdigest()]}
        )
