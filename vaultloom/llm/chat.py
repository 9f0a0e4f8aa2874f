"""Repair conversation role sequences at minimum cost, and render them with a chat template."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vaultloom.llm.frames import store
from vaultloom.operators.skew import lookup_small
from vaultloom.storage import temporary_folder

START_STATE = ""
TURNS_PER_PART = 1000

_PARTS_PER_BATCH = 256
_UNSPLIT_BOUNDARY_EXPRS = ("0 AS entry", "int(NULL) AS exit")
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_RENDERED_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabeled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.int64(),
        "roles": pa.string(),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class TurnRules:
    """State machine of valid role transitions, with repair costs. The state is the most recent role.

    Attributes:
        follows: The roles allowed after each role, and after :data:`START_STATE`.
        final: The roles that may end a conversation.
        merge: The cost of merging a turn into the previous message, which must have the same role.
        insert: The cost of inserting an empty message.
        relabel: The cost of changing a turn's role.
        assign: The cost of assigning a role to a turn with a null or unknown role.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "system": ("user",),
            "tool": ("assistant",),
        }
    )
    final: Sequence[str] = ("assistant",)
    merge: int = 1
    insert: int = 2
    relabel: int = 3
    assign: int = 1


@dataclass(frozen=True)
class Template:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


def format_conversations(
    turns_df: DataFrame,
    rules: TurnRules = TurnRules(),
    template: Template = Template(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair each conversation at minimum cost and render it, given ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, the repair metrics ``n_merged``, ``n_relabeled``,
    ``n_inserted`` and ``cost``, the comma-separated message ``roles``, and the rendered ``text``.

    Each conversation produces one row with ``part`` 0, unless it has more than ``part_turns`` turns.
    Longer ones are split so that no task holds a whole conversation in memory. Their parts are
    repaired jointly, and their texts concatenate to the full conversation.

    Turns are ordered by ``turn`` with nulls last, then by role and text. No turn is dropped, including
    duplicates. Roles are trimmed and lowercased, and null text is treated as empty. Turns with a null
    ``conv_id`` form one conversation. Ties between repairs of equal cost are broken in favor of the
    roles listed first in ``rules``. Texts are not escaped.
    """
    repairer = _TurnRepairer(rules, template)
    normalized_df = turns_df.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "lower(trim(role)) AS role",
        "coalesce(string(text), '') AS text",
    )
    long_convs_df = (
        normalized_df.groupBy("conversation").count().where(F.col("count") > part_turns)
    )
    num_long, max_turns = long_convs_df.agg(F.count("*"), F.max("count")).first()
    join_long_convs = partial(
        lookup_small,
        normalized_df,
        long_convs_df.drop("count"),
        ["conversation"],
        size=num_long,
    )
    short_convs_df = join_long_convs("left_anti") if num_long else normalized_df
    parts_df = _collect_turns(short_convs_df.selectExpr("*", "0L AS part")).selectExpr(
        "*", *_UNSPLIT_BOUNDARY_EXPRS
    )
    if num_long:
        with temporary_folder(turns_df.sparkSession) as temp_dir:
            long_parts_df = store(
                _collect_turns(
                    _split_long_conversations(
                        join_long_convs("left_semi"), part_turns, temp_dir
                    )
                )
            )
        boundaries_df = _compute_boundary_states(
            long_parts_df, repairer, -(-max_turns // part_turns), max(part_turns, 2)
        )
        parts_df = parts_df.unionByName(
            long_parts_df.join(boundaries_df, ["conversation", "part"])
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PARTS_PER_BATCH):
                chunk = batch.slice(start, _PARTS_PER_BATCH)
                rendered = [
                    repairer.render(**part)
                    for part in chunk.select(["turns", "entry", "exit"]).to_pylist()
                ]
                columns = pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA).columns
                yield pa.record_batch(
                    [chunk["conv_id"], chunk["part"], *columns],
                    ["conv_id", "part", *_RENDERED_SCHEMA.names],
                )

    parts_df = parts_df.select("conversation.conv_id", "part", "turns", "entry", "exit")
    return parts_df.mapInArrow(
        render_batches,
        StructType([*parts_df.schema[:2], *from_arrow_schema(_RENDERED_SCHEMA)]),
    )


def _collect_turns(rows: DataFrame) -> DataFrame:
    return rows.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    )


def _split_long_conversations(
    rows: DataFrame, part_turns: int, temp_dir: str
) -> DataFrame:
    """Number the turns of long conversations using a range-partitioned sort, and assign each to a ``part``."""
    sorted_df = store(
        rows.repartitionByRange("conversation", *_TURN_ORDER)
        .sortWithinPartitions("conversation", *_TURN_ORDER)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ),
        temp_dir,
    )
    running_total = F.sum("turns").over(
        Window.partitionBy("conversation").orderBy("range")
    )
    offsets_df = (
        sorted_df.groupBy("conversation", "range")
        .agg(F.count("*").alias("turns"), F.min("serial").alias("first"))
        .select(
            "conversation",
            "range",
            (running_total - F.col("turns") - F.col("first")).alias("shift"),
        )
    )
    return sorted_df.join(offsets_df, ["conversation", "range"]).selectExpr(
        "*", f"(serial + shift) DIV {part_turns} AS part"
    )


def _compute_boundary_states(
    parts_df: DataFrame, repairer: _TurnRepairer, max_parts: int, fan_out: int
) -> DataFrame:
    """Return each part's entry and exit states in the minimum-cost repair. The last part has a null ``exit``.

    Each part is reduced to a small matrix of state-to-state costs, so the path search used for turns
    also applies to parts. If a conversation has more than ``fan_out`` parts, they are recursively
    reduced in groups, and the groups' boundary states are resolved first.
    """

    def compute_part_costs(roles: pa.Array) -> pa.Array:
        matrices = [
            _compose_costs(map(repairer.costs, part_roles))
            for part_roles in roles.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.float64()))

    def get_cost_matrices(group: pa.Table) -> np.ndarray:
        return (
            group["costs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), len(repairer.states), -1)
        )

    def reduce_group(group: pa.Table) -> pa.Table:
        costs = [_compose_costs(get_cost_matrices(group.sort_by("part")))]
        return pa.table(
            {
                "conversation": group["conversation"][:1],
                "part": group["group"][:1],
                "costs": costs,
            }
        )

    def find_group_path(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        entry = group["entry"][0].as_py()
        exit = group["exit"][0].as_py()
        path = _find_min_cost_path(
            get_cost_matrices(group), entry, repairer.closing_costs(exit)
        )
        boundaries = group.select(["conversation", "part"]).append_column(
            "entry", pa.array(path[:-1], pa.int32())
        )
        return boundaries.append_column(
            "exit", pa.array([*path[1:-1], exit], pa.int32())
        )

    def resolve_states(costs_df: DataFrame, num_parts: int) -> DataFrame:
        grouped_df = costs_df.withColumn("group", F.expr(f"part DIV {fan_out}"))
        keys = ["conversation", "group"]
        if num_parts <= fan_out:
            with_states_df = grouped_df.selectExpr("*", *_UNSPLIT_BOUNDARY_EXPRS)
        else:
            group_states_df = resolve_states(
                grouped_df.groupBy(keys).applyInArrow(reduce_group, costs_df.schema),
                -(-num_parts // fan_out),
            )
            with_states_df = grouped_df.join(
                group_states_df.withColumnRenamed("part", "group"), keys
            )
        schema = costs_df.schema[:2].add("entry", "integer").add("exit", "integer")
        return with_states_df.groupBy(keys).applyInArrow(find_group_path, schema)

    costs = F.arrow_udf(compute_part_costs, "ARRAY<DOUBLE>")("turns.role")
    return resolve_states(
        parts_df.select("conversation", "part", costs.alias("costs")), max_parts
    )


def _compose_costs(costs: Iterable[np.ndarray]) -> np.ndarray:
    """Return the minimum state-to-state costs across all steps (min-plus product), flattened in row-major order."""
    return reduce(
        lambda left, right: (left[:, :, None] + right).min(axis=1), costs
    ).ravel()


def _find_min_cost_path(
    costs: Sequence[np.ndarray], entry: int, closing_costs: np.ndarray
) -> list[int]:
    """Return the Viterbi path from ``entry``, where ``costs[n][a, b]`` is the cost of step ``n`` from state a to b."""
    min_costs = np.where(np.arange(len(closing_costs)) == entry, 0, np.inf)
    backpointers = []
    for step_costs in costs:
        path_costs = min_costs[:, None] + step_costs
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = path_costs.min(axis=0)
    path = [int((min_costs + closing_costs).argmin())]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


class _TurnRepairer:
    """The role state machine as transition cost matrices, with :data:`START_STATE` as state 0."""

    def __init__(self, rules: TurnRules, template: Template) -> None:
        self._rules, self._template = rules, template
        self.states = list(
            dict.fromkeys(
                [
                    START_STATE,
                    *rules.follows,
                    *chain.from_iterable(rules.follows.values()),
                ]
            )
        )
        self._detours = {state: self._shortest_detours(state) for state in self.states}
        self._endings = {state: self._shortest_ending(state) for state in self.states}
        transition_costs = np.array(
            [
                [self._move_cost(prev_role, role) for role in self.states]
                for prev_role in self.states
            ]
        )
        self._unknown_role = transition_costs + rules.assign
        self._known_roles = {
            role: transition_costs
            + np.where(np.array(self.states) == role, 0, rules.relabel)
            for role in self.states[1:]
        }

    def costs(self, role: str | None) -> np.ndarray:
        """Return the cost matrix for a turn with this role, indexed by previous state and repaired role."""
        return self._known_roles.get(role, self._unknown_role)

    def closing_costs(self, exit: int | None) -> np.ndarray:
        """Return each state's terminal cost. The path must stop at ``exit``, or end the conversation if it is None."""
        if exit is None:
            return np.array(
                [
                    self._rules.insert * len(self._endings[state])
                    for state in self.states
                ],
                float,
            )
        return np.where(np.arange(len(self.states)) == exit, 0, np.inf)

    def render(self, turns: Sequence[dict], entry: int, exit: int | None) -> dict:
        """Repair and render turns between two boundary states. If ``exit`` is None, end the conversation."""
        costs = [self.costs(turn["role"]) for turn in turns]
        closing_costs = self.closing_costs(exit)
        path = _find_min_cost_path(costs, entry, closing_costs)
        roles = [self.states[state] for state in path]
        message_roles, fragments, num_merged = [], [], 0

        def open_message(role: str) -> None:
            if message_roles or entry:
                fragments.append(self._template.closing)
            fragments.append(self._template.opening.format(role=role))
            message_roles.append(role)

        for turn, (prev_role, role) in zip(turns, pairwise(roles)):
            if self._merges(prev_role, role):
                num_merged += 1
                fragments.append(self._template.separator)
            else:
                for message_role in (*self._detours[prev_role][role], role):
                    open_message(message_role)
            fragments.append(turn["text"])
        if exit is None:
            for message_role in self._endings[roles[-1]]:
                open_message(message_role)
            fragments.append(self._template.closing)
        return {
            "n_turns": len(turns),
            "n_merged": num_merged,
            "n_relabeled": sum(
                turn["role"] != role for turn, role in zip(turns, roles[1:])
            ),
            "n_inserted": len(message_roles) + num_merged - len(turns),
            "cost": int(
                sum(
                    step_costs[transition]
                    for step_costs, transition in zip(costs, pairwise(path))
                )
                + closing_costs[path[-1]]
            ),
            "roles": ",".join(message_roles),
            "text": "".join(fragments),
        }

    def _detour_cost(self, prev_role: str, role: str) -> float:
        insertions = self._detours[prev_role]
        return (
            self._rules.insert * len(insertions[role]) if role in insertions else np.inf
        )

    def _merges(self, prev_role: str, role: str) -> bool:
        return (
            prev_role == role != START_STATE
            and self._rules.merge <= self._detour_cost(prev_role, role)
        )

    def _move_cost(self, prev_role: str, role: str) -> float:
        return (
            self._rules.merge
            if self._merges(prev_role, role)
            else self._detour_cost(prev_role, role)
        )

    def _shortest_detours(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the fewest empty messages to insert between ``state`` and each reachable role, using BFS."""
        insertions = dict.fromkeys(self._rules.follows.get(state, ()), ())
        queue = deque(insertions)
        while queue:
            prev_role = queue.popleft()
            for role in self._rules.follows.get(prev_role, ()):
                if role not in insertions:
                    insertions[role] = (*insertions[prev_role], prev_role)
                    queue.append(role)
        return insertions

    def _shortest_ending(self, state: str) -> tuple[str, ...]:
        """Find the fewest empty messages to append after ``state`` to reach a final role."""
        if state in self._rules.final:
            return ()
        endings = [
            (*inserted_roles, role)
            for role, inserted_roles in self._detours[state].items()
            if role in self._rules.final
        ]
        if not endings:
            raise ValueError(f"no conversation can end after {state or 'its start'}")
        return min(endings, key=len)
