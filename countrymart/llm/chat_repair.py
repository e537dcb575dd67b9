"""Repair the role sequences of conversations at minimum cost and render them with a chat template.

An automaton defines the valid role transitions. A turn may be relabelled, merged into the previous turn,
or preceded by empty turns, and dynamic programming over the automaton's states finds the minimum-cost valid
sequence. No text is ever dropped.

A conversation of any length is repaired optimally without being collected into one task. A long one is split
into parts, each part is reduced to a state-to-state minimum-cost matrix, and the same search over these matrices
determines the states at the part boundaries. Only roles are sent to Python; Spark concatenates the texts.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    isnull,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from countrymart.functions.arrays import array_literal
from countrymart.llm.documents import index_array
from countrymart.operators.joins import lookup
from countrymart.operators.ordering import number_rows
from countrymart.sources.scratch import materialize, materialize_with_metrics

_PLAN_SCHEMA = "cost bigint, leads array<string>, edits array<struct<place: int, action: string, role: string>>"
_PART_KEYS = ["chat", "part"]


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    }


@dataclass(frozen=True)
class ChatFormat:
    """Valid role transitions, edit costs and the chat template. Defaults to ChatML.

    A ``reserved`` marker inside a text is escaped with a space after its first character to prevent turn injection.
    """

    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: tuple[str, ...] = ("assistant",)
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 3
    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def find_min_cost_path(
    cost_matrices: Sequence[np.ndarray], first_state: int, last_state: int
) -> list[int]:
    """Return the path from ``first_state`` to ``last_state`` that minimizes the sum of ``matrix[state, next_state]``.

    Ties are broken by choosing the lower state while backtracking from the end.
    """
    costs = np.where(np.arange(len(cost_matrices[0])) == first_state, 0.0, np.inf)
    backpointers = []
    for matrix in cost_matrices:
        candidate_costs = costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        costs = candidate_costs.min(axis=0)
    path = [last_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


class RoleAutomaton:
    """A chat format encoded as transition cost matrices. A state is the last emitted role, ``start`` or ``end``.

    Input symbols use the same IDs: a role, ``start`` for any unknown role, and ``end`` after the last turn.
    """

    def __init__(self, chat_format: ChatFormat):
        self.chat = chat_format
        self.roles = [None, *chat_format.next_roles]
        self.start, self.end = 0, len(self.roles)
        self._fillers = [self._shortest_fillers(state) for state in range(self.end)]
        if not all(self.end in fillers for fillers in self._fillers):
            raise ValueError("Every role must be able to lead to a last role.")
        self.costs = np.full((self.end + 1,) * 3, np.inf)
        for symbol, state, target in product(
            range(self.end + 1), range(self.end), range(1, self.end + 1)
        ):
            if (symbol == self.end) == (target == self.end):
                self.costs[symbol, state, target] = self._move(symbol, state, target)[0]

    def span_costs(self, cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
        """Return the min-plus product of ``cost_matrices``: the minimum total cost between every pair of states."""
        return reduce(
            lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
        )

    def plan(
        self, symbols: tuple[int, ...], first_state: int, last_state: int
    ) -> tuple[int, list[str], list[tuple]]:
        """Return the optimal repair's cost, the template prefix for each turn or end symbol, and the edits."""
        path = find_min_cost_path(self.costs[list(symbols)], first_state, last_state)
        costs, prefixes, edits = zip(*map(self._move, symbols, path, path[1:]))
        indexed_edits = [
            (index, *edit)
            for index, turn_edits in enumerate(edits)
            for edit in turn_edits
        ]
        return int(sum(costs)), list(prefixes), indexed_edits

    def _shortest_fillers(self, source: int) -> dict[int, list[str]]:
        """Find the shortest sequence of empty turns from ``source`` to each reachable state using BFS."""
        fillers_by_state = {}
        queue = deque([(source, [])])
        while queue:
            state, fillers = queue.popleft()
            role = self.roles[state]
            if role in self.chat.last_roles:
                fillers_by_state.setdefault(self.end, fillers)
            for next_role in self.chat.next_roles.get(role, self.chat.first_roles):
                if (target := self.roles.index(next_role)) not in fillers_by_state:
                    fillers_by_state[target] = fillers
                    queue.append((target, [*fillers, next_role]))
        return fillers_by_state

    def _move(
        self, symbol: int, state: int, target: int
    ) -> tuple[float, str, list[tuple[str, str]]]:
        chat_format = self.chat
        emitted_roles = self.roles[target : target + 1]
        relabels = [("relabel", role) for role in emitted_roles if symbol != target]
        candidates = [(math.inf, "", [])]
        if state == target:
            candidates.append(
                (
                    chat_format.merge_cost,
                    chat_format.joiner,
                    [*relabels, ("merge", *emitted_roles)],
                )
            )
        if (fillers := self._fillers[state].get(target)) is not None:
            openings = [
                chat_format.opening.format(role=role)
                for role in (*fillers, *emitted_roles)
            ]
            prefix = chat_format.closing.join(
                [""] * (state != self.start) + openings + [""] * (target == self.end)
            )
            inserts = [("insert", role) for role in fillers]
            candidates.append(
                (chat_format.insert_cost * len(fillers), prefix, inserts + relabels)
            )
        cost, prefix, edits = min(candidates, key=lambda candidate: candidate[0])
        return cost + chat_format.relabel_cost * len(relabels), prefix, edits


def repair_chats(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat(), part_turns: int = 256
) -> DataFrame:
    """Repair and render conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, the ``cost`` and ``edits`` of the repair, and the rendered
    ``text``. A conversation produces one row (part 0) unless it has more than ``part_turns`` turns; in that case,
    concatenate its parts in order. An edit references the turn it changes or precedes, or null at the end.

    Turns are ordered by ``turn`` with nulls last, and then by role and text. Identical rows are deduplicated. Roles
    are trimmed and lowercased, and null or unknown roles are relabelled. Null text is treated as empty, and all
    rows with a null ``conv_id`` form one conversation.
    """
    if part_turns < 2:
        raise ValueError("A part must hold two turns or more.")
    automaton = RoleAutomaton(chat_format)
    message = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text").alias(
        "message"
    )
    messages = turns.select(struct("conv_id").alias("chat"), message)
    long_chat_sizes = messages.groupBy("chat").count().where(col("count") > part_turns)
    long_chats, (max_turns,) = materialize_with_metrics(
        long_chat_sizes, "long_chats", F.max("count")
    )
    short_chat_rows = (
        lookup(messages, long_chats, ["chat"], "left_anti") if max_turns else messages
    )
    parts = _collect_messages(
        short_chat_rows.withColumns(
            {"part": lit(0).cast("bigint"), "is_last": lit(True)}
        ),
        automaton,
    )
    parts = _with_default_boundary_states(parts, automaton)
    if max_turns:
        long_chat_rows = _split_into_parts(
            lookup(messages, long_chats, ["chat"], "left_semi").distinct(), part_turns
        )
        long_chat_parts = materialize(
            _collect_messages(long_chat_rows, automaton), "chat_parts"
        )
        cost_table = array_literal(
            np.nan_to_num(automaton.costs, posinf=-1).tolist(),
            "array<array<array<double>>>",
        )
        steps = long_chat_parts.select(
            *_PART_KEYS,
            transform("reads", lambda symbol: get(cost_table, symbol)).alias("steps"),
        )
        boundary_states = _compute_boundary_states(
            steps, math.ceil(max_turns / part_turns), automaton, part_turns
        )
        parts = parts.unionByName(long_chat_parts.join(boundary_states, _PART_KEYS))
    return _repair_and_render(parts, automaton)


def _split_into_parts(messages: DataFrame, part_turns: int) -> DataFrame:
    numbered = number_rows(messages, ["chat", "message"], "number")
    bounds = numbered.groupBy("chat").agg(
        F.min("number").alias("lowest"), F.max("number").alias("highest")
    )
    part = floor((col("number") - col("lowest")) / part_turns)
    with_bounds = lookup(numbered, materialize(bounds, "chat_spans"), ["chat"])
    return with_bounds.withColumns(
        {"part": part, "is_last": col("number") == col("highest")}
    )


def _collect_messages(messages: DataFrame, automaton: RoleAutomaton) -> DataFrame:
    """Collect each part's sorted, distinct ``messages`` and encode their roles as input symbols in ``reads``."""
    parts = messages.groupBy(*_PART_KEYS).agg(
        sort_array(collect_set("message")).alias("messages"),
        bool_or("is_last").alias("is_last"),
    )
    known_roles = lit(automaton.roles[1:])
    symbols = transform(
        "messages.role",
        lambda role: zeroifnull(array_position(known_roles, lower(trim(role)))),
    )
    symbols_with_end = when(
        col("is_last"), array_append(symbols, automaton.end)
    ).otherwise(symbols)
    return parts.select(
        *_PART_KEYS, "messages", symbols_with_end.cast("array<int>").alias("reads")
    )


def _with_default_boundary_states(
    parts: DataFrame, automaton: RoleAutomaton
) -> DataFrame:
    return parts.withColumns(
        {"first": lit(automaton.start), "last": lit(automaton.end)}
    )


def _compute_boundary_states(
    parts: DataFrame, max_parts: int, automaton: RoleAutomaton, fan_in: int
) -> DataFrame:
    """Compute each part's ``first`` and ``last`` state on the minimum-cost path from the cost matrices in ``steps``.

    Runs a tree reduction: every ``fan_in`` parts become the steps of one parent part, until each conversation has
    a single part. In a matrix, -1 marks an impossible transition.
    """

    def decode_matrices(steps: list) -> np.ndarray:
        return np.where(np.less(steps, 0), np.inf, steps)

    @arrow_udf("array<array<double>>")
    def compute_span_costs(steps: pa.Array) -> pa.Array:
        span_costs = (
            automaton.span_costs(decode_matrices(part_steps.as_py()))
            for part_steps in steps
        )
        return pa.array(
            [np.nan_to_num(matrix, posinf=-1).tolist() for matrix in span_costs],
            pa.list_(pa.list_(pa.float64())),
        )

    @arrow_udf("array<int>")
    def find_state_paths(
        steps: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        rows = zip(steps, first_states.to_pylist(), last_states.to_pylist())
        return pa.array(
            [
                find_min_cost_path(decode_matrices(part_steps.as_py()), *endpoints)
                for part_steps, *endpoints in rows
            ],
            pa.list_(pa.int32()),
        )

    step = struct(
        col("part").alias("place"), compute_span_costs("steps").alias("costs")
    )
    parents = parts.select(
        "chat", floor(col("part") / fan_in).alias("part"), step.alias("step")
    )
    parents = materialize(
        parents.groupBy(*_PART_KEYS).agg(
            sort_array(collect_list("step")).costs.alias("steps")
        ),
        "steps",
    )
    if max_parts > fan_in:
        parents = parents.join(
            _compute_boundary_states(
                parents, math.ceil(max_parts / fan_in), automaton, fan_in
            ),
            _PART_KEYS,
        )
    else:
        parents = _with_default_boundary_states(parents, automaton)
    state_paths = parents.select(
        *_PART_KEYS, find_state_paths("steps", "first", "last").alias("states")
    )
    child_index = col("place")
    return state_paths.withColumn(
        "place", explode(index_array(size("states") - 1))
    ).select(
        "chat",
        (col("part") * fan_in + child_index).alias("part"),
        get("states", child_index).alias("first"),
        get("states", child_index + 1).alias("last"),
    )


def _repair_and_render(parts: DataFrame, automaton: RoleAutomaton) -> DataFrame:
    plan_type = to_arrow_type(StructType.fromDDL(_PLAN_SCHEMA))

    @arrow_udf(_PLAN_SCHEMA)
    def plan_repairs(
        symbols: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        memoized_plan = cache(automaton.plan)
        plans = map(
            memoized_plan,
            map(tuple, symbols.to_pylist()),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        return pa.array(list(plans), plan_type)

    def render_turn(prefix: Column, index: Column) -> Column:
        text = get("messages", index).text
        for marker in automaton.chat.reserved:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return concat_ws("", prefix, text)

    def resolve_edit_turn(edit: Column) -> Column:
        turn = get("messages", edit.place).turn
        return struct(
            turn.alias("turn"), edit.action.alias("action"), edit.role.alias("role")
        )

    return parts.withColumn("plan", plan_repairs("reads", "first", "last")).select(
        "chat.conv_id",
        "part",
        size("messages").alias("n_turns"),
        "plan.cost",
        transform("plan.edits", resolve_edit_turn).alias("edits"),
        concat_ws("", transform("plan.leads", render_turn)).alias("text"),
    )
