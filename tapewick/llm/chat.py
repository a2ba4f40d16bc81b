"""Render conversations for training after a minimum-cost repair of their role sequence.

A valid conversation is an optional system turn followed by alternating user and assistant turns,
ending with the assistant. The Viterbi algorithm over that state machine decides whether to keep
each turn, relabel it, merge it into the previous turn, or insert empty turns before it.

A typical conversation is grouped into one row and repaired directly. A longer one is split into
parts of bounded size, each summarised by its minimum cost between every pair of states. Summaries
are combined bottom-up in a tree and boundary states are resolved top-down, so the repair stays
globally optimal and no task holds more than a bounded number of turns or summaries.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewick.llm.frames import (
    skew_join_as_struct,
    disable_broadcast,
    stored,
    with_global_rank,
)
from tapewick.operators.joins import join_aggregates

# State machine: each state is the role of the latest turn and maps to the roles that may follow.
_ALLOWED_NEXT_ROLES = {
    "start": ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
_FIRST_STATE, _LAST_STATE = "start", "assistant"
_STATE_PAIRS = list(product(_ALLOWED_NEXT_ROLES, repeat=2))
ROLES = ("system", "user", "assistant")

# Alternative role names used by chat datasets.
_ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}

_PART_SCHEMA = "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double, text string"


@dataclass(frozen=True)
class Costs:
    """Cost of each repair operation. ``label`` applies to turns with a null or unknown role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    label: float = 0.5

    def __post_init__(self) -> None:
        if not all(0 <= cost < math.inf for cost in vars(self).values()):
            raise ValueError("Costs must be finite and not negative")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


class _Transition(NamedTuple):
    """Minimum-cost transition between two states for a single turn."""

    cost: float
    inserted: tuple[str, ...] = ()
    is_merge: bool = False


_TransitionTable = dict[tuple[str, str], _Transition]


def render_conversations(
    turns_df: DataFrame,
    costs: Costs = Costs(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part`` (zero-based), ``n_turns`` (input turns), ``n_merged``,
    ``n_relabelled``, ``n_inserted``, the repair ``cost`` and the rendered ``text``. Each part
    covers ``part_turns`` turn numbers, so a typical conversation produces one row. For a longer
    one, concatenate the text of its parts in order.

    Text is never dropped, truncated or escaped. Null text is treated as empty, a null or unknown
    role is assigned the lowest-cost role, null turn numbers sort last, and rows with a null id
    form one conversation. Rows are deduplicated, and ties on turn number are broken by ``ROLES``
    order, then by text hash. Other columns are ignored. Empty input produces empty output.
    """
    if part_turns < 2:
        raise ValueError("A part must cover at least two turn numbers")
    transitions = {role: _build_transitions(role, costs) for role in (*ROLES, None)}

    @F.arrow_udf("array<double>")
    def summarise(roles: pa.Array) -> pa.Array:
        rows = [tuple(row) for row in roles.to_pylist()]
        summaries = {
            row: _summarise_costs([transitions[role] for role in row])
            for row in set(rows)
        }
        return pa.array([summaries[row] for row in rows])

    @F.arrow_udf(_PART_SCHEMA)
    def render(parts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(parts, first.to_pylist(), last.to_pylist())
        render_args = transitions, costs, template
        return pa.array(
            [
                _render_part(part.as_py(), *boundaries, *render_args)
                for part, *boundaries in rows
            ]
        )

    parts_df = _parts(turns_df, part_turns)
    resolved_df = parts_df.filter("NOT is_cut").select(
        "conversation",
        F.lit(0).cast("long").alias("part"),
        "turns",
        *_default_boundary_states(),
    )
    split_df = stored(parts_df.filter("is_cut"))
    if not split_df.isEmpty():
        numbered_df = _with_part_number(
            split_df.select("conversation", "place", "turns.role")
        )
        summaries_df = numbered_df.select(
            "conversation", "part", summarise("role").alias("summary")
        )
        boundaries_df = numbered_df.join(
            _resolve_boundary_states(summaries_df, costs, part_turns),
            ["conversation", "part"],
        )
        split_df = split_df.join(
            disable_broadcast(boundaries_df), ["conversation", "place"]
        )
        resolved_df = resolved_df.union(split_df.select(*resolved_df.columns))
    rendered = render("turns", "first", "last").alias("rendered")
    return resolved_df.select("conversation.conv_id", "part", rendered).select(
        "conv_id", "part", "rendered.*"
    )


def _parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Group each ``conversation`` into parts, each holding a sorted array of ``turns``.

    ``place`` is the sort key of the parts. A conversation has one part unless ``is_cut`` is true.
    """
    role_mapping = {role: role for role in ROLES} | _ROLE_ALIASES
    role_lookup = F.create_map(
        *(F.lit(name) for pair in role_mapping.items() for name in pair)
    )
    normalised_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        F.try_element_at(role_lookup, F.lower(F.trim("role"))).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("span", F.expr(f"turn div {int(part_turns)}"))
    # Unnumbered turns go in the last span. Spans oversized by ties are split by turn, role and hash.
    split_stats_df = (
        normalised_df.groupBy("conversation", "span")
        .count()
        .groupBy("conversation")
        .agg(
            F.count("*").alias("spans"),
            F.max("span").alias("last_span"),
            F.ceil(F.max("count") / part_turns).alias("shares"),
        )
        .filter("spans > 1 OR shares > 2")
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 32)
    salt = F.hash("turn", "text")
    conversation = F.col("conversation")
    normalised_df, stats_col = skew_join_as_struct(
        normalised_df, split_stats_df, salt, conversation=conversation
    )
    normalised_df = normalised_df.select(
        "*", f"{stats_col}.last_span", f"{stats_col}.shares"
    )
    role_rank = F.coalesce(
        F.array_position(F.lit(list(ROLES)), F.col("role")), F.lit(len(ROLES) + 1)
    )
    sort_keys = [
        F.isnull("turn").alias("unnumbered"),
        F.col("turn"),
        role_rank.alias("rank"),
    ]
    hash_bucket = F.shiftright(text_hash * F.col("shares"), 32).alias("share")
    part_key = F.struct(
        F.coalesce("span", "last_span").alias("span"),
        F.when(F.col("shares") > 2, F.struct(*sort_keys, hash_bucket)).alias("tie"),
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(*sort_keys, text_hash.alias("draw"), "text", "role"))
    )
    return (
        normalised_df.groupBy(
            "conversation",
            part_key.alias("place"),
            F.isnotnull("shares").alias("is_cut"),
        )
        .agg(sorted_turns.alias("turns"))
        .withColumn("turns", F.arrays_zip("turns.role", "turns.text"))
    )


def _with_part_number(parts_df: DataFrame) -> DataFrame:
    """Add ``part``, a zero-based index within each conversation, ordered by ``place``."""
    ranked_df = with_global_rank(parts_df, "conversation", "place")
    min_ranks_df = ranked_df.groupBy("conversation").agg(F.min("rank").alias("origin"))
    return join_aggregates(ranked_df, min_ranks_df, "conversation").select(
        *parts_df.columns, F.expr("rank - origin AS part")
    )


def _default_boundary_states() -> tuple[Column, Column]:
    return F.lit(_FIRST_STATE).alias("first"), F.lit(None).cast("string").alias("last")


def _resolve_boundary_states(
    summaries_df: DataFrame, costs: Costs, fan_out: int
) -> DataFrame:
    """Return the ``first`` and ``last`` state of each ``part``; ``last`` is null for the final part.

    Recursively combines groups of ``fan_out`` consecutive parts until each conversation fits in
    a single group.
    """

    @F.arrow_udf("array<double>")
    def combine_summaries(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_summarise_costs(_to_transition_tables(group.as_py())) for group in groups]
        )

    @F.arrow_udf("array<string>")
    def decode_states(
        groups: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        rows = zip(
            (_to_transition_tables(group.as_py()) for group in groups),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        return pa.array(
            [
                [*_viterbi_path(steps, first, last, costs)[:-1], last]
                for steps, first, last in rows
            ]
        )

    groups_df = stored(
        summaries_df.groupBy("conversation", F.expr(f"part div {int(fan_out)} AS run"))
        .agg(F.sort_array(F.collect_list(F.struct("part", "summary"))).alias("members"))
        .withColumnRenamed("run", "part")
    )
    if groups_df.filter("part > 0").isEmpty():
        groups_df = groups_df.select("*", *_default_boundary_states())
    else:
        parent_df = groups_df.select(
            "conversation",
            "part",
            combine_summaries("members.summary").alias("summary"),
        )
        groups_df = groups_df.join(
            disable_broadcast(_resolve_boundary_states(parent_df, costs, fan_out)),
            ["conversation", "part"],
        )
    return (
        groups_df.withColumn(
            "states", decode_states("members.summary", "first", "last")
        )
        .select(
            "conversation", "states", F.posexplode("members.part").alias("at", "part")
        )
        .selectExpr(
            "conversation", "part", "states[at] AS first", "states[at + 1] AS last"
        )
    )


def _get_filler_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert so ``role`` can follow ``state``, or None if impossible."""
    if role in _ALLOWED_NEXT_ROLES[state]:
        return ()
    return next(
        (
            (filler,)
            for filler in _ALLOWED_NEXT_ROLES[state]
            if role in _ALLOWED_NEXT_ROLES[filler]
        ),
        None,
    )


def _get_closing_roles(state: str) -> tuple[str, ...]:
    return (
        ()
        if state == _LAST_STATE
        else (*_get_filler_roles(state, _LAST_STATE), _LAST_STATE)
    )


def _build_transitions(input_role: str | None, costs: Costs) -> _TransitionTable:
    transitions = {}
    for state, role in product(_ALLOWED_NEXT_ROLES, ROLES):
        role_cost = (
            0.0 if role == input_role else costs.relabel if input_role else costs.label
        )
        candidates = (
            [_Transition(role_cost + costs.merge, is_merge=True)]
            if state == role
            else []
        )
        if (inserted := _get_filler_roles(state, role)) is not None:
            candidates.append(
                _Transition(role_cost + costs.insert * len(inserted), inserted)
            )
        if candidates:
            transitions[state, role] = min(candidates)
    return transitions


def _viterbi_forward(
    steps: Iterable[_TransitionTable], first: str
) -> tuple[dict[str, float], list[dict[str, str]]]:
    """Return the minimum cost of each reachable end state and the backpointers for each step."""
    path_costs, backpointers = {first: 0.0}, []
    for step in steps:
        next_costs, predecessors = {}, {}
        for (prev_state, next_state), transition in step.items():
            cost = path_costs.get(prev_state, math.inf) + transition.cost
            if cost < next_costs.get(next_state, math.inf):
                next_costs[next_state], predecessors[next_state] = cost, prev_state
        path_costs = next_costs
        backpointers.append(predecessors)
    return path_costs, backpointers


def _viterbi_path(
    steps: Iterable[_TransitionTable], first: str, last: str | None, costs: Costs
) -> list[str]:
    """Return a minimum-cost state sequence from ``first`` to ``last``.

    If ``last`` is None, choose the end state with the lowest cost, including any turns that must
    be inserted to end the conversation.
    """
    path_costs, backpointers = _viterbi_forward(steps, first)
    if last is None:
        reachable = (state for state in _ALLOWED_NEXT_ROLES if state in path_costs)
        last = min(
            reachable,
            key=lambda state: path_costs[state]
            + costs.insert * len(_get_closing_roles(state)),
        )
    states = [last]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]


def _summarise_costs(steps: Sequence[_TransitionTable]) -> list[float]:
    path_costs = {
        first: _viterbi_forward(steps, first)[0] for first in _ALLOWED_NEXT_ROLES
    }
    return [path_costs[first].get(last, math.inf) for first, last in _STATE_PAIRS]


def _to_transition_tables(summaries: list[list[float]]) -> list[_TransitionTable]:
    return [dict(zip(_STATE_PAIRS, map(_Transition, summary))) for summary in summaries]


def _render_part(
    turns: list[dict],
    first: str,
    last: str | None,
    transitions: dict[str | None, _TransitionTable],
    costs: Costs,
    template: ChatTemplate,
) -> dict:
    """Return the rendered text and repair metrics for one part.

    Unless this is the final part, its last turn is left open so the next part can merge into it.
    """
    states = _viterbi_path(
        (transitions[turn["role"]] for turn in turns), first, last, costs
    )
    is_final = last is None
    fragments = []
    metrics = Counter()

    def open_turns(roles: Iterable[str]) -> None:
        for role in roles:
            has_open_turn = bool(fragments) or first != _FIRST_STATE
            fragments.append(
                template.closing * has_open_turn + template.opening.format(role=role)
            )

    for turn, prev_state, role in zip(turns, states, states[1:]):
        transition = transitions[turn["role"]][prev_state, role]
        open_turns(() if transition.is_merge else (*transition.inserted, role))
        fragments.append(template.joiner * transition.is_merge + turn["text"])
        metrics["merged"] += transition.is_merge
        metrics["relabelled"] += role != turn["role"]
        metrics["inserted"] += len(transition.inserted)
        metrics["cost"] += transition.cost
    closing_roles = _get_closing_roles(states[-1]) if is_final else ()
    open_turns(closing_roles)
    return {
        "n_turns": len(turns),
        "n_merged": metrics["merged"],
        "n_relabelled": metrics["relabelled"],
        "n_inserted": metrics["inserted"] + len(closing_roles),
        "cost": float(metrics["cost"] + costs.insert * len(closing_roles)),
        "text": "".join(fragments) + template.closing * is_final,
    }
