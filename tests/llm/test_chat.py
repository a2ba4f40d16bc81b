"""Tests for chat transcript rendering. All conversations defined here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import groupby, product

import pyarrow as pa
import pytest

from tapewick.llm import chat, queries
from tapewick.llm.chat import ROLES, Costs, render_conversations
from tapewick.llm.frames import stored
from tests.llm.corpus import create_df, random_text, sample

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def brute_force_min_cost(
    roles: tuple[str | None, ...], costs: Costs = Costs()
) -> float:
    """Return the minimum repair cost over all possible role assignments.

    For each assignment, merge consecutive turns with the same role, then insert the turns
    needed to form a valid sequence.
    """
    candidate_costs = []
    for labels in product(ROLES, repeat=len(roles)):
        merged = [role for role, _ in groupby(labels)]
        if "system" in merged[1:]:
            continue
        non_system_roles = [role for role in merged if role != "system"]
        num_inserted = (non_system_roles[:1] != ["user"]) + (
            non_system_roles[-1:] != ["assistant"]
        )
        label_cost = sum(
            costs.relabel if old else costs.label
            for old, new in zip(roles, labels)
            if old != new
        )
        candidate_costs.append(
            label_cost
            + costs.merge * (len(roles) - len(merged))
            + costs.insert * num_inserted
        )
    return min(candidate_costs)


def parse_transcripts(
    rendered_df,
) -> dict[int | None, tuple[list[tuple[str, str]], float]]:
    """Parse and validate transcripts, returning the turns and repair cost by conversation ID."""
    texts = defaultdict(str)
    costs = defaultdict(float)
    turn_counts = defaultdict(int)
    for row in sorted(rendered_df.collect(), key=lambda row: row.part):
        texts[row.conv_id] += row.text
        costs[row.conv_id] += row.cost
        turn_counts[row.conv_id] += row.n_turns - row.n_merged + row.n_inserted
    parsed = {}
    for conv_id, text in texts.items():
        turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
        assert text == "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
        )
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))
        assert len(turns) == turn_counts[conv_id]
        parsed[conv_id] = turns, costs[conv_id]
    return parsed


def render_rows(spark, rows: list[tuple], **options):
    turns_df = create_df(
        spark, (dict(zip(TURN_SCHEMA.names, row)) for row in rows), TURN_SCHEMA
    )
    return render_conversations(turns_df, **options)


@pytest.mark.parametrize("part_turns", [512, 2])
def test_repair_cost_is_minimal_for_all_short_sequences(spark, part_turns):
    sequences = [
        roles
        for length in range(1, 6)
        for roles in product((*ROLES, None), repeat=length)
    ]
    rows = [
        (conv_id, i, role, str(i))
        for conv_id, roles in enumerate(sequences)
        for i, role in enumerate(roles)
    ]
    actual = parse_transcripts(render_rows(spark, rows, part_turns=part_turns))
    for conv_id, roles in enumerate(sequences):
        turns, cost = actual[conv_id]
        assert cost == brute_force_min_cost(roles)
        assert " ".join(text for _, text in turns).split() == [
            str(i) for i in range(len(roles))
        ]


def test_renders_edge_case_turns(spark):
    long_text = random_text(1, 50_000)
    rows = [
        (1, 0, " Human", "hi"),
        (1, 0, " Human", "hi"),
        (1, 1, "user", "anyone?"),
        (1, None, "gpt", long_text),
        (2, 5, "assistant", None),
        (2, 5, "user", "tied"),
        (None, None, None, None),
        (3, -(2**63), "system", "rules"),
    ]
    assert parse_transcripts(render_rows(spark, rows)) == {
        1: ([("user", "hi\n\nanyone?"), ("assistant", long_text)], 1),
        2: ([("user", "tied"), ("assistant", "")], 0),
        None: ([("user", ""), ("assistant", "")], 2.5),
        3: ([("system", "rules"), ("user", ""), ("assistant", "")], 4),
    }


def test_splits_large_conversation_with_duplicate_turn_numbers(spark):
    rows = [(None, (7, None)[i % 2], "user", str(i)) for i in range(3000)]
    parts_df = render_rows(spark, rows, part_turns=50)
    assert max(row.n_turns for row in parts_df.collect()) <= 100
    assert parse_transcripts(parts_df) == parse_transcripts(
        render_rows(spark, rows, part_turns=5000)
    )


def test_combines_large_conversation_parts_with_bounded_fan_in(strained, monkeypatch):
    roles = random.Random(1).choices((*ROLES, None), k=1000)
    rows = [(1, i - 400, role, str(i)) for i, role in enumerate(roles)] + [
        (2, 0, "user", "hi")
    ]
    expected = parse_transcripts(render_rows(strained, rows, part_turns=5000))
    stored_dfs = []

    def spy_stored(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    monkeypatch.setattr(chat, "stored", spy_stored)
    parts_df = stored(render_rows(strained, rows, part_turns=8))
    tree_levels = [df.collect() for df in stored_dfs if "members" in df.columns]
    assert [max(len(node.members) for node in level) for level in tree_levels] == [
        8,
        8,
        2,
    ]
    assert sorted(row.part for row in parts_df.filter("conv_id = 1").collect()) == list(
        range(125)
    )
    actual = parse_transcripts(parts_df)
    turns, cost = actual[1]
    assert (cost, actual[2]) == (expected[1][1], expected[2])
    assert " ".join(text for _, text in turns).split() == [str(i) for i in range(1000)]


def test_chat_transcripts_preserves_all_sample_turns(spark, sample_dir):
    expected_texts = defaultdict(str)
    for row in sorted(sample(sample_dir, "conversations"), key=lambda row: row["turn"]):
        expected_texts[row["conv_id"]] += " " + row["text"]
    actual = parse_transcripts(queries.chat_transcripts(spark, sample_dir))
    assert actual.keys() == expected_texts.keys()
    for conv_id, (turns, _) in actual.items():
        assert (
            " ".join(text for _, text in turns).split()
            == expected_texts[conv_id].split()
        )
