"""Tests for chat formatting. All conversations are synthetic."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, stored
from vaultloom.llm.chat import START_STATE, Template, TurnRules, format_conversations
from vaultloom.llm.queries import chat_formatting

RULES = TurnRules()
ROLES = ("user", "assistant", "system", "tool")
BRACKET_TEMPLATE = Template("[{role}:", "]", "+")


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "conversation", "turns"], F.lit("extra"))
    )


def brute_force_min_cost(roles):
    """Return the minimum repair cost over all role assignments, inserting up to three empty messages per gap."""

    def insertion_cost(prev_role, is_valid_end):
        paths = (path for length in range(4) for path in product(ROLES, repeat=length))
        valid_paths = (
            path
            for path in paths
            if all(b in RULES.follows[a] for a, b in pairwise((prev_role, *path)))
        )
        return next(
            (
                RULES.insert * len(path)
                for path in valid_paths
                if is_valid_end((prev_role, *path)[-1])
            ),
            1000,
        )

    transition_costs = {
        (a, b): (
            RULES.merge
            if a == b
            else insertion_cost(a, lambda last: b in RULES.follows[last])
        )
        for a, b in product((START_STATE, *ROLES), ROLES)
    }
    end_costs = {
        role: insertion_cost(role, lambda last: last in RULES.final) for role in ROLES
    }
    return min(
        sum(
            RULES.assign if old not in ROLES else RULES.relabel * (old != new)
            for old, new in zip(roles, assignment)
        )
        + sum(
            transition_costs[transition]
            for transition in pairwise((START_STATE, *assignment))
        )
        + end_costs[assignment[-1]]
        for assignment in product(ROLES, repeat=len(roles))
    )


def test_applies_each_repair_type(spark):
    rows = [
        *[(1, 0, " System", "s"), (1, 1, "USER", "q"), (1, 2, "assistant", None)],
        *[(2, 0, "user", "q"), (2, 0, "user", "q"), (2, None, "assistant", "a")],
        (3, 0, "assistant", "a"),
        *[(4, 0, "user", "q"), (4, 1, "system", "a")],
        *[(None, 7, None, "a"), (None, 5, "human", "q")],
        (5, 0, "user", "long" * 100_000),
    ]
    actual = format_conversations(
        turns(spark, rows), template=BRACKET_TEMPLATE
    ).collect()
    assert {
        row.conv_id: (row.text, row.n_merged, row.n_relabeled, row.n_inserted, row.cost)
        for row in actual
    } == {
        1: ("[system:s][user:q][assistant:]", 0, 0, 0, 0),
        2: ("[user:q+q][assistant:a]", 1, 0, 0, 1),
        3: ("[user:][assistant:a]", 0, 0, 1, 2),
        4: ("[user:q][assistant:a]", 0, 1, 0, 3),
        None: ("[user:q][assistant:a]", 0, 2, 0, 2),
        5: (f"[user:{'long' * 100_000}][assistant:]", 0, 0, 1, 2),
    }


@pytest.mark.parametrize("part_turns", [1000, 2])
def test_repairs_are_valid_and_minimum_cost_for_any_part_size(spark, part_turns):
    rng = random.Random(5)
    conversations = [
        rng.choices([*ROLES, None], k=rng.randint(1, 6)) for _ in range(80)
    ]
    rows = [
        (n, turn, role, str(turn))
        for n, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    rng.shuffle(rows)
    actual = sorted(
        format_conversations(
            turns(spark, rows), template=BRACKET_TEMPLATE, part_turns=part_turns
        ).collect()
    )
    for conv_id, roles in enumerate(conversations):
        parts = [row for row in actual if row.conv_id == conv_id]
        expected_sizes = [
            len(roles[n : n + part_turns]) for n in range(0, len(roles), part_turns)
        ]
        assert [part.n_turns for part in parts] == expected_sizes
        assert sum(part.cost for part in parts) == brute_force_min_cost(roles)
        messages = "".join(part.text for part in parts)[1:-1].split("][")
        repaired, texts = zip(*(message.split(":") for message in messages))
        assert (
            all(b in RULES.follows[a] for a, b in pairwise((START_STATE, *repaired)))
            and repaired[-1] == "assistant"
        )
        assert "+".join(filter(None, texts)) == "+".join(map(str, range(len(roles))))


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).collect() == []


def test_preserves_all_turns_of_stored_conversations(spark, data_dir):
    rendered = {row.conv_id: row for row in chat_formatting(spark, data_dir).collect()}
    input_turns = stored(data_dir, "conversations", "conv_id", "role", "text")
    assert sum(row.n_turns for row in rendered.values()) == len(input_turns)
    assert all(
        f"<|im_start|>{role}\n{text}<|im_end|>" in rendered[conv_id].text
        for conv_id, role, text in input_turns
    )
    assert all(row.roles.endswith("assistant") for row in rendered.values())
