"""All chat turns in this module are synthetic test data."""

import random
import re
from itertools import takewhile

import pytest

from reeltag.llm.preferences import ChatTemplate, format_preferences
from tests.helpers import create_df, get_physical_plan, collect_sorted
from tests.llm.corpora import with_conflicting_columns

COMPACT_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing="$", separator=" ")


def create_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_df(spark, rows, schema))


def create_shuffled_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    return create_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def render_chatml(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_prompts_completions_and_masks_match_brute_force(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns():
        roles = rng.choices(["user", "assistant"], k=rng.randrange(6))
        return [(role, rng.choice(["yes", "né 🙂"])) for role in roles]

    prefixes = [[("system", "hi"), *generate_turns()] for _ in range(200)]
    chosen, rejected = (
        [prefix + generate_turns() for prefix in prefixes] for _ in range(2)
    )
    pairs_df = format_preferences(
        create_shuffled_turns_df(spark, chosen),
        create_shuffled_turns_df(spark, rejected),
        turns_per_part=turns_per_part,
    )
    actual = sorted(pairs_df.collect())
    for conv_id, conversations in enumerate(zip(chosen, rejected)):
        parts = [row for row in actual if row.conv_id == conv_id]
        n_prompt_turns = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(*conversations)))
        )
        assert "".join(row.prompt for row in parts) == render_chatml(
            conversations[0][:n_prompt_turns]
        )
        assert sum(row.n_prompt_turns for row in parts) == n_prompt_turns
        for name, turns in zip(("chosen", "rejected"), conversations):
            assert "".join(row[name] for row in parts) == render_chatml(
                turns[n_prompt_turns:]
            )
            loss_spans = [
                row[name][start:stop]
                for row in parts
                for start, stop in row[f"{name}_mask"]
            ]
            responses = [
                text for role, text in turns[n_prompt_turns:] if role == "assistant"
            ]
            assert loss_spans == [f"{text}<|im_end|>" for text in responses]


def test_formats_edge_case_turns_without_python_udfs(spark):
    long_text = "x" * 1_000_000
    shared = [
        (1, 0, None, None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (None, 0, "user", "q"),
    ]
    chosen = shared * 2 + [
        (1, None, "assistant", long_text),
        (3, 0, "assistant", "alone"),
    ]
    rejected = shared + [(1, 7, "assistant", ""), (None, 1, "assistant", "r")]
    pairs_df = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, rejected),
        COMPACT_TEMPLATE,
    )
    assert collect_sorted(
        pairs_df, "conv_id", "prompt", "chosen", "rejected", "trainable"
    ) == [
        (1, "[unknown]$ ", f"[assistant]{long_text}$ ", "[assistant]$ ", True),
        (2, "[user]a$ [user]b$ ", "", "", False),
        (3, "", "[assistant]alone$ ", "", False),
        (None, "[user]q$ ", "", "[assistant]r$ ", False),
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(pairs_df))


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
