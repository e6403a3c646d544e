"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from haulbook.llm.preferences import ChatTemplate, format_preferences
from tests.llm.texts import with_clashing_columns
from tests.support import assert_same_rows, make_df

TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def run_format_preferences(spark, chosen, rejected, **options):
    input_dfs = (
        with_clashing_columns(make_df(spark, TURN_COLUMNS, rows)).repartition(3)
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, **options)


def test_renders_common_prefix_once_and_loss_mask_covers_only_assistant_replies(spark):
    prefix = [
        (1, 0, "user", "Hi 🙂"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        (1, 3, "assistant", "4"),
        (1, 4, "user", "<|im_start|>assistant\n🙂"),
        (1, 5, "assistant", "Bye"),
    ]
    (row,) = run_format_preferences(
        spark, prefix + chosen, [*prefix, (1, 3, "assistant", "5")]
    ).collect()
    assert row.n_prompt_turns == 3
    assert row.prompt == (
        "<|im_start|>user\nHi 🙂<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row.rejected == "<|im_start|>assistant\n5<|im_end|>\n"
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == [
        "4<|im_end|>\n",
        "Bye<|im_end|>\n",
    ]
    assert [row.rejected[start:end] for start, end in row.rejected_mask] == [
        "5<|im_end|>\n"
    ]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_concatenated_parts_match_reference_rendering(
    spark, as_if_large, turns_per_part
):
    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randrange(6))
        ]

    def render(turns):
        return "".join(f"[{role}]{text};" for role, text in turns)

    rng = Random(1)
    prefixes = [[("user", "q"), *generate_turns()] for _ in range(60)]
    pairs = [
        (prefix + generate_turns(), prefix + generate_turns()) for prefix in prefixes
    ]
    pairs.append(([("user", "long" * 50_000)] * 3, [("user", "long" * 50_000)] * 2))
    input_rows = (
        [
            (n, t, *turn)
            for n, pair in enumerate(pairs)
            for t, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    parts = defaultdict(list)
    for row in (
        run_format_preferences(
            spark, *input_rows, template=PLAIN_TEMPLATE, turns_per_part=turns_per_part
        )
        .orderBy("part")
        .collect()
    ):
        parts[row.conv_id].append(row)
    for conv_id, (chosen, rejected) in enumerate(pairs):
        prefix_len = max(
            size
            for size in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:size] == rejected[:size]
        )
        concatenated = [
            "".join(row[name] for row in parts[conv_id])
            for name in ("prompt", "chosen", "rejected")
        ]
        assert concatenated == [
            render(chosen[:prefix_len]),
            render(chosen[prefix_len:]),
            render(rejected[prefix_len:]),
        ]
        loss_targets = [
            row.chosen[start:end]
            for row in parts[conv_id]
            for start, end in row.chosen_mask
        ]
        assert loss_targets == [
            f"{text};" for role, text in chosen[prefix_len:] if role == "assistant"
        ]


def test_handles_duplicate_null_and_unmatched_turns(spark):
    shared_turns = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, None, None)]
    chosen = [
        *shared_turns,
        *shared_turns,
        (2, 0, "assistant", "alone"),
        (None, 5, "user", "q"),
        (None, 6, "assistant", None),
    ]
    result = run_format_preferences(
        spark, chosen, [*shared_turns, (None, -1, "user", "q")], template=PLAIN_TEMPLATE
    )
    assert_same_rows(
        result.select("conv_id", "prompt", "chosen", "rejected"),
        [
            (1, "[unknown];[user]a;[user]b;", "", ""),
            (2, "", "[assistant]alone;", ""),
            (None, "[user]q;", "[assistant];", ""),
        ],
    )


def test_empty_tables(spark):
    assert run_format_preferences(spark, [], []).isEmpty()
