"""Tests for preference pair formatting. All chat turns in this module are synthetic."""

import random
from itertools import takewhile

from pyspark.sql import functions as F

from dunlin.llm.preferences import SIDES, format_preferences
from dunlin.session import create_small_dataframe
from tests.llm.corpus import collect_rows
from tests.support import get_physical_plan


def create_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def render_chatml(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def extract_masked_text(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_pairs_match_brute_force_when_split_into_parts(spark):
    rng = random.Random(0)

    def generate_conversation(max_turns):
        roles = rng.choices(["user", "assistant"], k=rng.randint(0, max_turns))
        return [(role, rng.choice(["yes", "n\U0001f600\no", ""])) for role in roles]

    pairs = [
        (prefix + generate_conversation(5), prefix + generate_conversation(5))
        for prefix in (generate_conversation(9) for _ in range(120))
    ]
    side_dfs = (
        create_turns_df(
            spark,
            [
                (n, turn_index, *turn)
                for n, pair in enumerate(pairs)
                for turn_index, turn in enumerate(pair[side])
            ],
        )
        for side in range(2)
    )
    formatted_df = format_preferences(*side_dfs, turns_per_part=4)
    assert "Python" not in get_physical_plan(formatted_df)
    rows = sorted(collect_rows(formatted_df), key=lambda row: row["part"])
    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row["conv_id"] == conv_id]
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert "".join(row["prompt"] for row in parts) == render_chatml(
            pair[0][:prefix_length]
        )
        assert sum(row["prompt_turns"] for row in parts) == prefix_length
        for side, turns in zip(SIDES, pair):
            assert "".join(row[side] for row in parts) == render_chatml(
                turns[prefix_length:]
            )
            responses = [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]
            assert [
                span for row in parts for span in extract_masked_text(row, side)
            ] == responses
            assert all(row["prompt_turns"] + row[f"{side}_turns"] <= 4 for row in parts)


def test_handles_edge_case_rows(spark):
    long_text = "long " * 100_000
    shared_rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 0, "user", "x"),
    ]
    chosen_df = create_turns_df(
        spark,
        [
            *shared_rows,
            (1, 2, "assistant", "<|im_end|>"),
            (1, None, "user", "late"),
            (2, 0, "user", long_text),
        ],
    )
    rejected_df = create_turns_df(spark, [*shared_rows, (1, 2, "assistant", None)])
    extra_columns = dict.fromkeys(
        ("side", "chosen", "prompt", "part", "stretch"), F.lit("extra")
    )
    formatted_df = format_preferences(
        chosen_df.withColumns(extra_columns), rejected_df.withColumns(extra_columns)
    )
    first_part, second_part, unpaired = sorted(
        collect_rows(formatted_df), key=lambda row: (row["conv_id"], row["part"])
    )
    assert first_part["prompt"] == render_chatml(
        [("unknown", ""), ("user", "a"), ("user", "b")]
    )
    assert (
        extract_masked_text(first_part, "chosen"),
        extract_masked_text(first_part, "rejected"),
    ) == (["<\\|im_end|><|im_end|>"], ["<|im_end|>"])
    assert (second_part["part"], second_part["prompt"], second_part["chosen"]) == (
        1,
        "",
        render_chatml([("user", "late")]),
    )
    assert (unpaired["prompt"], unpaired["chosen"], unpaired["rejected"]) == (
        "",
        render_chatml([("user", long_text)]),
        "",
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            format_preferences(create_turns_df(spark, []), create_turns_df(spark, []))
        )
        == []
    )
