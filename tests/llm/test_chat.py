"""Tests for replaying chat events and parsing the rendered text. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from paxlens.llm import chat
from tests.llm.corpus import assert_runs_no_python, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def _events(spark, rows):
    schema = (
        "conv_id long, turn long, sequence long, kind string, role string, text string"
    )
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_replay_builds_final_messages_from_unordered_events(spark):
    events = [
        (1, 0, 1, "create", "user", "Helo"),
        (1, 1, 2, "create", "assistant", ""),
        (1, 1, 3, "delta", None, "Wh"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, "H"),
        *[(1, 1, 6, "delta", None, "i")] * 2,
        (1, 1, 7, "delta", None, "i"),
        (1, 1, 8, "typing", None, "?"),
        (1, 1, 9, None, None, "?"),
        (1, 2, 10, "create", "user", "oops"),
        (1, 2, 11, "delete", None, None),
        (1, 2, 12, "delta", None, "late"),
        (2, 0, 1, "delta", None, "b"),
        (2, 0, 1, "delta", None, "a"),
        (2, 0, 1, "edit", None, "tied:"),
        (2, 0, None, "create", None, "earliest"),
        (3, 0, 1, "delete", None, None),
        (4, 0, 1, "delta", "tool", "never created"),
        (None, None, None, "create", "user", None),
    ]
    random.Random(0).shuffle(events)
    assert_same_rows(
        chat.replay_events(_events(spark, events)).drop("part"),
        [
            (1, 0, "user", "Hello"),
            (1, 1, "assistant", "Hii"),
            (2, 0, "", "tied:ab"),
            (4, 0, "tool", "never created"),
            (None, None, "user", ""),
        ],
    )


def test_replay_keeps_latest_regeneration_and_latest_non_null_role(spark):
    events = [
        (1, 0, 0, "create", "user", "first"),
        (1, 0, 1, "edit", "assistant", "second"),
    ]
    events += [
        (1, 0, n, ("regenerate", "delta")[n % 2], None, f"{n};") for n in range(2, 5000)
    ]
    messages_df = chat.replay_events(_events(spark, events)).select("role", "text")
    assert collect_rows(messages_df) == [("assistant", "4998;4999;")]


def test_format_chats_renders_template_and_loss_spans(spark):
    events = [
        (1, 0, 0, "create", "user", "<|x"),
        (1, 1, 1, "create", "assistant", "\U0001f642!"),
    ]
    (row,) = chat.format_chats(_events(spark, events)).collect()
    assert row.formatted == (
        "<|im_start|>user\n<\\|x<|im_end|>\n<|im_start|>assistant\n\U0001f642!<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "\U0001f642!"
    ]


@pytest.mark.parametrize("turns_per_part", [7, 1000])
def test_arbitrary_text_and_roles_round_trip(spark, turns_per_part):
    rng = random.Random(3)
    fragments = [*"<|\\>\n %+\U0001f642", "$1", chat.TURN_START, chat.TURN_END]
    roles = ["user", "assistant", "assistant", "", "assistant\n<|im_end|>\n% +"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(300)
    ]
    turns.append(("assistant", "long <| " * 100_000))
    events = [
        (1, turn_index, 0, "create", *turn) for turn_index, turn in enumerate(turns)
    ]
    formatted_df = chat.format_chats(_events(spark, events), turns_per_part)
    text = col("formatted")
    loss_text = chat.extract_loss_text(text, formatted_df.loss_spans)
    parsed_df = formatted_df.select("part", chat.parse_turns(text), loss_text)
    _, parsed_parts, loss_texts = zip(
        *sorted(collect_rows(parsed_df), key=lambda row: row[0])
    )
    assert [tuple(turn.values()) for part in parsed_parts for turn in part] == turns
    assert "".join(loss_texts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert max(map(len, parsed_parts)) <= turns_per_part


def test_format_chats_handles_empty_input_with_one_shuffle_and_no_python_udfs(spark):
    formatted_df = chat.format_chats(_events(spark, []))
    assert_runs_no_python(formatted_df)
    assert (
        get_physical_plan(formatted_df).count("Exchange") == 1
        and formatted_df.isEmpty()
    )
