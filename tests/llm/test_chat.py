import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import chat
from tests.helpers import collect_sorted_rows

# All conversations in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def test_loss_mask_covers_only_assistant_text_and_optional_closing_marker(spark):
    rows = [
        (1, 2, "assistant", "Yes </s>"),
        (1, 1, "user", None),
        (1, 0, "system", "Be brief"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)

    def collect_segments(template: chat.ChatTemplate) -> list[tuple]:
        formatted = collect_sorted_rows(
            chat.format_turns(turns, template), "position", "segments"
        )
        return [tuple(segment) for _, segments in formatted for segment in segments]

    default_segments = collect_segments(chat.INSTRUCTION_TEMPLATE)
    assert (
        "".join(text for text, _ in default_segments)
        == r"[SYS]Be brief[/SYS][INST][/INST]<s>Yes <\/s></s>"
    )
    assert [text for text, loss in default_segments if loss] == [r"Yes <\/s>"]
    closing_loss_segments = collect_segments(
        replace(chat.INSTRUCTION_TEMPLATE, loss_on_closing=True)
    )
    assert [text for text, loss in closing_loss_segments if loss] == [
        r"Yes <\/s>",
        "</s>",
    ]


@pytest.mark.parametrize("turns_per_chunk", [2, 4_096])
def test_state_machine_reports_each_validation_error(spark, turns_per_chunk):
    conversations = {
        None: [(0, "user", None), (1, "assistant", None)],
        1: [(-3, "system", None), (0, "user", None), (5, "assistant", None)],
        2: [
            (0, "assistant", "out_of_order"),
            (1, "user", None),
            (2, "user", "out_of_order"),
        ],
        3: [
            (0, None, "unknown_role"),
            (1, "user", "out_of_order"),
            (2, "assistant", None),
        ],
        4: [
            (0, "user", None),
            (0, "user", "bad_number"),
            (None, "assistant", "bad_number"),
        ],
        5: [(0, "user", None), (1, "assistant", None), (2, "tool", "unfinished")],
    }
    rows = [
        (conv_id, n, role, "hi")
        for conv_id, turns in conversations.items()
        for n, role, _ in turns
    ]
    conflicting_columns = {
        name: F.lit("clash")
        for name in ("chunk", "position", "state", "size", "segments")
    }
    turns = spark.createDataFrame(rows[::-1], SCHEMA).withColumns(conflicting_columns)

    formatted = chat.format_turns(turns, turns_per_chunk=turns_per_chunk)

    assert collect_sorted_rows(formatted, "conv_id", "position", "problem") == [
        (conv_id, position, problem)
        for conv_id, turns in conversations.items()
        for position, (_, _, problem) in enumerate(turns)
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *chat.INSTRUCTION_TEMPLATE.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "\n",
        "🙂",
        "$1",
    ]
    roles = ["user", "assistant", "", "odd[SAYS]\\"]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(300)
    ]
    messages += [("user", "long [INST] " * 50_000)]
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)], SCHEMA
    )

    formatted = collect_sorted_rows(
        chat.format_turns(turns, turns_per_chunk=64), "position", "segments"
    )
    transcript = "".join(
        segment.text for _, segments in formatted for segment in segments
    )
    parsed = spark.createDataFrame([(transcript,)], "t string").select(
        chat.parse_turns(F.col("t"))
    )

    assert [tuple(turn) for turn in parsed.first()[0]] == messages


def test_empty_table(spark):
    assert chat.format_turns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rejects_template_that_cannot_round_trip():
    for markers in (("|", "[SAYS]", "[/ROLE]"), ("[INST]", "[SAYS]", "[/ROLE]")):
        with pytest.raises(ValueError):
            replace(chat.INSTRUCTION_TEMPLATE, unknown_role=markers)
