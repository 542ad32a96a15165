from hashlib import sha256

from pyspark.sql import functions as F

from ebbtide.llm.transcripts import digest_conversations
from tests.helpers import collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_edge_case_conversations_round_trip(spark):
    # These conversations are synthetic test data.
    long_text = "é" * 300_000
    rows = [(1, 1, "assistant", "a</s>\\"), (1, 0, "user", None)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, None, None, "?")]
    rows += [(2, 1, "assistant", long_text)] * 2 + [(None, 0, "user", "")]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "position", F.lit("clash")
    )

    def build_expected_row(
        conv_id, messages: list[tuple], formatted: str, validation_error: str | None
    ) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        summary = [
            len(messages),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
            len(formatted),
        ]
        return conv_id, *summary, validation_error

    assert collect_sorted_rows(digest_conversations(turns_df)) == [
        build_expected_row(None, [("user", "")], "[INST][/INST]", "unfinished"),
        build_expected_row(
            1, [("user", ""), rows[0][2:]], r"[INST][/INST]<s>a<\/s>\\</s>", None
        ),
        build_expected_row(
            2,
            [("user", "a"), ("user", "b"), *[("assistant", long_text)] * 2, ("", "?")],
            f"[INST]a[/INST][INST]b[/INST]{f'<s>{long_text}</s>' * 2}[ROLE][SAYS]?[/ROLE]",
            "bad_number",
        ),
    ]
    assert digest_conversations(turns_df.filter(F.lit(False))).collect() == []
