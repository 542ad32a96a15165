"""Format conversations for training using a declarative chat template.

A template defines the markers around each role's text, which roles contribute to the loss, and the
allowed role transitions. These form a finite-state machine whose state is the previous role.
Each turn becomes one row of text segments with loss flags, so no conversation has to fit into a
single row or task. All logic uses column expressions.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_CHUNK = 4_096


class Role(NamedTuple):
    """A role's markers, whether its text contributes to the loss, and the allowed next roles."""

    opening: str
    closing: str
    loss: bool
    followed_by: tuple[str, ...]


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions, the allowed first and last roles, and fallback markers for unknown roles.

    An unknown role is rendered as opening marker, name, separator, text and closing marker.
    ``loss_on_closing`` also includes the closing marker in the loss for roles with ``loss`` set.
    """

    roles: dict[str, Role]
    first_roles: tuple[str, ...]
    last_roles: tuple[str, ...]
    unknown_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError(
                "A marker needs at least two characters, and none may be a backslash"
            )
        if len(set(self.openings)) < len(self.openings):
            raise ValueError("Every role needs its own opening marker")

    @property
    def openings(self) -> list[str]:
        return [role.opening for role in self.roles.values()] + [self.unknown_role[0]]

    @property
    def markers(self) -> list[str]:
        closings = [role.closing for role in self.roles.values()]
        return [*self.openings, *closings, *self.unknown_role[1:]]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", loss=False, followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", loss=False, followed_by=("assistant",)),
        "assistant": Role("<s>", "</s>", loss=True, followed_by=("user", "tool")),
        "tool": Role(
            "[TOOL]", "[/TOOL]", loss=False, followed_by=("assistant", "tool")
        ),
    },
    first_roles=("system", "user"),
    last_roles=("assistant",),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format each turn as ``conv_id``, ``position``, ``role``, ``segments`` and ``problem``.

    Concatenating the segment texts by position gives the formatted conversation. Each segment has
    a ``loss`` flag. ``problem`` is null, or the first of "unknown_role", "bad_number",
    "out_of_order" and "unfinished" that applies. Invalid turns are still formatted and still
    advance the state machine, so the caller decides what to drop.

    A null text or role is treated as empty. Turns are ordered by ``turn``, nulls last, then by role
    and text; a null or duplicate turn number is flagged as "bad_number". Rows with a null
    ``conv_id`` form one conversation. Texts are never truncated. Other columns are ignored, and
    empty input produces empty output.
    """
    # Sort within chunks of turn numbers; only chunk summaries are windowed per conversation.
    chunk_key = F.struct(
        "conv_id", F.floor(F.col("turn") / turns_per_chunk).alias("number")
    )
    chunked_turns = turns.select(
        chunk_key.alias("chunk"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    conv_window = Window.partitionBy("chunk.conv_id").orderBy(
        F.asc_nulls_last("chunk.number")
    )
    chunk_summaries = (
        chunked_turns.groupBy("chunk")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role")).role.alias("last_role"),
        )
        .select(
            "chunk",
            (F.sum("size").over(conv_window) - F.col("size")).alias("turns_before"),
            F.lag("last_role").over(conv_window).alias("entry_state"),
            F.lead("size").over(conv_window).isNull().alias("is_last_chunk"),
        )
    )
    chunk_window = Window.partitionBy("chunk").orderBy("turn", "role", "text")
    ordered_turns = chunked_turns.join(chunk_summaries, "chunk").withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(chunk_window) - 1,
            "state": F.coalesce(F.lag("role").over(chunk_window), "entry_state"),
            "previous_turn": F.lag("turn").over(chunk_window),
            "is_last": F.col("is_last_chunk")
            & F.lead("role").over(chunk_window).isNull(),
        }
    )

    role = F.col("role")
    state = F.col("state")
    turn = F.col("turn")
    is_valid_transition = F.when(state.isNull(), role.isin(*template.first_roles))
    for name, spec in template.roles.items():
        is_valid_transition = is_valid_transition.when(
            state == name, role.isin(*spec.followed_by)
        )
    problem = (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(turn.isNull() | (turn == F.col("previous_turn")), "bad_number")
        .when(~is_valid_transition.otherwise(False), "out_of_order")
        .when(F.col("is_last") & ~role.isin(*template.last_roles), "unfinished")
    )

    fallback_opening, separator, fallback_closing = template.unknown_role
    opening = F.concat(
        F.lit(fallback_opening), escape(role, template), F.lit(separator)
    )
    closing = F.lit(fallback_closing)
    loss = F.lit(False)
    for name, spec in template.roles.items():
        opening = F.when(role == name, spec.opening).otherwise(opening)
        closing = F.when(role == name, spec.closing).otherwise(closing)
        loss = F.when(role == name, spec.loss).otherwise(loss)
    segments = F.array(
        F.struct(opening.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text"), template).alias("text"), loss.alias("loss")),
        F.struct(
            closing.alias("text"), (loss & template.loss_on_closing).alias("loss")
        ),
    )
    return ordered_turns.select(
        "chunk.conv_id",
        "position",
        "role",
        segments.alias("segments"),
        problem.alias("problem"),
    )


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double each backslash and insert a backslash after the first character of each marker."""
    marker_pattern = "|".join(map(re.escape, template.markers))
    return F.regexp_replace(text, rf"(?s)(?=\\|{marker_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, regardless of the template used."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse one or more formatted turns into an array of ``role`` and ``text`` structs."""
    opening_pattern = "|".join(map(re.escape, template.openings))
    marker_pattern = "|".join(map(re.escape, template.markers))

    def parse_turn(turn: Column) -> Column:
        fields = F.split(turn, marker_pattern)
        role = unescape(fields[1])
        for name, spec in template.roles.items():
            role = F.when(turn.startswith(spec.opening), name).otherwise(role)
        return F.struct(
            role.alias("role"), unescape(F.element_at(fields, -2)).alias("text")
        )

    turns = F.filter(
        F.split(formatted, f"(?={opening_pattern})"), lambda turn: turn != ""
    )
    return F.transform(turns, parse_turn)
