"""Audit formatted conversations by parsing the output back into turns and hashing the result."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbtide.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_turns,
    parse_turns,
    unescape,
)

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "first_problem": pa.string(),
    }
)


def digest_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format the turns, then hash each conversation's parsed output and training target text.

    ``turns_sha256`` covers the role and text of each turn parsed from the output, each followed by
    a newline. ``loss_sha256`` covers the unescaped text that contributes to the training loss.
    Lengths are in code points, and ``first_problem`` is the first one reported by ``format_turns``.

    Null texts and roles are treated as empty, and long texts are not truncated. Tied and null turn
    numbers are ordered as in ``format_turns``, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    formatted = F.array_join("segments.text", "")
    parsed = parse_turns(formatted, template)
    lines = F.transform(
        parsed, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss).text, ""
    )
    parsed_turns = format_turns(turns, template).select(
        "conv_id",
        "position",
        "problem",
        lines.alias("lines"),
        unescape(loss_text).alias("learned"),
        F.length(formatted).alias("n_chars"),
    )

    # SHA-256 needs its input in order, but can be updated incrementally, one turn at a time.
    def digest(conv_id: int, rows: Iterator[dict]) -> dict:
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        first_problem = None
        for row in rows:
            turns_hash.update("".join(row["lines"]).encode())
            loss_hash.update(row["learned"].encode())
            n_turns += len(row["lines"])
            loss_chars += len(row["learned"])
            formatted_chars += row["n_chars"]
            first_problem = first_problem or row["problem"]
        digests = [n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()]
        return dict(
            zip(
                DIGEST_SCHEMA.names, [conv_id, *digests, formatted_chars, first_problem]
            )
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, DIGEST_SCHEMA)

    return (
        parsed_turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(digest_partition, from_arrow_schema(DIGEST_SCHEMA))
    )
