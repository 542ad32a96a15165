"""Substring deduplication: remove passages that already appear in an earlier document.

A long window can be a duplicate only if every shorter window inside it is. The first level
therefore counts all short windows across the corpus. Only the duplicates are doubled in length and
counted again, until no candidates remain or they reach the full window length. Longer duplicates
are covered by overlapping full-length windows, so no further extension is needed.

The final level looks up the earliest document containing each window. Windows are identified by
two independent hashes: one selects the bucket, and the other is a 64-bit key within it. Bucket size
is bounded, so a window's collision probability stays below one in 10**12 at any corpus size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import arrays, shards

RESULT_SCHEMA = "doc_id long, text string, n_words long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    first_words: int = 13,
    shard_bytes: int = shards.SHARD_BYTES,
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row:
    ``doc_id``, the remaining ``text``, the original ``n_words``, and ``removed_spans`` as half-open
    word ranges. Whitespace following a removed word is also removed. ``first_words`` is the window
    length at the first level and, like ``shard_bytes``, affects only performance.

    Null and empty texts are returned as empty strings. Long texts are searched in full within a
    single shard. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Extra columns are ignored, and empty input returns an empty result.
    """
    if window_words < 1 or first_words < 1:
        raise ValueError("Window lengths must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sharded, routing = shards.assign_shards(texts, shard_bytes)
    by_shard = sharded.groupBy("shard")

    length = min(first_words, window_words)
    replies = _run_level(by_shard, None, 0, length, window_words, routing)
    while length < window_words:
        prev_length = length
        length = min(2 * length, window_words)
        replies = _run_level(
            by_shard, replies, prev_length, length, window_words, routing
        )

    def dedup_shard(shard_docs: pa.Table, shard_replies: pa.Table) -> pa.Table:
        shard_docs, doc_ids = shards.sort_by_doc_id(shard_docs)
        words = arrays.split_words(shard_docs["text"])
        starts, group_ids, is_cross_shard_dup = _match_replies_to_windows(
            words, shard_replies, window_words
        )
        window_doc_ids = np.repeat(doc_ids, np.diff(words.offsets))[starts]
        starts = starts[
            is_cross_shard_dup | _has_earlier_owner(group_ids, window_doc_ids)
        ]
        starts, ends = arrays.merge_spans(starts, starts + window_words, words.offsets)

        text_ends = words.byte_offsets[
            np.searchsorted(words.offsets, starts, side="right")
        ]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], text_ends
        )
        deduped = arrays.remove_spans(
            words.data, words.byte_offsets, words.starts[starts], byte_ends
        )
        return pa.table(
            {
                "doc_id": shard_docs["doc_id"],
                "text": deduped.view(pa.string()),
                "n_words": np.diff(words.offsets),
                "removed_spans": arrays.to_span_array(starts, ends, words.offsets),
            }
        )

    return by_shard.cogroup(replies.groupBy("shard")).applyInArrow(
        dedup_shard, RESULT_SCHEMA
    )


def _run_level(
    by_shard: GroupedData,
    replies: DataFrame | None,
    prev_length: int,
    length: int,
    window_words: int,
    routing: shards.Routing,
) -> DataFrame:
    """Extend the duplicate windows in ``replies`` to ``length`` words and look them up globally."""

    def build_requests(
        shard_docs: pa.Table, shard_replies: pa.Table | None
    ) -> pa.Table:
        shard = shard_docs["shard"][0].as_py()
        shard_docs, doc_ids = shards.sort_by_doc_id(shard_docs)
        words = arrays.split_words(shard_docs["text"])
        starts = arrays.window_starts(words.offsets, length)
        if shard_replies is not None:
            prev_starts, _, is_dup = _match_replies_to_windows(
                words, shard_replies, prev_length
            )
            is_dup_start = np.zeros(len(words.hashes), bool)
            is_dup_start[prev_starts[is_dup]] = True
            starts = starts[
                is_dup_start[starts] & is_dup_start[starts + length - prev_length]
            ]

        is_candidate = np.zeros(len(words.hashes), bool)
        is_candidate[starts] = True
        memo = np.packbits(is_candidate).tobytes()
        hashes = arrays.hash_windows(words.hashes, starts, starts + length)
        if length < window_words:
            return shards.pack_frequency_requests(shard, routing, hashes, memo)

        # Rows are sorted by id, so a window's first occurrence is its earliest in this shard.
        distinct, first_idx = np.unique(hashes, return_index=True)
        starts = starts[first_idx]
        keys = arrays.hash_windows(
            words.hashes, starts, starts + length, arrays.MIX_MULTIPLIER_2
        )
        window_doc_ids = np.repeat(doc_ids, np.diff(words.offsets))[starts]
        return shards.pack_requests(
            shard, routing, distinct, keys, window_doc_ids, memo
        )

    if replies is None:
        requests = by_shard.applyInArrow(
            lambda docs: build_requests(docs, None), shards.REQUEST_SCHEMA
        )
    else:
        with_replies = by_shard.cogroup(replies.groupBy("shard"))
        requests = with_replies.applyInArrow(build_requests, shards.REQUEST_SCHEMA)
    if length < window_words:
        return shards.answer_frequency_requests(requests, routing)
    return shards.answer_requests(
        requests, routing, np.uint64, np.int64, np.minimum, np.less
    )


def _match_replies_to_windows(
    words: arrays.WordSpans, replies: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each requested window's start, group id (shared by equal windows) and reply flag."""
    starts = np.flatnonzero(np.unpackbits(arrays.flatten_bytes(replies["memo"])[0]))
    hashes = arrays.hash_windows(words.hashes, starts, starts + length)
    _, group_ids = np.unique(hashes, return_inverse=True)
    return starts, group_ids, shards.read_answers(replies)[group_ids] > 0


def _has_earlier_owner(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose group contains a smaller document id."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows and return each document's total and removed word counts.

    Also returns a SHA-256 digest of the remaining words, joined by single spaces.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
