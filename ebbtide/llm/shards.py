"""Corpus-wide aggregation over text windows, without materializing one Spark row per window.

Documents are hash-partitioned into shards of bounded size. Each shard deduplicates its window
hashes and sends one packed *request* to each hash bucket. A bucket receives all requests for its
keys and returns a *reply* of one byte per key, in request order. A cogroup then joins each shard's
texts with its replies. Spark shuffles the texts only once, however many steps read them.

Each key is sent once per shard, which limits skew as well as a partial aggregation would, even for
a passage that appears in a third of all documents.

There are as many buckets as shards, so the number of direct requests grows quadratically while
each holds fewer keys. Large corpora therefore route requests through *relays*; see ``Routing``.
"""

from collections.abc import Callable
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbtide.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    run_start_mask,
)
from ebbtide.sources.storage import ensure_checkpoint_dir

SHARD_BYTES = 6 * 2**20
# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
ROW_BYTES = 64
# At roughly this many shards, the row overhead of direct requests costs as much as a second hop.
DIRECT_SHARDS = 2**14

REQUEST_SCHEMA = (
    "shard long, bucket long, keys binary, values binary, memo binary, lanes binary"
)
REPLY_SCHEMA = "shard long, bucket long, answers binary, memo binary"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Routing(NamedTuple):
    """Shard-to-bucket routing: direct if ``group_size`` is 1, otherwise through relays.

    Shards and buckets are both split into groups, with one relay per pair of groups. A shard sends
    one row per bucket group, in which a key's *lane* is its bucket's index within the group. The
    relay pre-aggregates its shards' values by key and sends one row per bucket. When the group
    size is the square root of the shard count, a relay holds as much data as one shard, and no
    task sends or receives more than ``group_size`` rows.
    """

    n_shards: int
    group_size: int

    @property
    def is_relayed(self) -> bool:
        return self.group_size > 1

    def relay(self, shard_group: Column | np.ndarray, bucket_group: Column | int):
        """Return the id of the relay between a shard group and a bucket group."""
        return shard_group * -(-self.n_shards // self.group_size) + bucket_group

    def by_relay(self, requests: DataFrame) -> GroupedData:
        """Group rows by ``relay``, derived from ``shard`` and the bucket group in ``bucket``."""
        relay = self.relay(F.floor(F.col("shard") / self.group_size), F.col("bucket"))
        return requests.withColumn("relay", relay).groupBy("relay")


def assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, Routing]:
    """Add a ``shard`` column that assigns whole documents to shards of about ``shard_bytes``.

    Also returns the routing. Rows are hashed by id, or by text if the id is null, so duplicate
    texts and sources are distributed evenly and a retried task gets the same rows.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    total_bytes = docs.agg(F.sum(size)).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(total_bytes // shard_bytes + 1, n_cores)
    row_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    routing = Routing(
        n_shards, isqrt(n_shards - 1) + 1 if n_shards > DIRECT_SHARDS else 1
    )
    return docs.withColumn("shard", F.pmod(row_hash, F.lit(n_shards))), routing


def sort_by_doc_id(docs: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a shard's rows in deterministic order, along with their ids. Null ids sort last."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return docs, pc.fill_null(docs["doc_id"], np.iinfo(np.int64).max).to_numpy()


def pack_requests(
    shard: int,
    routing: Routing,
    hashes: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    memo: bytes | None = None,
) -> pa.Table:
    """Pack keys and values into one request per bucket or relay, routed by ``hashes``.

    ``hashes`` must be sorted and distinct. ``memo`` is opaque state that is echoed back to the
    shard in one of the replies.
    """
    buckets = ((hashes >> 32) * routing.n_shards >> 32).astype(np.int64)
    if not routing.is_relayed:
        return _build_request_table(shard, buckets, keys, values, memo)
    groups, lanes = np.divmod(buckets, routing.group_size)
    return _build_request_table(
        shard, groups, keys, values, memo, lanes.astype(np.uint16)
    )


def _build_request_table(
    sender: int,
    targets: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    memo: bytes | None = None,
    lanes: np.ndarray | None = None,
) -> pa.Table:
    """Build one request row for each run of equal ``targets``."""
    run_starts = np.flatnonzero(run_start_mask(targets))
    offsets = np.append(run_starts, len(targets))
    memos = [
        memo if row == sender % len(run_starts) else None
        for row in range(len(run_starts))
    ]
    null_lanes = pa.nulls(len(run_starts), pa.binary())
    return pa.table(
        {
            "shard": np.full(len(run_starts), sender),
            "bucket": targets[run_starts],
            "keys": to_binary_array(keys, offsets),
            "values": to_binary_array(values, offsets),
            "memo": pa.array(memos, pa.binary()),
            "lanes": null_lanes if lanes is None else to_binary_array(lanes, offsets),
        }
    )


def answer_requests(
    requests: DataFrame,
    routing: Routing,
    key_type: type,
    value_type: type,
    reducer: np.ufunc,
    answer_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Aggregate values by key and reply to each request with one byte per key.

    ``reducer`` aggregates a key's values across the corpus and must be order-independent.
    ``answer_fn`` computes each entry's answer from its key's aggregate and the entry's own value.
    """
    bucket_value_type = np.int64 if routing.is_relayed else value_type

    def unpack_column(batch: pa.Table, name: str, dtype: type) -> np.ndarray:
        return flatten_bytes(batch[name])[0].view(dtype)

    def build_replies(batch: pa.Table, answers: np.ndarray) -> pa.Table:
        n_keys = (
            pc.binary_length(batch["keys"]).to_numpy() // np.dtype(key_type).itemsize
        )
        packed = to_binary_array(answers, counts_to_offsets(n_keys))
        return batch.select(["shard", "bucket", "memo"]).add_column(
            2, "answers", packed
        )

    def reduce_bucket(batch: pa.Table) -> pa.Table:
        values = unpack_column(batch, "values", bucket_value_type)
        _, group_ids, totals = _aggregate_by_key(
            unpack_column(batch, "keys", key_type), None, values, reducer
        )
        if routing.is_relayed:
            return build_replies(batch, totals[group_ids])
        return build_replies(
            batch, answer_fn(totals[group_ids], values).astype(np.uint8)
        )

    if not routing.is_relayed:
        return requests.groupBy("bucket").applyInArrow(reduce_bucket, REPLY_SCHEMA)

    def unpack_requests(batch: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dtypes = {"keys": key_type, "lanes": np.uint16, "values": value_type}
        return tuple(
            unpack_column(batch, name, dtype) for name, dtype in dtypes.items()
        )

    def forward_requests(batch: pa.Table) -> pa.Table:
        keys, lanes, values = unpack_requests(batch)
        unique_idx, _, totals = _aggregate_by_key(keys, lanes, values, reducer)
        first_bucket = batch["bucket"][0].as_py() * routing.group_size
        buckets = first_bucket + lanes[unique_idx].astype(np.int64)
        return _build_request_table(
            batch["relay"][0].as_py(), buckets, keys[unique_idx], totals
        )

    def reply_to_shards(batch: pa.Table, replies: pa.Table) -> pa.Table:
        keys, lanes, values = unpack_requests(batch)
        _, group_ids, _ = _aggregate_by_key(keys, lanes, values, reducer)
        totals = read_answers(replies).view(np.int64)
        return build_replies(
            batch, answer_fn(totals[group_ids], values).astype(np.uint8)
        )

    by_relay = routing.by_relay(requests)
    forwarded = by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA)
    replies = forwarded.groupBy("bucket").applyInArrow(reduce_bucket, REPLY_SCHEMA)
    return by_relay.cogroup(replies.groupBy("shard")).applyInArrow(
        reply_to_shards, REPLY_SCHEMA
    )


def _aggregate_by_key(
    keys: np.ndarray, lanes: np.ndarray | None, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group entries by lane (if given) and key, and reduce each group's values.

    Returns the index of one entry per group, each entry's group id, and each group's aggregate.
    Groups are ordered by lane, then key.
    """
    order = np.argsort(keys)
    if lanes is None:
        is_group_start = run_start_mask(keys[order])
    else:
        order = order[np.argsort(lanes[order], kind="stable")]
        is_group_start = run_start_mask(keys[order]) | run_start_mask(lanes[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    totals = reducer.reduceat(
        values[order], np.flatnonzero(is_group_start), dtype=np.int64
    )
    return order[is_group_start], group_ids, totals


def read_answers(replies: pa.Table) -> np.ndarray:
    """Return a shard's answers, aligned with the sorted, distinct hashes it requested."""
    return flatten_bytes(replies.sort_by("bucket")["answers"])[0]


def pack_frequency_requests(
    shard: int, routing: Routing, hashes: np.ndarray, memo: bytes | None = None
) -> pa.Table:
    """Pack requests for the corpus frequency of each hash. See ``answer_frequency_requests``."""
    distinct, counts = np.unique(hashes, return_counts=True)
    counts = np.minimum(counts, 255).astype(np.uint8)
    return pack_requests(
        shard, routing, distinct, distinct.astype(np.uint32), counts, memo
    )


def answer_frequency_requests(requests: DataFrame, routing: Routing) -> DataFrame:
    """Reply with each key's log-scaled frequency, ``8 * log2(count)``.

    Zero guarantees that a key occurs only once. Other values are consistent across shards but
    approximate: keys have only 32 bits within a bucket, and per-shard counts are capped at 255.
    """

    def encode_log_frequency(totals: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.minimum(8 * np.log2(totals), 255)

    return answer_requests(
        requests, routing, np.uint32, np.uint8, np.add, encode_log_frequency
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory and have Spark clean up the upstream shuffle files.

    Otherwise a shuffled copy of the whole corpus stays on the executors' disks until the driver
    runs garbage collection, and the next step adds another copy.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    previous = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting is captured when a DataFrame is created, so create a new one with select.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous)
