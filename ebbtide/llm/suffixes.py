"""Remove byte substrings that already occur in an earlier document, using a sparse suffix array.

The suffix array is built by a distributed merge sort that tracks longest common prefixes (LCPs):

1. Every window of ``min_bytes`` selects an *anchor* (a minimizer position) in its first half,
   based only on its content. Equal windows have their anchor at the same offset, and adjacent
   windows usually share one. Only suffixes that start at an anchor, and whose leading bytes occur
   in more than one document, need sorting.
2. Each shard sorts its suffixes into runs and front-codes them: a suffix is stored as its LCP
   length with the previous suffix, plus the remaining bytes.
3. Spark shuffles the runs by bucket, and a loser tree merges each bucket's runs without comparing
   known prefixes again. This produces the suffix array and the LCP array.
4. Two windows are equal when the suffixes at their anchors have a long enough LCP and the bytes
   before the anchors also match. Matching is byte-exact; hashes are only used to route and prune.

A hot anchor would skew the shuffle by sending all its windows to one bucket. Instead, each of
those windows becomes its own suffix, partitioned by a hash of all its bytes. Each run is also
deduplicated before the shuffle, so only the earliest document's copy is sent.

Large corpora use a two-level merge; see ``shards.Routing``. Each shard then emits one run per
bucket group. A relay merges its shards' runs with the same loser tree, deduplicates them, and
splits the remainder into one run per bucket. Duplicate spans are routed back through the relays.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import arrays, shards

MAX_SUFFIXES_PER_RUN = 200_000

RUN_SCHEMA = (
    "shard long, bucket long, common binary, tails binary, owners binary, anchors binary, "
    "nearest binary, farthest binary, lead_ins binary, routes binary, settled binary"
)
SPAN_SCHEMA = "shard long, spans binary"
RESULT_SCHEMA = "doc_id long, kept binary, n_bytes long, removed_spans array<struct<start: long, end: long>>"


class Suffixes(NamedTuple):
    """Per-suffix metadata carried through the shuffle.

    A suffix represents the windows that start ``nearest`` to ``farthest`` bytes before its anchor.
    ``lead_ins`` holds the bytes before the anchor in reverse order, and ``owners`` the document id.
    """

    owners: np.ndarray
    anchors: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    lead_ins: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        return self._make(column[indices] for column in self)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = shards.SHARD_BYTES,
    hot_docs: int = 4_096,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes, the input's ``n_bytes``, and
    the maximal ``removed_spans`` (end-exclusive). Texts are processed as UTF-8 and a span boundary
    may split a character, so ``kept`` is binary. An anchor is treated as hot once it occurs in
    about ``hot_docs`` documents. ``hot_docs`` and ``shard_bytes`` only affect performance.

    Null and empty texts produce empty output. Long texts are searched in full, within one shard.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 2 <= min_bytes <= 255:
        raise ValueError("min_bytes must lie between 2 and 255")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sharded, routing = shards.assign_shards(texts, shard_bytes)
    by_shard = sharded.groupBy("shard")

    def count_anchors(shard_docs: pa.Table) -> pa.Table:
        data, offsets = arrays.flatten_bytes(
            shards.sort_by_doc_id(shard_docs)[0]["text"]
        )
        anchors, _, _, hashes = _select_window_anchors(data, offsets, min_bytes)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        rows = np.searchsorted(offsets, anchors, side="right")[order]
        hashes = hashes[arrays.run_start_mask(hashes) | arrays.run_start_mask(rows)]
        return shards.pack_frequency_requests(
            shard_docs["shard"][0].as_py(), routing, hashes
        )

    def sort_shard(shard_docs: pa.Table, replies: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _iter_sorted_runs(shard_docs, replies, min_bytes, routing, hot_docs)
        )

    def merge_relay(runs: pa.Table) -> pa.Table:
        return _merge_relay_runs(runs, min_bytes)

    def merge_bucket(runs: pa.Table) -> pa.Table:
        return _find_duplicates_in_bucket(runs, min_bytes, routing)

    def route_to_shards(packed_spans: pa.Table) -> pa.Table:
        spans = _unpack_spans(packed_spans["spans"])
        return _pack_spans(spans[:, 0], spans[:, 1:])

    def remove_spans(shard_docs: pa.Table, packed_spans: pa.Table) -> pa.Table:
        shard_docs, _ = shards.sort_by_doc_id(shard_docs)
        data, offsets = arrays.flatten_bytes(shard_docs["text"])
        spans = (
            arrays.flatten_bytes(packed_spans["spans"])[0]
            .view(np.uint32)
            .astype(np.int64)
        )
        starts, ends = arrays.merge_spans(spans[0::2], spans[1::2], offsets)
        return pa.table(
            {
                "doc_id": shard_docs["doc_id"],
                "kept": arrays.remove_spans(data, offsets, starts, ends),
                "n_bytes": np.diff(offsets),
                "removed_spans": arrays.to_span_array(starts, ends, offsets),
            }
        )

    requests = by_shard.applyInArrow(count_anchors, shards.REQUEST_SCHEMA)
    replies = shards.answer_frequency_requests(requests, routing)
    runs = by_shard.cogroup(replies.groupBy("shard")).applyInArrow(
        sort_shard, RUN_SCHEMA
    )
    if routing.is_relayed:
        runs = routing.by_relay(runs).applyInArrow(merge_relay, RUN_SCHEMA)
    duplicates = runs.groupBy("bucket").applyInArrow(merge_bucket, SPAN_SCHEMA)
    if routing.is_relayed:
        duplicates = duplicates.groupBy("shard").applyInArrow(
            route_to_shards, SPAN_SCHEMA
        )
    return by_shard.cogroup(duplicates.groupBy("shard")).applyInArrow(
        remove_spans, RESULT_SCHEMA
    )


def _select_window_anchors(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor, its first and last window start, and a hash of the windows' shared bytes.

    A window's anchor is the position in its first half whose following bytes have the smallest
    hash; ties go to the leftmost. The position is packed into the low bits, so a single minimum
    yields both the hash and the position.
    """
    max_offset = width // 2
    core_width = width - max_offset
    words = arrays.sliding_uint64_view(data)
    n_windows = max(len(data) - width + 1, 0)
    anchors = [np.zeros(0, np.int64)]
    first_starts = [np.zeros(0, np.int64)]
    for base in range(0, n_windows, 2**15):
        leading = words[base : min(base + 2**15, n_windows) + max_offset] >> 8 * max(
            8 - core_width, 0
        )
        minimizers = (leading * arrays.GOLDEN_RATIO >> 48).astype(np.uint32) << 16
        minimizers |= np.arange(len(minimizers), dtype=np.uint32)
        covered = 1
        while covered <= max_offset:
            step = min(covered, max_offset + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        changes = np.flatnonzero(arrays.run_start_mask(minimizers))
        anchors.append(base + (minimizers[changes] & 0xFFFF).astype(np.int64))
        first_starts.append(base + changes)

    anchors = np.concatenate(anchors)
    first_starts = np.concatenate(first_starts)
    is_new = arrays.run_start_mask(anchors)
    anchors = anchors[is_new]
    first_starts = first_starts[is_new]
    anchors_per_doc = np.diff(np.searchsorted(anchors, offsets))
    last_starts = np.append(first_starts, n_windows)[1:] - 1
    last_starts = np.minimum(
        last_starts, np.repeat(offsets[1:] - width, anchors_per_doc)
    )
    first_starts = np.maximum(first_starts, np.repeat(offsets[:-1], anchors_per_doc))
    is_within_doc = first_starts <= last_starts
    anchors = anchors[is_within_doc]
    hashes = arrays.hash_spans(data, anchors, anchors + core_width)
    return anchors, first_starts[is_within_doc], last_starts[is_within_doc], hashes


def _iter_sorted_runs(
    shard_docs: pa.Table,
    replies: pa.Table,
    width: int,
    routing: shards.Routing,
    hot_docs: int,
) -> Iterator[pa.Table]:
    """Sort a shard's candidate suffixes in bounded batches, each yielding one run per target."""
    shard = shard_docs["shard"][0].as_py()
    shard_docs, doc_ids = shards.sort_by_doc_id(shard_docs)
    data, offsets = arrays.flatten_bytes(shard_docs["text"])
    all_anchors, all_first_starts, all_last_starts, hashes = _select_window_anchors(
        data, offsets, width
    )
    log_doc_freqs = shards.read_answers(replies)[
        np.unique(hashes, return_inverse=True)[1]
    ]
    is_hot = log_doc_freqs > 8 * np.log2(hot_docs)
    n_suffixes = np.where(
        is_hot, all_last_starts - all_first_starts + 1, log_doc_freqs > 0
    )

    max_offset = width // 2
    padded = np.pad(data, (max_offset, width))
    before = sliding_window_view(padded, max_offset)[:, ::-1]
    after = sliding_window_view(padded[max_offset:], width)
    batch_bounds = np.flatnonzero(
        np.diff(np.cumsum(n_suffixes) // MAX_SUFFIXES_PER_RUN)
    )
    for low, high in pairwise([0, *batch_bounds, len(n_suffixes)]):
        rows = np.repeat(np.arange(low, high), n_suffixes[low:high])
        has_hot_anchor = is_hot[rows]
        first_starts = arrays.concat_ranges(
            all_first_starts[low:high], n_suffixes[low:high]
        )
        last_starts = np.where(has_hot_anchor, first_starts, all_last_starts[rows])
        anchors = np.where(has_hot_anchor, first_starts, all_anchors[rows])
        key_widths = np.where(has_hot_anchor, width, width - max_offset)
        buckets = (
            arrays.hash_spans(data, anchors, anchors + key_widths) % routing.n_shards
        )
        targets = buckets // routing.group_size

        # Zero the bytes outside a suffix's windows so they compress well in the shuffle.
        strings = after[anchors] * (
            np.arange(width) < (last_starts + width - anchors)[:, None]
        )
        suffixes = Suffixes(
            owners=doc_ids[np.searchsorted(offsets, anchors, side="right") - 1],
            anchors=anchors.astype(np.uint32),
            nearest=(anchors - last_starts).astype(np.uint8),
            farthest=(anchors - first_starts).astype(np.uint8),
            lead_ins=before[anchors]
            * (np.arange(max_offset) < (anchors - first_starts)[:, None]),
        )
        order = _argsort_strings(strings)
        order = order[np.argsort(targets[order], kind="stable")]
        is_unresolved, spans = _deduplicate_suffixes(
            suffixes.take(order), _common_prefix_lengths(strings[order]), width
        )
        starts, ends = arrays.merge_spans(*spans[~is_unresolved].T, offsets)
        resolved_spans = np.column_stack([np.full(len(starts), shard), starts, ends])
        order = order[is_unresolved]
        routes = buckets[order] if routing.is_relayed else None
        yield _front_encode_runs(
            shard,
            targets[order],
            strings[order],
            suffixes.take(order),
            routes,
            resolved_spans,
        )


def _deduplicate_suffixes(
    suffixes: Suffixes, lcp: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of sorted suffixes not yet fully duplicated, and each one's duplicate span."""
    n_duplicates, spans = _find_duplicate_windows(suffixes, lcp, width)
    return n_duplicates <= suffixes.farthest - suffixes.nearest, spans


def _front_encode_runs(
    sender: int,
    targets: np.ndarray,
    strings: np.ndarray,
    suffixes: Suffixes,
    routes: np.ndarray | None,
    resolved_spans: np.ndarray,
) -> pa.Table:
    """Front-code sorted suffixes into one run per target, with resolved (shard, start, end) spans.

    ``routes`` holds each suffix's bucket when sent to a relay, and its shard when sent from one.
    """
    run_starts = np.flatnonzero(arrays.run_start_mask(targets))
    run_offsets = np.append(run_starts, len(targets))
    lcp = _common_prefix_lengths(strings)
    lcp[run_starts] = 0
    tails = strings[np.arange(strings.shape[1]) >= lcp[:, None]]
    tail_offsets = arrays.counts_to_offsets(strings.shape[1] - lcp)[run_offsets]
    # Resolved spans only need to be routed back to their shard, so spread them evenly across runs.
    resolved_offsets = np.linspace(0, len(resolved_spans), len(run_offsets)).astype(
        np.int64
    )

    runs = {
        "shard": np.full(len(run_starts), sender),
        "bucket": targets[run_starts].astype(np.int64),
    }
    # Short fragments of text need an entropy coder, which Spark's default shuffle codec lacks.
    compress = zstandard.ZstdCompressor(level=1).compress
    for name, values in {"common": lcp, "tails": tails, **suffixes._asdict()}.items():
        column = arrays.to_binary_array(
            values, tail_offsets if name == "tails" else run_offsets
        )
        runs[name] = pa.array(map(compress, column.to_pylist()), pa.binary())
    if routes is None:
        runs["routes"] = pa.nulls(len(run_starts), pa.binary())
    else:
        runs["routes"] = arrays.to_binary_array(routes.astype(np.uint32), run_offsets)
    runs["settled"] = arrays.to_binary_array(
        resolved_spans.astype(np.uint32), resolved_offsets
    )
    return pa.table(runs)


def merge_runs(
    runs: list[tuple[bytes, bytes]], width: int
) -> tuple[list[int], list[int]]:
    """Merge front-coded runs of sorted ``width``-byte strings with an LCP-aware loser tree.

    Each run is a pair of LCP lengths and tails. Returns, for each string in merged order, the
    index of its source run and its LCP length with the previous string.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Of two
    candidates, the one with the longer LCP with the last winner is smaller, so bytes are compared
    only on a tie, and only past the known common prefix.
    """

    def decode_run(lcp_lengths: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
        string, end = b"", 0
        for length in lcp_lengths:
            start, end = end, end + width - length
            string = string[:length] + tails[start:end]
            yield length, string

    readers = [decode_run(*run) for run in runs]
    n_runs = len(runs)
    heads = [b""] * n_runs
    # Seed the tree with sentinels that always win. Popping one loads the first string of its run.
    losers = list(range(n_runs))
    loser_lcps = [width + 1] * n_runs
    exhausted = (-1, b"")
    sources, lcp_lengths = [], []
    run = 0
    while True:
        lcp, heads[run] = next(readers[run], exhausted)
        node = (run + n_runs) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = loser_lcp, lcp
            elif loser_lcp == lcp and 0 <= lcp < width:
                current_tail = int.from_bytes(heads[run][lcp:])
                loser_tail = int.from_bytes(heads[losers[node]][lcp:])
                loser_lcps[node] = (
                    width - ((current_tail ^ loser_tail).bit_length() + 7) // 8
                )
                if loser_tail < current_tail:
                    run, losers[node] = losers[node], run
            node >>= 1
        if lcp < 0:
            return sources, lcp_lengths
        if lcp <= width:
            sources.append(run)
            lcp_lengths.append(lcp)


class MergedRuns(NamedTuple):
    """Suffixes in merged order. ``places`` holds each suffix's index in the concatenated runs."""

    suffixes: Suffixes
    common: np.ndarray
    senders: np.ndarray
    places: np.ndarray
    coded: list[tuple[bytes, bytes]]


def _unpack_and_merge_runs(runs: pa.Table, width: int) -> MergedRuns:
    """Decompress the runs received by one task and merge them into a suffix array."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns = {
        name: list(map(decompress, runs[name].to_pylist()))
        for name in ("common", "tails", *Suffixes._fields)
    }
    encoded_runs = list(zip(columns["common"], columns["tails"]))
    sources, lcp = (np.array(values) for values in merge_runs(encoded_runs, width))
    order = np.empty(len(sources), np.int64)
    order[np.argsort(sources, kind="stable")] = np.arange(len(sources))
    suffixes = Suffixes(
        owners=np.frombuffer(b"".join(columns["owners"]), np.int64),
        anchors=np.frombuffer(b"".join(columns["anchors"]), np.uint32),
        nearest=np.frombuffer(b"".join(columns["nearest"]), np.uint8),
        farthest=np.frombuffer(b"".join(columns["farthest"]), np.uint8),
        lead_ins=np.frombuffer(b"".join(columns["lead_ins"]), np.uint8).reshape(
            -1, width // 2
        ),
    )
    return MergedRuns(
        suffixes.take(order),
        lcp,
        runs["shard"].to_numpy()[sources],
        order,
        encoded_runs,
    )


def _decode_runs(encoded_runs: list[tuple[bytes, bytes]], width: int) -> np.ndarray:
    """Decode and concatenate front-coded runs into a byte matrix with one string per row."""
    lcp, tails = (
        np.frombuffer(b"".join(parts), np.uint8) for parts in zip(*encoded_runs)
    )
    strings = np.zeros((len(lcp), width), np.uint8)
    strings[np.arange(width) >= lcp[:, None]] = tails
    for column in range(width):
        stored = np.flatnonzero(lcp <= column)
        strings[:, column] = np.repeat(
            strings[stored, column], np.diff(stored, append=len(lcp))
        )
    return strings


def _merge_relay_runs(runs: pa.Table, width: int) -> pa.Table:
    """Merge and deduplicate a relay's runs, then emit one run per bucket."""
    merged = _unpack_and_merge_runs(runs, width)
    is_unresolved, spans = _deduplicate_suffixes(merged.suffixes, merged.common, width)
    resolved_spans = np.column_stack([merged.senders, spans])[~is_unresolved]
    buckets = arrays.flatten_bytes(runs["routes"])[0].view(np.uint32)[merged.places]
    order = np.flatnonzero(is_unresolved)
    order = order[np.argsort(buckets[order], kind="stable")]
    return _front_encode_runs(
        runs["relay"][0].as_py(),
        buckets[order],
        _decode_runs(merged.coded, width)[merged.places[order]],
        merged.suffixes.take(order),
        merged.senders[order],
        np.concatenate([_unpack_spans(runs["settled"]), resolved_spans]),
    )


def _find_duplicates_in_bucket(
    runs: pa.Table, width: int, routing: shards.Routing
) -> pa.Table:
    """Merge a bucket's runs and return the duplicate byte spans, grouped by shard or relay."""
    merged = _unpack_and_merge_runs(runs, width)
    n_duplicates, spans = _find_duplicate_windows(merged.suffixes, merged.common, width)
    source_shards = merged.senders
    if routing.is_relayed:
        source_shards = arrays.flatten_bytes(runs["routes"])[0].view(np.uint32)[
            merged.places
        ]
    duplicate_spans = np.column_stack([source_shards, spans])[n_duplicates > 0].astype(
        np.uint32
    )
    spans = np.concatenate([duplicate_spans, _unpack_spans(runs["settled"])])
    if not routing.is_relayed:
        return _pack_spans(spans[:, 0], spans[:, 1:])
    bucket_group = runs["bucket"][0].as_py() // routing.group_size
    return _pack_spans(
        routing.relay(spans[:, 0] // routing.group_size, bucket_group), spans
    )


def _pack_spans(targets: np.ndarray, spans: np.ndarray) -> pa.Table:
    """Group ``spans`` by target and serialize them into one row per target."""
    unique_targets, counts = np.unique(targets, return_counts=True)
    packed = arrays.to_binary_array(
        spans[np.argsort(targets)], arrays.counts_to_offsets(counts)
    )
    return pa.table({"shard": unique_targets.astype(np.int64), "spans": packed})


def _unpack_spans(packed: pa.ChunkedArray) -> np.ndarray:
    """Deserialize spans not yet routed to their shard into (shard, start, end) rows."""
    return arrays.flatten_bytes(packed)[0].view(np.uint32).reshape(-1, 3)


def _find_duplicate_windows(
    suffixes: Suffixes, lcp: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and span of each sorted suffix's windows that occur in an earlier document.

    All windows of a suffix contain its anchor, so together they cover one contiguous span.
    """
    n_suffixes = len(lcp)
    lead_in_order = _argsort_strings(suffixes.lead_ins)
    lead_in_lcp = _common_prefix_lengths(suffixes.lead_ins[lead_in_order])
    lead_in_ranks = np.argsort(lead_in_order)

    n_duplicates = np.zeros(n_suffixes, np.uint8)
    spans = np.zeros((2, n_suffixes), np.uint32)
    for offset in range(width // 2 + 1):
        rows = np.flatnonzero(
            (suffixes.nearest <= offset) & (offset <= suffixes.farthest)
        )
        suffix_groups = np.cumsum(lcp < width - offset)[rows]
        lead_in_groups = np.cumsum(lead_in_lcp < offset)[lead_in_ranks[rows]]
        window_keys = suffix_groups * (n_suffixes + 1) + lead_in_groups
        order = np.argsort(window_keys, kind="stable")
        rows = rows[order]
        is_first = arrays.run_start_mask(window_keys[order])
        doc_ids = suffixes.owners[rows]
        min_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]

        rows = rows[doc_ids > min_ids]
        n_duplicates[rows] += 1
        starts = suffixes.anchors[rows] - offset
        spans[0][rows] = starts
        spans[1][rows] = np.maximum(spans[1][rows], starts + width)
    return n_duplicates, spans.T


def _argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1).astype(np.uint8)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 50-byte substrings and return per-document counts and output hashes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
