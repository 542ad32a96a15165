"""Vectorized byte, word, hash and span operations on a batch of texts within one task.

A batch of texts is one flat array plus ``offsets``: text ``i`` is the slice
``offsets[i]:offsets[i + 1]``. Hashes are unsigned 64-bit values that wrap on overflow.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

# Odd multipliers with good bit dispersion: the golden ratio and the two SplitMix64 constants.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


class WordSpans(NamedTuple):
    """Word spans and hashes for a batch of texts. Word ``w`` is ``data[starts[w]:ends[w]]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield blocks of whole texts, about ``block_bytes`` each, to bound working memory."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 16
    block_starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // block_bytes))
    for start, end in pairwise([*block_starts, len(texts)]):
        yield texts[start:end]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each range of elements or rows into one binary value. Inverse of ``flatten_bytes``."""
    element_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = np.asarray(offsets, np.int64) * element_bytes
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_uint64_view(data: np.ndarray, pad_byte: int = 0) -> np.ndarray:
    """View each 8-byte sliding window as a big-endian uint64, padding the end with ``pad_byte``."""
    padded = np.concatenate([data, np.full(8, pad_byte, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span, reading eight bytes at a time."""
    uint64_view = sliding_uint64_view(data)
    hashes = np.empty(len(starts), np.uint64)
    # This batch size keeps the intermediate arrays in the CPU cache.
    for batch_start in range(0, len(starts), 8_192):
        batch = slice(batch_start, batch_start + 8_192)
        lengths = ends[batch] - starts[batch]
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).astype(np.uint64)
        chunks = uint64_view[
            np.repeat(starts[batch], n_chunks) + chunk_offsets
        ] >> 64 - 8 * np.minimum(remaining, 8)
        prefix_sums = np.cumsum(mix64(chunks ^ remaining * GOLDEN_RATIO))[
            np.cumsum(n_chunks) - 1
        ]
        hashes[batch] = np.diff(prefix_sums, prepend=np.uint64(0))
    return hashes


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> WordSpans:
    """Split texts on ``separators`` and hash each word. ``lower`` lowercases ASCII letters only."""
    data, byte_offsets = flatten_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(b"\0" + raw.translate(word_byte_table) + b"\0", bool)

    is_boundary = ~(in_word[:-1] & in_word[1:])
    is_boundary[byte_offsets] = True
    starts = np.flatnonzero(in_word[1:] & is_boundary)
    ends = np.flatnonzero(in_word[:-1] & is_boundary)
    data = np.frombuffer(raw, np.uint8)
    offsets = np.searchsorted(starts, byte_offsets)
    return WordSpans(
        data, byte_offsets, starts, ends, offsets, hash_spans(data, starts, ends)
    )


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every sliding window of ``length`` elements that fits within one text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def hash_windows(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = GOLDEN_RATIO,
) -> np.ndarray:
    """Compute a polynomial hash per word window. Different odd bases give unrelated hashes."""
    n_words = len(word_hashes)
    prefix_sums = np.zeros(n_words + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(n_words, base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 2**64), np.uint64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(np.searchsorted(offsets, starts, side="right"))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list of ``(start, end)`` per text, relative to the text start."""
    text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte spans from each text. Spans must be sorted and non-overlapping."""
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    bytes_removed_before = counts_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return to_binary_array(data[keep_mask], offsets - bytes_removed_before)
