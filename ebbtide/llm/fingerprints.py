"""Compact locality-sensitive document fingerprints and a bounded distance score.

Byte triplets from a sliding window are hashed into 128 buckets and counted. The fingerprint encodes
the quartile of each bucket's count, the quartile ratios, and the text length. An edit moves only a
few counts across a quartile boundary, so similar texts get similar fingerprints. The
scheme follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), with a faster
hash, so the digests are not compatible with standard TLSH.

In hex digits, a fingerprint is the length code (2), two quartile ratios (1 each), and two bits
for each bucket (64).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import arrays

N_BUCKETS = 128
WINDOW_BYTES = 5
# Masks that select the window's first byte and each pair of the other four.
TRIPLET_MASKS = (
    0xFFFFFF0000,
    0xFFFF00FF00,
    0xFFFF0000FF,
    0xFF00FFFF00,
    0xFF00FF00FF,
    0xFF0000FFFF,
)
# The length code increases by one for every 10% increase in byte length.
LENGTH_STEP = 1.1
MAX_DISTANCE = 300
BLOCK_BYTES = 2**16
STEP_WINDOWS = 2**14


def fingerprint_texts(
    docs: DataFrame, text_column: str = "text", output_column: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text. Identical texts have identical fingerprints.

    Texts of any length are supported, and null or empty texts get an all-zero fingerprint. A count
    on a quartile boundary falls in the lower quartile. All rows, including duplicates, keep their
    other columns; an existing ``output_column`` is overwritten. Empty input gives an empty result.
    """

    @F.arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = arrays.iter_text_blocks(texts, BLOCK_BYTES)
            yield pa.array(
                [digest for block in blocks for digest in _compute_fingerprints(block)],
                pa.string(),
            )

    return docs.withColumn(output_column, fingerprint(text_column))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return a distance from 0 (identical) to ``MAX_DISTANCE``, or null if either input is null.

    Each bucket adds the difference between its quartile codes, or 6 for lowest versus highest.
    The length code and each ratio add 1 for the first step, which may be noise, then 6 per step.
    """

    def parse_hex_fields(start: int, n_digits: int) -> list[Column]:
        hex_fields = [
            F.substring(fingerprint, start, n_digits) for fingerprint in (left, right)
        ]
        return [F.conv(field, 16, 10).cast("long") for field in hex_fields]

    score = F.lit(0)
    for start, n_digits in ((1, 2), (3, 1), (4, 1)):
        left_code, right_code = parse_hex_fields(start, n_digits)
        score += F.greatest(
            F.abs(left_code - right_code), 6 * F.abs(left_code - right_code) - 5
        )

    # Compare 16 buckets at a time. Each mask has one bit per bucket.
    for start in range(5, 5 + N_BUCKETS // 2, 8):
        left_code, right_code = parse_hex_fields(start, 8)
        low_differs = left_code.bitwiseXOR(right_code).bitwiseAND(0x55555555)
        high_differs = F.shiftright(left_code.bitwiseXOR(right_code), 1).bitwiseAND(
            0x55555555
        )
        both_differ = low_differs.bitwiseAND(high_differs)
        middle_quartiles = both_differ.bitwiseAND(
            left_code.bitwiseXOR(F.shiftright(left_code, 1))
        )
        score += F.bit_count(low_differs) + 2 * F.bit_count(high_differs)
        score += 3 * F.bit_count(both_differ) - 5 * F.bit_count(middle_quartiles)
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(score, F.lit(MAX_DISTANCE))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert the fingerprint distance to a similarity from 0 to 1, where 1 means identical."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    """Compute the hex fingerprint of each text in a block."""
    # Padding lets every byte start a window, so that even a single byte has triplets.
    padding = b"\xff" * (WINDOW_BYTES - 1)
    content = pc.fill_null(texts.cast(pa.binary()), b"")
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(content, padding, b"")
    )
    sizes = np.diff(offsets) - len(padding)
    uint64_view = arrays.sliding_uint64_view(data)

    # Windows that start in the padding are counted in an extra last row, which is discarded.
    row_offsets = np.repeat(
        np.arange(len(sizes), dtype=np.uint32) * N_BUCKETS, np.diff(offsets)
    )
    row_offsets[offsets[1:, None] - np.arange(1, WINDOW_BYTES)] = len(sizes) * N_BUCKETS
    counts = np.zeros((len(sizes) + 1) * N_BUCKETS, np.int64)
    for start in range(0, len(data), STEP_WINDOWS):
        chunk = slice(start, start + STEP_WINDOWS)
        windows = uint64_view[chunk] >> 64 - 8 * WINDOW_BYTES
        for mask in TRIPLET_MASKS:
            bucket_indexes = windows & mask
            bucket_indexes *= arrays.MIX_MULTIPLIER_1
            bucket_indexes >>= 57
            bucket_indexes += row_offsets[chunk]
            np.add.at(counts, bucket_indexes.view(np.int64), 1)

    counts = counts.reshape(-1, N_BUCKETS)[:-1]
    quartiles = np.sort(counts)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    length_codes = np.minimum(np.log1p(sizes) // np.log(LENGTH_STEP), 255)
    body = codes.reshape(len(sizes), -1, 4) @ [64, 16, 4, 1]
    digests = np.column_stack([length_codes, ratios @ [16, 1], body]).astype(np.uint8)
    return [digest.tobytes().hex() for digest in digests]
