"""Vectorized CRC-32 of byte spans, using a lookup table indexed by position and byte value.

A CRC is linear in its message. The checksum of a span is therefore the XOR of one contribution per
byte, which depends only on the byte and its distance from the span's end, and of a constant that
depends only on the span's length. Each batch of spans takes one table lookup and one ``reduceat``.
"""

import numpy as np

from ebbtide.llm import arrays

# Reflected polynomial and initial register value of the CRC-32 used by zlib, gzip and Ethernet.
CRC32_POLYNOMIAL = 0xEDB88320
UINT32_MASK = 0xFFFFFFFF
# Number of distances in the lookup table, small enough to keep it in the CPU cache.
BLOCK_BYTES = 64


def _build_crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """Tabulate each byte's contribution by distance from the end, and the initial value's by length."""
    byte_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte_table = byte_table >> 1 ^ (byte_table & 1) * CRC32_POLYNOMIAL

    def feed_zero_bytes(registers: np.ndarray, n_bytes: int) -> np.ndarray:
        states = [registers]
        for _ in range(n_bytes):
            states.append(states[-1] >> 8 ^ byte_table[states[-1] & 0xFF])
        return np.stack(states)

    initial_value = np.array([UINT32_MASK], np.uint32)
    return (
        feed_zero_bytes(byte_table, BLOCK_BYTES - 1),
        feed_zero_bytes(initial_value, BLOCK_BYTES).ravel(),
    )


BY_DISTANCE, BY_LENGTH = _build_crc_tables()


def span_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``zlib.crc32(data[start:end])`` for each non-empty span. Spans may overlap."""
    # Blocks are aligned to the end of the span, so only the first block can be partial.
    head_ends = starts + (ends - starts - 1) % BLOCK_BYTES + 1
    registers = (
        _compute_block_crcs(data, starts, head_ends) ^ BY_LENGTH[head_ends - starts]
    )

    long_spans = np.flatnonzero(head_ends < ends)
    if len(long_spans):
        n_blocks = (ends[long_spans] - head_ends[long_spans]) // BLOCK_BYTES
        block_indices = arrays.concat_ranges(0, n_blocks)
        block_starts = (
            np.repeat(head_ends[long_spans], n_blocks) + BLOCK_BYTES * block_indices
        )
        block_crcs = _compute_block_crcs(data, block_starts, block_starts + BLOCK_BYTES)
        block_crcs = _advance_crc_registers(
            block_crcs, np.repeat(n_blocks, n_blocks) - block_indices - 1
        )
        tail_crcs = np.bitwise_xor.reduceat(
            block_crcs, arrays.counts_to_offsets(n_blocks)[:-1]
        )
        registers[long_spans] = (
            _advance_crc_registers(registers[long_spans], n_blocks) ^ tail_crcs
        )
    return registers ^ np.uint32(UINT32_MASK)


def _compute_block_crcs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """XOR the CRC contributions of the bytes in each span. Spans must not exceed one block."""
    block_crcs = np.empty(len(starts), np.uint32)
    # Batching bounds the size of the intermediate arrays regardless of text length.
    for batch_start in range(0, len(starts), 8_192):
        batch = slice(batch_start, batch_start + 8_192)
        lengths = ends[batch] - starts[batch]
        positions = arrays.concat_ranges(starts[batch], lengths)
        distances = np.repeat(ends[batch] - 1, lengths) - positions
        byte_crcs = BY_DISTANCE.ravel()[distances << 8 | data[positions]]
        block_crcs[batch] = np.bitwise_xor.reduceat(
            byte_crcs, arrays.counts_to_offsets(lengths)[:-1]
        )
    return block_crcs


def _advance_crc_registers(registers: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Advance each CRC register by ``n_blocks`` blocks of zero bytes.

    A register is equivalent to four bytes at the start of the next block. Applying the table to
    itself doubles the blocks it covers (repeated squaring), so each bit of ``n_blocks`` takes one
    iteration.
    """

    def apply_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [table[n][values >> 8 * n & 0xFF] for n in range(4)]
        )

    table = BY_DISTANCE[::-1][:4]
    for bit in range(int(n_blocks.max()).bit_length()):
        registers = np.where(
            n_blocks >> bit & 1, apply_table(table, registers), registers
        )
        table = apply_table(table, table)
    return registers
