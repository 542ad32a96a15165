"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file.

Each task pre-tokenizes a block of texts into pieces and encodes each distinct piece once. Pieces
of similar length are batched as the rows of a padded matrix. On each iteration, every row merges
its leftmost lowest-rank pair and shifts left, and rows with no merges remaining are removed. Pair
ranks are looked up in a hash table keyed by the two token ids. No shuffle is required.
"""

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import arrays

# The pre-tokenization pattern that the vocabulary was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Sentinel for padding and "no merge". Token ids must be below it, which caps the broadcast size.
NO_TOKEN = 2**20
BLOCK_BYTES = 2 * 2**20
MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class Vocabulary(NamedTuple):
    """BPE lookup tables: id to bytes, byte to id, and pair to merged id (open addressing)."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray


def load_vocabulary(ranks_path: str | None = None) -> Vocabulary:
    """Load a file of base64 tokens and their ranks. The file only needs to exist on the driver.

    Defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    ranks_path = ranks_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE
    )
    with open(ranks_path, "rb") as ranks_file:
        entries = [line.split() for line in ranks_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= NO_TOKEN
    ):
        raise ValueError(
            f"{ranks_path} must rank all 256 bytes, and only below {NO_TOKEN}"
        )

    # Two tokens can merge whenever their concatenation is a token, so check every split point.
    pairs = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    n_slots = 4 << len(pairs).bit_length()
    pair_keys = np.full(n_slots, -1, np.int64)
    pair_ranks = np.full(n_slots, NO_TOKEN, np.int32)
    initial_slots = _hash_to_slots(np.array(list(pairs), np.int64), n_slots).tolist()
    for slot, (key, rank) in zip(initial_slots, pairs.items()):
        while pair_keys[slot] >= 0:
            slot = (slot + 1) % n_slots
        pair_keys[slot], pair_ranks[slot] = key, rank

    by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(tokens, byte_ids, pair_keys, pair_ranks)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column encoding each ``text``. Special tokens are not recognized.

    Null or empty text produces an empty array, and long text is never truncated. Pairs of equal
    rank merge leftmost first. Rows are encoded independently, including duplicates, and keep their
    other columns; an existing ``token_ids`` is replaced. Empty input returns an empty DataFrame.
    Letter and digit classes follow the Unicode version of the ``regex`` package.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(*broadcast_vocabulary.value)
        for texts in batches:
            for block in arrays.iter_text_blocks(texts, BLOCK_BYTES):
                yield _encode_block(block, vocabulary, split_pattern)

    return docs.withColumn("token_ids", encode("text"))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from each row's ``token_ids``.

    The column is binary because a slice of an encoding may end mid-character. A null array, or one
    with a null or unknown id, decodes to null. An empty array decodes to empty bytes, and long
    arrays are never truncated. An existing ``decoded`` is replaced. Empty input returns an empty
    DataFrame.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), 256):
                yield _decode_block(
                    id_lists[start : start + 256], broadcast_tokens.value
                )

    return encoded.withColumn("decoded", decode("token_ids"))


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode like ``encode_texts`` and add ``round_trips``, true if the ids decode to the input.

    Both steps run in one Python worker, whereas ``decode_tokens`` would need a second worker per
    task and another copy of the ids. Null text round-trips as the empty string.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("token_ids array<int>, round_trips boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(*broadcast_vocabulary.value)
        for texts in batches:
            for block in arrays.iter_text_blocks(texts, BLOCK_BYTES):
                id_lists = _encode_block(block, vocabulary, split_pattern)
                original = pc.fill_null(block, "").cast(pa.binary())
                matches = pc.equal(_decode_block(id_lists, vocabulary.tokens), original)
                yield pa.StructArray.from_arrays(
                    [id_lists, matches], ["token_ids", "round_trips"]
                )

    return docs.withColumn("token_ids", encode("text")).withColumns(
        {name: F.col("token_ids")[name] for name in ("token_ids", "round_trips")}
    )


def _encode_block(
    texts: pa.Array, vocabulary: Vocabulary, split_pattern: str
) -> pa.Array:
    """Return the token ids for each text, encoding each distinct piece only once per block."""
    piece_lists = _split_texts(texts, split_pattern)
    pieces = piece_lists.flatten().cast(pa.binary()).dictionary_encode()
    encoded = _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(piece_lists.offsets), encoded.values
    )


def _decode_block(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    parts = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = arrays.counts_to_offsets(
        pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts, mask=id_lists.is_null()), b""
    )


def _split_texts(texts: pa.Array, split_pattern: str) -> pa.Array:
    """Pre-tokenize texts in small blocks, since pieces take 10x the memory as Python strings."""
    pattern, chunks = regex.compile(split_pattern), []
    for block in arrays.iter_text_blocks(texts, 2**16):
        pieces = [pattern.findall(text or "") for text in block.to_pylist()]
        chunks.append(pa.array(pieces, pa.list_(pa.string())))
    return pa.concat_arrays(chunks)


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids for each piece. Pieces already in the vocabulary skip BPE merging."""
    data, offsets = arrays.flatten_bytes(pieces)
    starts, lengths = offsets[:-1], np.diff(offsets)
    exact_match_ids = pc.fill_null(
        pc.index_in(pieces, vocabulary.tokens), NO_TOKEN
    ).to_numpy()
    # A piece never has more tokens than bytes, so its ids can reuse its byte offsets.
    ids = np.full(len(data), NO_TOKEN, np.int32)
    ids[starts] = exact_match_ids
    buckets = np.where(
        exact_match_ids == NO_TOKEN, np.searchsorted(MATRIX_WIDTHS, lengths), -1
    )

    for bucket, width in enumerate(MATRIX_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        positions = arrays.concat_ranges(starts[rows], lengths[rows])
        is_filled = np.arange(width) < lengths[rows, None]
        matrix = np.full(is_filled.shape, NO_TOKEN, np.int32)
        matrix[is_filled] = vocabulary.byte_ids[data[positions]]
        ids[positions] = _merge_rows(matrix, vocabulary)[is_filled]
    for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
        piece = data[offsets[row] : offsets[row + 1]]
        merged = _merge_long_row(vocabulary.byte_ids[piece], vocabulary)
        ids[starts[row] : starts[row] + len(merged)] = merged

    is_token = ids != NO_TOKEN
    return pa.ListArray.from_arrays(
        arrays.counts_to_offsets(is_token)[offsets], ids[is_token]
    )


def _merge_rows(matrix: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all BPE merges to each row of a padded matrix, one pair per row per iteration."""
    result = np.full_like(matrix, NO_TOKEN)
    source_rows = np.arange(len(matrix))
    # Pad both sides so that every merged token has two neighbours.
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = _lookup_pair_ranks(ids[:, :-1], ids[:, 1:], vocabulary)
    while len(ids):
        best_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(ids)), best_pos]
        can_merge = merged != NO_TOKEN
        result[source_rows[~can_merge], : ids.shape[1] - 2] = ids[~can_merge, 1:-1]
        source_rows = source_rows[can_merge]
        ids = ids[can_merge]
        ranks = ranks[can_merge]
        best_pos = best_pos[can_merge]
        merged = merged[can_merge]

        is_unshifted = np.arange(ids.shape[1] - 1) <= best_pos[:, None]
        ids = np.where(is_unshifted, ids[:, :-1], ids[:, 1:])
        ranks = np.where(is_unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(ids))
        ids[rows, best_pos] = merged
        ranks[rows, best_pos - 1] = _lookup_pair_ranks(
            ids[rows, best_pos - 1], merged, vocabulary
        )
        ranks[rows, best_pos] = _lookup_pair_ranks(
            merged, ids[rows, best_pos + 1], vocabulary
        )
    return result


def _merge_long_row(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge a piece too long for the matrices, where one merge per iteration would be quadratic.

    Each iteration merges the lowest-rank pairs from left to right, stopping after a merge that
    creates a pair of even lower rank. This is equivalent to merging them one at a time.
    """
    ids = np.pad(ids, 1, constant_values=NO_TOKEN)
    ranks = _lookup_pair_ranks(ids[:-1], ids[1:], vocabulary)
    while (min_rank := ranks.min()) != NO_TOKEN:
        indices = np.flatnonzero(ranks == min_rank)
        # In a chain of overlapping pairs, only every other pair can merge.
        chain_starts = np.maximum.accumulate(
            np.where(np.diff(indices, prepend=-1) > 1, indices, 0)
        )
        indices = indices[(indices - chain_starts) % 2 == 0]
        merged = np.full(len(indices), min_rank)
        left_ids = np.where(
            np.diff(indices, prepend=-2) == 2, min_rank, ids[indices - 1]
        )
        new_ranks = np.minimum(
            _lookup_pair_ranks(left_ids, merged, vocabulary),
            _lookup_pair_ranks(merged, ids[indices + 2], vocabulary),
        )
        indices = indices[: np.append(new_ranks < min_rank, True).argmax() + 1]

        ids[indices] = min_rank
        ids = np.delete(ids, indices + 1)
        ranks = np.delete(ranks, indices)
        indices -= np.arange(len(indices))
        stale = np.concatenate([indices - 1, indices])
        ranks[stale] = _lookup_pair_ranks(ids[stale], ids[stale + 1], vocabulary)
    return ids[1:-1]


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash each pair key to its initial probe slot. ``n_slots`` must be a power of two."""
    return (
        keys.view(np.uint64) * arrays.GOLDEN_RATIO >> 65 - n_slots.bit_length()
    ).view(np.int64)


def _lookup_pair_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Look up each pair's merged token id by linear probing, returning ``NO_TOKEN`` on a miss."""
    keys = (left.astype(np.int64) << 32 | right).ravel()
    n_slots = len(vocabulary.pair_keys)
    slots = _hash_to_slots(keys, n_slots)
    stored_keys = vocabulary.pair_keys[slots]
    probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
    while len(probing):
        slots[probing] = (slots[probing] + 1) % n_slots
        stored_keys = vocabulary.pair_keys[slots[probing]]
        probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
    return vocabulary.pair_ranks[slots].reshape(left.shape)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(ranks_path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
