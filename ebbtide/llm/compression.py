"""Compress embeddings to one byte per subvector using product quantization.

Vectors are split into equal-width subvectors, and each subspace (``position``) has a codebook
trained on all vectors with k-means (Lloyd's algorithm). During training, subvectors are partitioned
by subspace, nearest centroid (``entry``), and a salt that spreads a hot centroid across tasks.
Partial sums are computed locally, without shuffling the subvectors. After an update, only
subvectors whose nearest centroid changed are shuffled, under new salts for that centroid, so
shuffle volume decreases as the codebooks converge.

Subvectors are packed many to a row. The driver collects only codebooks, whose size is bounded by
the number of centroids times the vector dimension. All arithmetic is exact and integer-valued.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.skew import with_group_totals
from ebbtide.llm import arrays, shards, vectors
from ebbtide.sources.storage import ensure_checkpoint_dir

PARTITION_KEYS = ["position", "entry", "salt"]
# Target number of vector components per training task, and the limit per partition key.
TASK_CELLS = 2**23
DISTANCE_CELLS = 2**18
CODEBOOK_SCHEMA = "scale long, shape array<int>, components array<long>"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """``entries[position, index]`` is a centroid, multiplied by ``scale`` and floored."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of all components, serialized in order as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def train_codebooks(
    embeddings: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
    task_cells: int = TASK_CELLS,
) -> Codebooks:
    """Fit ``n_parts`` codebooks to all valid vectors, as defined in ``vectors``.

    Centroids are initialized from the vectors with the ``n_entries`` smallest ids, or from all if
    there are fewer. Each iteration assigns subvectors to their nearest centroid, then sets each
    centroid to the floored mean of its cluster. Centroids of empty clusters are left unchanged.
    ``task_cells`` affects only performance.

    Ties resolve to the lowest centroid index. Null ids sort last, equal ids are ordered by vector,
    and rows are not deduplicated. Vectors, including empty ones, are zero-padded to the maximum
    length rounded up to a multiple of ``n_parts``. Other columns are ignored, and empty input gives
    empty codebooks. Raises ``ValueError`` if components are too large for exact distances.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256 or n_rounds < 0:
        raise ValueError(
            "n_parts must be positive, n_entries 1 to 256, and n_rounds not negative"
        )
    spark = embeddings.sparkSession
    valid_df = vectors.filter_valid_vectors(embeddings.select("vec_id", "embedding"))
    stats = vectors.compute_vector_stats(valid_df, scale)
    width = max(-(-stats.n_dims // n_parts), 1)
    vector = vectors.quantize_embedding(scale, stats).alias("vector")

    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .select(vector)
    )
    seeds = vectors.as_matrix(seeds.toArrow()["vector"], n_parts * width).astype(
        np.int64
    )
    entries = seeds.reshape(len(seeds), n_parts, width).swapaxes(0, 1).copy()

    # Use enough salts to bound each key's size even if a whole subspace maps to one centroid.
    n_cores = spark.sparkContext.defaultParallelism
    n_salts = max(stats.n_vectors * width // task_cells + 1, n_cores // n_parts)
    n_partitions = max(stats.n_vectors * n_parts * width // task_cells + 1, n_cores)
    assigned_df = None
    for iteration in range(n_rounds if stats.n_vectors else 0):
        broadcast_entries = spark.sparkContext.broadcast(entries)
        if assigned_df is None:
            assigned_df = _assign_initial_partitions(
                valid_df.select(vector), broadcast_entries, n_salts, n_partitions
            )
        else:
            unchanged_df, reassigned_df = _reassign(assigned_df, broadcast_entries)
            salted_df = reassigned_df.withColumn(
                "salt", F.col("salt") % n_salts + iteration * n_salts
            )
            assigned_df = unchanged_df.union(
                shards.checkpoint_and_release(salted_df.repartition(*PARTITION_KEYS))
            )
        entries, previous_entries = _updated_entries(assigned_df, entries), entries
        if np.array_equal(entries, previous_entries):
            break
    return Codebooks(entries, scale)


def _find_nearest_entries(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the index of each subvector's nearest centroid, breaking ties by lowest index."""
    dtype = vectors.select_exact_dtype(subvectors, codebook, headroom=3)
    codebook = codebook.astype(dtype)
    squared_norms = (codebook * codebook).sum(axis=1)
    doubled_codebook = 2 * codebook.T
    nearest = np.empty(len(subvectors), np.uint8)
    batch_size = DISTANCE_CELLS // len(codebook)
    for start in range(0, len(subvectors), batch_size):
        # Omit the subvector's own norm, since it is the same for every centroid.
        distances = (
            squared_norms
            - subvectors[start : start + batch_size].astype(dtype) @ doubled_codebook
        )
        nearest[start : start + batch_size] = distances.argmin(axis=1)
    return nearest


def _pack_by_entry(subvectors: np.ndarray, codebook: np.ndarray) -> pa.StructArray:
    """Group subvectors by nearest centroid into ``(entry, members)``, omitting empty clusters."""
    nearest = _find_nearest_entries(subvectors, codebook)
    entry_ids, counts = np.unique(nearest, return_counts=True)
    members = subvectors[np.argsort(nearest, kind="stable")].astype(np.int32).ravel()
    members = pa.ListArray.from_arrays(
        arrays.counts_to_offsets(counts) * subvectors.shape[1], members
    )
    return pa.StructArray.from_arrays(
        [entry_ids.astype(np.int32), members], ["entry", "members"]
    )


def _assign_initial_partitions(
    vectors_df: DataFrame, entries: Broadcast, n_salts: int, n_partitions: int
) -> DataFrame:
    """Split vectors into subvectors and partition them by subspace, nearest centroid and salt."""

    def pack_subvectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, _, width = entries.value.shape
        for batch in batches:
            matrix = vectors.as_matrix(batch["vector"], n_parts * width)
            for position, subvectors in enumerate(np.hsplit(matrix, n_parts)):
                packed = _pack_by_entry(subvectors, entries.value[position])
                columns = [np.full(len(packed), position, np.int32), *packed.flatten()]
                yield pa.record_batch(columns, ["position", "entry", "members"])

    # Derive the salt from the input partition id so that task retries produce the same keys.
    return shards.checkpoint_and_release(
        vectors_df.mapInArrow(
            pack_subvectors, "position int, entry int, members array<int>"
        )
        .select(
            "position",
            "entry",
            (F.spark_partition_id() % n_salts).alias("salt"),
            "members",
        )
        .repartition(n_partitions, *PARTITION_KEYS)
    )


def _reassign(residents: DataFrame, entries: Broadcast) -> tuple[DataFrame, DataFrame]:
    """Recompute cluster assignments without a shuffle. Return the unchanged and reassigned rows."""

    @F.arrow_udf("array<struct<entry: int, members: array<int>>>")
    def regroup(positions: pa.Array, members: pa.Array) -> pa.Array:
        width = entries.value.shape[2]
        groups = [
            _pack_by_entry(
                packed.values.to_numpy().reshape(-1, width), entries.value[position]
            )
            for position, packed in zip(positions.to_pylist(), members)
        ]
        offsets = arrays.counts_to_offsets([len(group) for group in groups])
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(groups))

    groups = F.inline(regroup("position", "members")).alias("nearest", "members")
    regrouped_df = residents.select(*PARTITION_KEYS, groups).checkpoint()
    is_unchanged = F.col("nearest") == F.col("entry")
    columns = ["position", F.col("nearest").alias("entry"), "salt", "members"]
    return regrouped_df.filter(is_unchanged).select(columns), regrouped_df.filter(
        ~is_unchanged
    ).select(columns)


def _updated_entries(residents: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Recompute centroids by summing subvectors locally, then aggregating across salts."""
    width = entries.shape[2]

    @F.arrow_udf("array<long>")
    def sum_subvectors(members: pa.Array) -> pa.Array:
        subvectors = pc.list_flatten(members).to_numpy().reshape(-1, width)
        starts = arrays.counts_to_offsets(
            pc.list_value_length(members).to_numpy() // width
        )[:-1]
        sums = np.add.reduceat(subvectors, starts, dtype=np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(members) + 1) * width, sums.ravel()
        )

    totals = (
        residents.select(
            "position",
            "entry",
            (F.size("members") / width).cast("long").alias("count"),
            F.posexplode(sum_subvectors("members")).alias("axis", "sum"),
        )
        .groupBy("position", "entry", "axis")
        .agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
        .toArrow()
    )
    *indexes, sums, counts = (column.to_numpy() for column in totals.columns)
    updated = entries.copy()
    updated[tuple(indexes)] = sums // counts
    return updated


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one nearest-centroid byte per subvector) and the total squared ``error``.

    Rows without a valid vector are dropped. All others, including duplicates, keep their columns;
    an existing ``code`` or ``error`` is overwritten. Ties resolve to the lowest centroid index, and
    short vectors are zero-padded. Empty input gives an empty result. Raises ``ValueError`` if a
    vector cannot be encoded because the codebooks are empty or have too few dimensions.
    """
    valid_df = vectors.filter_valid_vectors(embeddings)
    stats = vectors.compute_vector_stats(valid_df, codebooks.scale)
    n_parts, n_entries, width = codebooks.entries.shape
    if stats.n_vectors and (not n_entries or stats.n_dims > n_parts * width):
        raise ValueError("The codebooks were trained on shorter vectors, or on none")
    entries = embeddings.sparkSession.sparkContext.broadcast(codebooks.entries)

    @F.arrow_udf("code binary, error long")
    def encode(batch: pa.Array) -> pa.Array:
        matrix = vectors.as_matrix(batch, n_parts * width)
        subspaces = zip(np.hsplit(matrix, n_parts), entries.value)
        codes = np.column_stack(
            [_find_nearest_entries(*subspace) for subspace in subspaces]
        )
        residuals = matrix - entries.value[np.arange(n_parts), codes].reshape(
            matrix.shape
        )
        code_column = arrays.to_binary_array(codes, np.arange(len(codes) + 1))
        columns = [code_column, (residuals * residuals).sum(axis=1)]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    encoded = encode(vectors.quantize_embedding(codebooks.scale, stats))
    return valid_df.withColumn("code", encoded).withColumns(
        {"code": F.col("code.code"), "error": F.col("code.error")}
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``: the centroids indexed by ``code``, concatenated and on the original scale.

    A null code decodes to null. Other columns are preserved, and empty input gives an empty result.
    """
    n_parts, _, width = codebooks.entries.shape
    # Add half a quantization step to correct the average bias from flooring.
    dequantized = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)
    entries = encoded_df.sparkSession.sparkContext.broadcast(dequantized)

    @F.arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes, offsets = arrays.flatten_bytes(codes)
        values = entries.value[np.arange(n_parts), indexes.reshape(-1, n_parts)].ravel()
        return pa.ListArray.from_arrays(offsets * width, values, mask=codes.is_null())

    return encoded_df.withColumn("decoded", decode("code"))


def compress_vectors(embeddings: DataFrame, output_dir: str, **options) -> None:
    """Train codebooks, passing ``options`` to ``train_codebooks``, and write them with all codes.

    Creates two new directories: ``codes``, with each valid row's vector replaced by its code, and
    ``codebooks``, which can be read with ``load_codebooks``.
    """
    codebooks = train_codebooks(embeddings, **options)
    encode_vectors(embeddings, codebooks).drop("embedding").write.parquet(
        f"{output_dir}/codes"
    )
    row = (
        codebooks.scale,
        list(codebooks.entries.shape),
        codebooks.entries.ravel().tolist(),
    )
    codebooks_df = embeddings.sparkSession.createDataFrame([row], CODEBOOK_SCHEMA)
    codebooks_df.coalesce(1).write.parquet(f"{output_dir}/codebooks")


def load_codebooks(spark: SparkSession, output_dir: str) -> Codebooks:
    """Load the codebooks written by ``compress_vectors``."""
    row = spark.read.schema(CODEBOOK_SCHEMA).parquet(f"{output_dir}/codebooks").first()
    return Codebooks(np.array(row.components, np.int64).reshape(row.shape), row.scale)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code and error, its label's total error, and the codebook digest.

    Rows with a null label form a single group.
    """
    ensure_checkpoint_dir(spark)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = train_codebooks(embeddings)
    codes_df = (
        encode_vectors(embeddings, codebooks)
        .select("vec_id", "code", "error", F.struct("label").alias("label_key"))
        .checkpoint()
    )
    aggregations = {"label_error": (F.sum, F.col("error"))}
    return with_group_totals(codes_df, ["label_key"], "vec_id", aggregations).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )
