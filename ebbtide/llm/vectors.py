"""Quantize embeddings to integers so that distances, dot products and ties are exact.

An embeddings table has ``vec_id`` and ``embedding`` columns. A vector is valid unless it is null or
has a null, NaN or infinite component. Vectors shorter than the longest are treated as zero-padded.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite
from ebbtide.llm import arrays


class VectorStats(NamedTuple):
    """Valid vector count, maximum dimension, and an upper bound on scaled component magnitude."""

    n_vectors: int
    n_dims: int
    largest: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the rows whose ``embedding`` is non-null and has only finite components."""
    return embeddings.filter(F.forall("embedding", is_finite))


def compute_vector_stats(valid_embeddings: DataFrame, scale: int) -> VectorStats:
    """Compute stats for valid vectors, with each component multiplied by ``scale`` and floored.

    Raises ``ValueError`` if a squared distance or dot product could then overflow int64.
    """
    magnitude = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    n_vectors, n_dims, magnitude = valid_embeddings.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(magnitude.cast("double"))
    ).first()
    stats = VectorStats(
        n_vectors, n_dims or 0, int(min((magnitude or 0) * scale, 2**63)) + 1
    )
    if 4 * stats.largest**2 * stats.n_dims >= 2**63:
        raise ValueError(
            f"A component of {magnitude} is too large for a scale of {scale}"
        )
    return stats


def quantize_embedding(scale: int, stats: VectorStats) -> Column:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, as short if it fits or int."""
    element_type = "short" if stats.largest < 2**15 else "int"
    return F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast(element_type)
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padded to ``n_dims`` columns."""
    values = pc.list_flatten(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    if len(values) == len(lists) * n_dims and (lengths == n_dims).all():
        return values.reshape(len(lists), n_dims)
    matrix = np.zeros((len(lists), n_dims), values.dtype)
    matrix[
        np.repeat(np.arange(len(lists)), lengths), arrays.concat_ranges(0, lengths)
    ] = values
    return matrix


def select_exact_dtype(*matrices: np.ndarray, headroom: int = 1) -> type:
    """Return the fastest dtype in which dot products of the matrices' rows have no rounding error.

    No partial sum of a dot product exceeds the largest squared row norm. ``headroom`` is the
    number of dot products that may be summed.
    """
    squared_norms = [
        np.einsum("ij,ij->i", matrix, matrix, dtype=np.int64) for matrix in matrices
    ]
    bound = headroom * max(
        int(squared_norm.max(initial=0)) for squared_norm in squared_norms
    )
    return np.float32 if bound <= 2**24 else np.float64 if bound <= 2**53 else np.int64
