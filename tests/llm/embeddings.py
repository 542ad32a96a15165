"""Synthetic test embeddings with ties, duplicates and every kind of invalid vector."""

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "vector block shard hits rank score position entry salt code error".split()
)

INVALID_VECTORS = [
    None,
    [None],
    [1.0, math.nan],
    [math.inf, 0.5],
    [0.25, -math.inf],
    [0.5, None],
]


def generate_edge_case_vectors(
    seed: int, n_rows: int, n_dims: int, step: float = 0.125
) -> list[tuple]:
    """Generate (id, vector) rows from small multiples of ``step``. A third are duplicate vectors."""
    rng = random.Random(seed)
    vectors = [
        [step * rng.randint(-3, 3) for _ in range(n_dims)] for _ in range(n_rows)
    ]
    vectors = [vectors[0] if n % 3 == 0 else vector for n, vector in enumerate(vectors)]
    vectors += [
        *INVALID_VECTORS,
        [],
        vectors[1][:2],
        [-0.0] * n_dims,
        [-(2.0**-20)] * n_dims,
    ]
    return list(zip(rng.sample(range(-50, 4 * len(vectors)), len(vectors)), vectors))


def quantize_vectors(rows: list[tuple], scale: int, n_dims: int) -> list[tuple]:
    """Drop rows with invalid vectors, then quantize the rest to integers and zero-pad them."""
    return [
        (
            vec_id,
            [math.floor(scale * x) for x in vector] + [0] * (n_dims - len(vector)),
            *extra_fields,
        )
        for vec_id, vector, *extra_fields in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def make_embeddings_df(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build a DataFrame of ``vec_id``, ``embedding``, ``extra_columns`` and name-collision columns."""
    schema = f"vec_id long, embedding array<float>, {extra_columns}".rstrip(", ")
    embeddings = spark.createDataFrame(rows, schema).coalesce(3)
    return embeddings.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )
