"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is a
tile of bounded size. A task multiplies its tile in chunks, keeping only a running top-k list for
each query. The per-shard lists are then merged with a tree reduction.

Query-candidate pairs are never materialized as rows, and no vectors are collected to the driver.
Every query is scored against every candidate, as an exact result requires. The shuffle replicates
the candidates once per query block and the queries once per shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import arrays, vectors

# Size budget for each side of a tile, covering vector components and top-k entries.
TILE_CELLS = 2**24
# Sized so that one chunk's score matrix fits in the CPU cache.
PIECE_QUERIES, PIECE_CANDIDATES = 256, 2_048
NO_SCORE = np.iinfo(np.int64).min

# Scores are negated so that an ascending sort puts the best hit first and breaks ties by id.
TOP_K_SCHEMA = (
    "query_id long, branch long, hits array<struct<negated_score: long, vec_id: long>>"
)


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1_024,
    skip_own_id: bool = True,
    fan_in: int = 4,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return the top ``k`` candidates for each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the inner product after quantizing each component to
    ``floor(scale * x)``. ``skip_own_id`` excludes the candidate with the same id as the query.
    Top-k lists are merged ``fan_in`` at a time; this and ``tile_cells`` affect only performance.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates gets them all.
    Rows with a null id or an invalid vector are dropped; see ``vectors``. Empty and short vectors
    are zero-padded, and long ones are not truncated. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Extra columns are ignored, and the result is empty if either
    input is. Raises ``ValueError`` if components are so large that a score could overflow 64 bits.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    spark = candidates.sparkSession
    queries, query_stats = _deduplicate_vectors(queries, scale)
    candidates, candidate_stats = _deduplicate_vectors(candidates, scale)
    n_dims = max(query_stats.n_dims, candidate_stats.n_dims, 1)

    # One hit uses as much memory as eight narrow integer components.
    n_blocks = query_stats.n_vectors * (n_dims + 8 * k) // tile_cells + 1
    n_shards = max(
        candidate_stats.n_vectors * (n_dims + 4) // tile_cells + 1,
        spark.sparkContext.defaultParallelism // n_blocks,
    )

    def hash_partition(n_groups: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_groups).cast("long"))

    def replicate(n_groups: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, n_dims, k, skip_own_id)

    # Tiles are compute-heavy for their byte size, so their partitions must not be coalesced by AQE.
    tile_keys = ["block", "shard"]
    n_tasks = 4 * n_blocks * n_shards
    blocks = queries.select(
        "*", hash_partition(n_blocks).alias("block"), replicate(n_shards).alias("shard")
    )
    shards = candidates.select(
        "*", replicate(n_blocks).alias("block"), hash_partition(n_shards).alias("shard")
    )
    partial_top_k = (
        blocks.repartition(n_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(shards.repartition(n_tasks, *tile_keys).groupBy(*tile_keys))
        .applyInArrow(search_tile, TOP_K_SCHEMA)
    )
    return (
        _merge_top_k(partial_top_k, n_shards, k, fan_in)
        .select("query_id", F.posexplode("hits").alias("place", "hit"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "hit.vec_id",
            (-F.col("hit.negated_score")).alias("score"),
        )
    )


def _deduplicate_vectors(
    embeddings: DataFrame, scale: int
) -> tuple[DataFrame, vectors.VectorStats]:
    """Return one quantized ``vector`` per id, along with the vector statistics.

    Partial aggregation reduces duplicates before the shuffle.
    """
    valid_df = vectors.filter_valid_vectors(
        embeddings.select(F.col("vec_id").cast("long"), "embedding")
    )
    valid_df = valid_df.filter(F.col("vec_id").isNotNull())
    stats = vectors.compute_vector_stats(valid_df, scale)
    quantized_df = valid_df.select(
        "vec_id", vectors.quantize_embedding(scale, stats).alias("vector")
    )
    return quantized_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), stats


def _merge_top_k(
    partial_top_k: DataFrame, n_branches: int, k: int, fan_in: int
) -> DataFrame:
    """Tree-reduce each query's top-k lists, merging at most ``fan_in`` lists per group."""
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    while n_branches > 1:
        parent = F.floor(F.col("branch") / fan_in).alias("branch")
        partial_top_k = partial_top_k.groupBy("query_id", parent).agg(
            top_hits.alias("hits")
        )
        n_branches = -(-n_branches // fan_in)
    return partial_top_k


def _search_tile(
    block: pa.Table, shard: pa.Table, n_dims: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top-k hits within one candidate shard for each query in a block."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = (
        vectors.as_matrix(table["vector"], n_dims) for table in (block, shard)
    )
    dtype = vectors.select_exact_dtype(queries, candidates)
    sentinel = NO_SCORE if dtype is np.int64 else -np.inf
    exclude_self = skip_own_id & np.isin(query_ids, candidate_ids)
    self_indices = np.where(exclude_self, np.searchsorted(candidate_ids, query_ids), -1)

    k = max(min(k, len(candidate_ids)), 1)
    top_scores = np.full((len(block), k), sentinel, dtype)
    top_indices = np.zeros((len(block), k), np.int64)
    for col_start in range(0, len(candidate_ids), PIECE_CANDIDATES):
        chunk = candidates[col_start : col_start + PIECE_CANDIDATES].astype(dtype).T
        for row_start in range(0, len(block), PIECE_QUERIES):
            rows = slice(row_start, row_start + PIECE_QUERIES)
            scores = queries[rows].astype(dtype) @ chunk
            self_cols = self_indices[rows] - col_start
            has_self_match = (self_cols >= 0) & (self_cols < scores.shape[1])
            scores[has_self_match, self_cols[has_self_match]] = sentinel
            _update_top_k(
                top_scores[rows], top_indices[rows], scores, col_start, sentinel
            )

    is_hit = top_scores > sentinel
    hits = pa.StructArray.from_arrays(
        [-top_scores[is_hit].astype(np.int64), candidate_ids[top_indices[is_hit]]],
        ["negated_score", "vec_id"],
    )
    hits = pa.ListArray.from_arrays(arrays.counts_to_offsets(is_hit.sum(axis=1)), hits)
    return pa.table({"query_id": query_ids, "branch": block["shard"], "hits": hits})


def _update_top_k(
    top_scores: np.ndarray,
    top_indices: np.ndarray,
    scores: np.ndarray,
    offset: int,
    sentinel: float,
) -> None:
    """Merge a chunk of scores, starting at candidate ``offset``, into sorted top-k lists in place.

    Candidates arrive in ascending id order, so one that ties with the k-th entry cannot replace it.
    """
    k = top_scores.shape[1]
    rows = np.flatnonzero(scores.max(axis=1) > top_scores[:, -1])
    scores = scores[rows]
    insert_mask = scores > top_scores[rows, -1:]

    # If more than k scores qualify, find the k-th best by partial selection. Keep the scores above
    # it and fill the remaining slots with the earliest ties.
    overflow_rows = np.flatnonzero(np.count_nonzero(insert_mask, axis=1) > k)
    if len(overflow_rows):
        kth_score = np.partition(scores[overflow_rows], -k, axis=1)[:, [-k]]
        above = scores[overflow_rows] > kth_score
        tied = scores[overflow_rows] == kth_score
        n_free = k - np.count_nonzero(above, axis=1, keepdims=True)
        insert_mask[overflow_rows] = above | tied & (
            np.cumsum(tied, axis=1, dtype=np.int32) <= n_free
        )

    insert_rows, insert_cols = np.divmod(np.flatnonzero(insert_mask), scores.shape[1])
    slots = k + arrays.concat_ranges(0, np.bincount(insert_rows, minlength=len(rows)))
    merged_scores = np.pad(top_scores[rows], [(0, 0), (0, k)], constant_values=sentinel)
    merged_indices = np.pad(top_indices[rows], [(0, 0), (0, k)])
    merged_scores[insert_rows, slots] = scores[insert_rows, insert_cols]
    merged_indices[insert_rows, slots] = offset + insert_cols
    # Bitwise NOT reverses integer order and, unlike negation, cannot overflow at the minimum value.
    descending_key = (
        ~merged_scores if merged_scores.dtype == np.int64 else -merged_scores
    )
    order = np.argsort(descending_key, axis=1, kind="stable")[:, :k]
    top_scores[rows] = np.take_along_axis(merged_scores, order, axis=1)
    top_indices[rows] = np.take_along_axis(merged_indices, order, axis=1)


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches for each embedding with an id divisible by 100, excluding itself."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_matches(embeddings.filter(F.col("vec_id") % 100 == 0), embeddings)
