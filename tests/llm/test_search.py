from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import search
from tests.helpers import collect_sorted_rows
from tests.llm.embeddings import (
    make_embeddings_df,
    generate_edge_case_vectors,
    quantize_vectors,
)


def brute_force_top_k(
    queries: list[tuple], rows: list[tuple], k: int, n_dims: int
) -> list[tuple]:
    candidates = quantize_vectors(rows, 1024, n_dims)
    matches = []
    for query_id, query in quantize_vectors(queries, 1024, n_dims):
        scores = [
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in candidates
        ]
        top_k = sorted(hit for hit in scores if hit[1] != query_id)[:k]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(matches)


# These step sizes exercise the float32, float64 and integer dot product paths.
@pytest.mark.parametrize("step", [0.125, 3.0009765625, 32768.00390625])
def test_many_tiles_and_merge_levels_match_brute_force(spark, step):
    rows = [
        (vec_id, vector and [x and float(np.float32(x)) for x in vector])
        for vec_id, vector in generate_edge_case_vectors(
            seed=1, n_rows=200, n_dims=6, step=step
        )
    ]
    queries = rows[:-10:7] + rows[-10:]

    matches_df = search.top_matches(
        make_embeddings_df(spark, queries),
        make_embeddings_df(spark, rows),
        k=5,
        fan_in=2,
        tile_cells=500,
    )

    assert collect_sorted_rows(matches_df) == brute_force_top_k(queries, rows, 5, 6)


@pytest.mark.parametrize("k", [1, 7, 30, 500])
def test_chunked_tile_search_matches_brute_force(monkeypatch, k):
    monkeypatch.setattr(search, "PIECE_QUERIES", 5)
    monkeypatch.setattr(search, "PIECE_CANDIDATES", 16)
    # In the second half, each candidate outscores the previous ones for queries aligned with it.
    rows = generate_edge_case_vectors(seed=2, n_rows=100, n_dims=3)
    rows += [(1_000 + n, [n / 8, 0.0, 0.0]) for n in range(100)]
    ids, quantized_vectors = zip(*quantize_vectors(rows, 1024, 3))
    tile = pa.table(
        {"vec_id": ids, "vector": quantized_vectors, "shard": [0] * len(ids)}
    )

    query_results = search._search_tile(tile, tile, 3, k, skip_own_id=True).to_pylist()

    matches = [
        (row["query_id"], rank, hit["vec_id"], -hit["negated_score"])
        for row in query_results
        for rank, hit in enumerate(row["hits"], 1)
    ]
    assert sorted(matches) == brute_force_top_k(rows, rows, k, 3)


def test_handles_few_candidates_duplicate_rows_and_null_ids(spark):
    rows = [(1, [1.0]), (2, [2.0]), (2, [2.0]), (3, [4.0]), (3, [-1.0]), (None, [9.0])]
    candidates_df = make_embeddings_df(spark, rows)

    without_self_df = search.top_matches(
        make_embeddings_df(spark, rows[1:3] + rows[5:]), candidates_df, scale=1
    )
    with_self_df = search.top_matches(
        make_embeddings_df(spark, rows[:1]), candidates_df, 2, 1, skip_own_id=False
    )

    assert collect_sorted_rows(without_self_df) == [(2, 1, 1, 2), (2, 2, 3, -2)]
    assert collect_sorted_rows(with_self_df) == [(1, 1, 2, 2), (1, 2, 1, 1)]


def test_handles_empty_tables_and_rejects_int64_overflow(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    for queries_df, candidates_df in (
        (embeddings_df, empty_df),
        (empty_df, embeddings_df),
        (embeddings_df, embeddings_df),
    ):
        assert search.top_matches(queries_df, candidates_df).collect() == []
    with pytest.raises(ValueError, match="too large"):
        search.top_matches(embeddings_df, make_embeddings_df(spark, [(2, [3e38])]))


def test_search_job_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    result = search.exact_search(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    queries = [row for row in rows if row[0] % 100 == 0]
    assert collect_sorted_rows(result) == brute_force_top_k(queries, rows, 10, 64)
