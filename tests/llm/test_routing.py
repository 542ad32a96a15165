"""Test that two-level routing, used for large corpora, gives the same results as direct routing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import jaccard, shards, substrings, suffixes
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_overlapping_rows
from tests.llm.test_repeats import as_bytes, as_words, compute_expected_removals


@pytest.fixture
def relayed(monkeypatch) -> None:
    monkeypatch.setattr(shards, "DIRECT_SHARDS", 0)


def test_two_level_routing_applies_only_above_shard_threshold(spark, monkeypatch):
    docs_df = make_documents_df(spark, [(n, "x" * 36) for n in range(1_000)])
    assert shards.assign_shards(docs_df, 100)[1] == shards.Routing(1_001, 1)
    monkeypatch.setattr(shards, "DIRECT_SHARDS", 1_000)
    assert shards.assign_shards(docs_df, 100)[1] == shards.Routing(1_001, 32)


@pytest.mark.parametrize("routing", [shards.Routing(50, 1), shards.Routing(50, 8)])
def test_frequencies_are_exact_and_requests_are_built_once_per_shard(spark, routing):
    hash_pool = np.random.default_rng(0).integers(0, 2**64, 3_000, np.uint64)

    def generate_shard_hashes(shard: int) -> np.ndarray:
        """Sample hashes from the pool and append 200 copies of its first hash as a hot key."""
        return np.append(
            np.random.default_rng(shard).choice(hash_pool, 400), [hash_pool[0]] * 200
        )

    call_count = spark.sparkContext.accumulator(0)

    def build_requests(shard_table: pa.Table) -> pa.Table:
        call_count.add(1)
        shard = shard_table["shard"][0].as_py()
        return shards.pack_frequency_requests(
            shard, routing, generate_shard_hashes(shard), bytes([shard])
        )

    shards_df = spark.range(routing.n_shards).select(F.col("id").alias("shard"))
    requests_df = shards_df.groupBy("shard").applyInArrow(
        build_requests, shards.REQUEST_SCHEMA
    )
    responses = shards.answer_frequency_requests(requests_df, routing).toArrow()

    assert call_count.value == routing.n_shards
    assert len(responses) <= routing.n_shards * -(
        -routing.n_shards // routing.group_size
    )
    counts = Counter(
        np.concatenate(
            [generate_shard_hashes(n) for n in range(routing.n_shards)]
        ).tolist()
    )
    for shard in range(routing.n_shards):
        shard_responses = responses.filter(responses["shard"].to_numpy() == shard)
        expected = [
            int(8 * np.log2(counts[key]))
            for key in np.unique(generate_shard_hashes(shard)).tolist()
        ]
        assert shards.read_answers(shard_responses).tolist() == expected
        assert shard_responses["memo"].drop_null().to_pylist() == [bytes([shard])]


@pytest.mark.parametrize("window, first", [(50, 13), (4, 9)])
def test_two_level_word_dedup_matches_brute_force(spark, relayed, window, first):
    rows = generate_overlapping_rows(seed=window)

    result = substrings.remove_repeated_passages(
        make_documents_df(spark, rows), window, first, 5_000
    )

    assert compute_expected_removals(as_words(rows), window) == Counter(
        (doc_id, n_words, tuple(text.encode().split()), tuple(spans))
        for doc_id, text, n_words, spans in result.collect()
    )


@pytest.mark.parametrize("width", [50, 2, 13])
def test_two_level_byte_dedup_matches_brute_force(spark, relayed, width):
    rng = random.Random(width)
    common_line = "one line that most of the documents have in it"
    rows = generate_overlapping_rows(seed=width) + [
        (1_000 + n, f"{rng.randrange(30):06} {common_line} {rng.randrange(30):06}")
        for n in range(400)
    ]

    result = suffixes.remove_repeated_bytes(
        make_documents_df(spark, rows), width, 10_000, hot_docs=30
    )

    assert compute_expected_removals(as_bytes(rows), width) == Counter(
        (doc_id, n_bytes, tuple(kept), tuple(spans))
        for doc_id, kept, n_bytes, spans in result.collect()
    )


@pytest.mark.parametrize(
    "cut", [substrings.remove_repeated_passages, suffixes.remove_repeated_bytes]
)
def test_two_level_routing_handles_empty_and_short_inputs(spark, relayed, cut):
    assert cut(make_documents_df(spark, [])).collect() == []
    result = cut(make_documents_df(spark, [(1, None), (2, ""), (3, "too short")]))
    assert collect_sorted_rows(result, "doc_id", "removed_spans") == [
        (1, []),
        (2, []),
        (3, []),
    ]


def test_two_level_similarity_classes_match_direct_routing(
    spark, monkeypatch, small_corpus_dir
):
    docs_df = spark.read.parquet(f"{small_corpus_dir}/documents.parquet")
    direct_rows = collect_sorted_rows(
        jaccard.similarity_classes(docs_df, shard_bytes=20_000)
    )
    assert any(n_links for *_, n_links in direct_rows)

    monkeypatch.setattr(shards, "DIRECT_SHARDS", 0)
    assert (
        collect_sorted_rows(jaccard.similarity_classes(docs_df, shard_bytes=20_000))
        == direct_rows
    )
