import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import resampling
from ebbtide.llm.checksums import BLOCK_BYTES, span_crc32
from ebbtide.llm.resampling import FeatureConfig
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words


def tokenize_words(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(text: str | None, features: FeatureConfig) -> list[int]:
    words = tokenize_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + n]).encode()) % features.n_buckets
        for n in range(features.min_words, features.max_words + 1)
        for start in range(len(words) - n + 1)
    ]


def reference_resample(
    rows, target_texts, percent=10, min_words=20, features=FeatureConfig()
) -> list[tuple]:
    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams(text, features)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, features)
    )
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in source_counts.items()
    }
    scored, eligible = [], []
    for doc_id, text in rows:
        buckets = hash_ngrams(text, features)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            [doc_id, len(buckets), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(tokenize_words(text)) >= min_words:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0], row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, scored), key=lambda row: [(v is not None, v) for v in row])


def make_texts_df(spark, texts: list):
    return make_documents_df(spark, [(None, text) for text in texts])


def test_span_crc32_matches_zlib_across_lengths():
    data = np.random.default_rng(1).integers(0, 256, 300_000, np.uint8)
    data[:500] = 0
    lengths = np.array([*range(1, 5 * BLOCK_BYTES + 2), 4_096, 65_537, 299_000] * 30)
    starts = np.random.default_rng(2).integers(0, 1_000, len(lengths))
    expected = [
        zlib.crc32(data[start : start + n]) for start, n in zip(starts, lengths)
    ]
    assert span_crc32(data, starts, starts + lengths).tolist() == expected
    assert len(span_crc32(data, starts[:0], starts[:0])) == 0


@pytest.mark.parametrize(
    "features", [FeatureConfig(), FeatureConfig(1, 2, 97), FeatureConfig(3, 4, 2**20)]
)
def test_ranking_matches_reference_on_edge_cases(spark, features):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "A" * 70_000,
        "Tab\tand,comma_UNDER{x}",
        " ".join(generate_words(rng, 200_000)),
    ]
    texts += [", ".join(generate_words(rng, rng.randrange(40))) for _ in range(150)]
    rows = list(enumerate(texts, -20))
    rows += [
        rows[30],
        rows[30],
        (rows[31][0], texts[32]),
        (None, texts[33]),
        (2**62, texts[34]),
    ]
    target_texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 900, vocabulary=60))]

    ranked_df = resampling.rank_by_importance(
        make_documents_df(spark, rows),
        make_texts_df(spark, target_texts),
        60,
        5,
        features,
    )

    assert collect_sorted_rows(ranked_df) == reference_resample(
        rows, target_texts, 60, 5, features
    )


def test_breaks_score_ties_by_id_and_selects_exact_sample_size(spark, monkeypatch):
    monkeypatch.setattr(resampling, "gumbel_noise", lambda doc_id, seed: doc_id % 2)
    docs_df = make_documents_df(
        spark, [(doc_id, "the same text") for doc_id in range(10)]
    )

    ranked_df = resampling.rank_by_importance(
        docs_df, make_texts_df(spark, ["text"]), 75, min_words=3
    )

    sampled_rows = collect_sorted_rows(
        ranked_df.filter(F.col("rank").isNotNull()), "rank", "doc_id"
    )
    assert sampled_rows == list(enumerate([1, 3, 5, 7, 9, 0, 2], 1))


def test_sampling_favors_target_distribution_and_preserves_columns(spark):
    rng = random.Random(2)
    topics = [
        [f"{topic}{n}" for n in range(50)] for topic in ("law", "sport", "food", "code")
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 4], k=30))) for n in range(400)]
    docs_df = make_documents_df(spark, rows)
    target_df = make_texts_df(spark, [" ".join(topics[0] * 2_000)])

    sampled_df = resampling.draw_documents(docs_df, target_df)

    assert sampled_df.columns == docs_df.columns
    assert [doc_id % 4 for doc_id, in collect_sorted_rows(sampled_df, "doc_id")] == [
        0
    ] * 40


def test_handles_empty_tables_and_rejects_invalid_ngram_range(spark):
    rows = [(1, "one two"), (2, None)]
    docs_df = make_documents_df(spark, rows)
    empty_df = make_documents_df(spark, [])
    assert resampling.draw_documents(empty_df, docs_df).collect() == []
    assert collect_sorted_rows(
        resampling.rank_by_importance(docs_df, empty_df)
    ) == reference_resample(rows, [])
    with pytest.raises(ValueError):
        FeatureConfig(2, 1)


def test_resampling_job_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    target_texts = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    result = resampling.importance_resampling(spark, sample_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert collect_sorted_rows(result) == reference_resample(rows, target_texts)
