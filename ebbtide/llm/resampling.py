"""Select documents that resemble a target dataset using importance resampling.

Word n-grams are hashed into a fixed number of buckets and counted over the full corpus and the
full target. Each bucket gets the log ratio of its smoothed target and corpus frequencies, and a
document's weight is the mean log ratio of its features. Adding Gumbel noise and taking the top
scores samples without replacement in proportion to the exponentiated weights. Based on Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023).

Texts are scanned twice and never shuffled. Log ratios, weights and scores are fixed-point integers
in thousandths of a nat, and the noise is derived from the document id, so the sample is
deterministic across partitionings and task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm import arrays
from ebbtide.llm.checksums import span_crc32
from ebbtide.sources.storage import ensure_checkpoint_dir

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
UNITS_PER_NAT = 1_000
BLOCK_BYTES = 2**20
# Bounds memory use: per bucket, the driver holds two counts and each task holds one log ratio.
MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashed n-gram features of ``min_words`` to ``max_words`` words.

    Each n-gram is joined with single spaces and hashed with CRC-32. Words are runs of digits,
    letters and non-ASCII characters. Only ASCII letters are lowercased.
    """

    min_words: int = 1
    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.max_words:
            raise ValueError("min_words must be at least 1 and at most max_words")
        if not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(f"n_buckets must be between 1 and {MAX_BUCKETS}")

    def by_block(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per block, each text's word count and each feature's text index and bucket."""
        for block in arrays.iter_text_blocks(texts, BLOCK_BYTES):
            data, starts, ends, offsets = _normalize_words(block)
            first_idx = [arrays.window_starts(offsets, n) for n in self._lengths]
            last_idx = np.concatenate(
                [idx + n - 1 for idx, n in zip(first_idx, self._lengths)]
            )
            first_idx, n_words = np.concatenate(first_idx), np.diff(offsets)
            buckets = (
                span_crc32(data, starts[first_idx], ends[last_idx]) % self.n_buckets
            )
            yield n_words, np.repeat(np.arange(len(block)), n_words)[first_idx], buckets

    @property
    def _lengths(self) -> range:
        return range(self.min_words, self.max_words + 1)


def _normalize_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Lowercase words and end each with one space, so every n-gram is a contiguous byte span.

    Returns the normalized bytes, each word's start and end offsets in them, and the index of each
    text's first word.
    """
    data, byte_offsets = arrays.flatten_bytes(texts)
    translation_table = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS)).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    data = np.insert(data, byte_offsets[1:], ord(" "))

    in_word = data != ord(" ")
    prev_in_word = np.roll(in_word, 1)
    text_starts = byte_offsets + np.arange(len(byte_offsets))
    offsets = np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), text_starts)
    data = data[in_word | prev_in_word]
    ends = np.flatnonzero(data == ord(" "))
    return data, np.concatenate([[0], ends + 1])[:-1], ends, offsets


def count_features_by_bucket(
    docs: DataFrame, features: FeatureConfig = FeatureConfig()
) -> np.ndarray:
    """Count feature occurrences per hash bucket across all texts, including repeats."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for _, _, buckets in features.by_block(batch["text"]):
                counts += np.bincount(buckets, minlength=features.n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus frequency, with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: FeatureConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio)."""
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for n_words, rows, buckets in features.by_block(batch["text"]):
                n_features = np.bincount(rows, minlength=len(n_words))
                totals = np.bincount(rows, log_ratios_bc.value[buckets], len(n_words))
                weights = totals.astype(np.int64) // np.maximum(n_features, 1)
                columns = [
                    batch["doc_id"].slice(start, len(n_words)),
                    n_words,
                    n_features,
                    weights,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_words", "n_features", "weight"]
                )
                start += len(n_words)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute_partition_weights,
        "doc_id long, n_words long, n_features long, weight long",
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive standard Gumbel noise from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    features: FeatureConfig = FeatureConfig(),
    seed: int = 2024,
) -> DataFrame:
    """Score all ``docs`` against the ``target`` texts and sample ``percent`` of the eligible rows.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row. A row is
    eligible if it has a non-null id and at least ``min_words`` words. The sample size is rounded
    down. Sampled rows are ranked from 1 by descending score; all other rows have a null rank.

    Null or empty texts have no features and weight 0, and long texts are not truncated. Ties are
    broken by ascending id. Duplicate rows are counted, returned and ranked separately. Rows with a
    null id contribute to the corpus counts but have a null score. An empty target is treated as a
    uniform distribution over the buckets. Extra columns are ignored, and empty input returns an
    empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    log_ratios = compute_bucket_log_ratios(
        count_features_by_bucket(docs, features),
        count_features_by_bucket(target, features),
    )
    scored = (
        compute_importance_weights(docs, log_ratios, features)
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
        .checkpoint()
    )

    # Log ratios are within 44 nats of zero and the noise spans 26, so there are fewer than 120,000
    # distinct scores. A histogram gives each score its starting rank, so only tied rows need to be
    # sorted together. The noise keeps those window partitions small even if all texts are equal.
    is_eligible = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    histogram = scored.filter(is_eligible).groupBy("score").count().toArrow()
    histogram = histogram.sort_by([("score", "descending")])
    n_above = arrays.counts_to_offsets(histogram["count"].to_numpy())
    sample_size = int(n_above[-1]) * percent // 100
    top_scores = pa.table({"score": histogram["score"], "n_above": n_above[:-1]})
    top_scores = top_scores.filter(n_above[:-1] < sample_size)

    is_candidate = is_eligible & (
        F.col("score") >= min(top_scores["score"].to_pylist(), default=2**62)
    )
    tiebreak_window = Window.partitionBy("score").orderBy("doc_id", "n_features")
    rank = F.col("n_above") + F.row_number().over(tiebreak_window)
    return (
        scored.filter(is_candidate)
        .join(F.broadcast(spark.createDataFrame(top_scores)), "score")
        .withColumn("rank", rank)
        .withColumn("rank", F.when(F.col("rank") <= sample_size, F.col("rank")))
        .unionByName(scored.filter(~is_candidate), allowMissingColumns=True)
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def draw_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance`` with ``options``, keeping all columns.

    If a row is sampled, all rows with its id are returned. Empty input returns an empty result.
    """
    sampled = rank_by_importance(docs, target, **options).filter(
        F.col("rank").isNotNull()
    )
    return docs.join(sampled.select("doc_id"), "doc_id", "left_semi").select(
        docs.columns
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the documents with at least 20 words, using the benchmark as the target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_by_importance(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
