"""Score document quality by perplexity under a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) over UTF-8 byte
n-grams, so it supports every script and has no out-of-vocabulary tokens. Digits are normalized to
zero. The space before a repeated word is replaced with a repeat marker, so even a short context
detects repetition. A single model covers all languages so that foreign quotations do not cause a
document to be rejected, and each language has its own threshold.

The model is a DataFrame and is never broadcast. Each document shard lists its distinct n-grams,
looks up their model entries with a join, and uses those entries to score its texts. This limits
join skew, since even the most frequent n-gram appears only once per shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm import arrays, shards

# Sentinel bytes that never occur in UTF-8: start padding, end of text and repeated-word marker.
START, END, DITTO = 0xFF, 0xFE, 0xFD
N_SYMBOLS = 255
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
# Discounts for counts of 1, 2 and 3+, used when the sample is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
BLOCK_BYTES = 2**20


def estimate_model(shard_counts: DataFrame, order: int) -> DataFrame:
    """Estimate the model from the per-shard ``count`` of each highest-order ``gram``.

    Returns ``gram``, ``mass`` and ``backoff``. An n-gram is encoded as a base-256 integer: a
    leading 1 followed by its bytes. The probability of its last byte is its ``mass``, plus its
    context's ``backoff`` times the probability under a context that is one byte shorter.
    """
    # Lower-order n-grams use continuation counts: the number of distinct preceding bytes.
    suffixes = [
        F.struct(
            F.lit(length).alias("length"),
            _gram_suffix(F.col("gram"), length).alias("gram"),
            (F.shiftright("gram", 8 * length) % 256).alias("byte_before"),
        )
        for length in range(1, order + 1)
    ]
    n_continuations = F.size(F.collect_set("byte_before"))
    counts = (
        shard_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .select("count", F.inline(F.array(*suffixes)))
        .groupBy("length", "gram")
        .agg(
            F.when(F.col("length") == order, F.sum("count"))
            .otherwise(n_continuations)
            .alias("count")
        )
    )

    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        estimates.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    discounts = counts.groupBy("length").agg(F.array(*estimates).alias("discounts"))

    # Discounts are small enough to broadcast (one row per n-gram length). Each window partition
    # has at most one row per possible next byte.
    context_window = Window.partitionBy("context")
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    total = F.sum("count").over(context_window)
    weighted = (
        counts.join(F.broadcast(discounts), "length")
        .withColumn("context", F.shiftright("gram", 8))
        .withColumn("mass", (F.col("count") - discount) / total)
        .withColumn("backoff", F.sum(discount).over(context_window) / total)
    )
    entries = F.array(
        F.struct("gram", "mass", F.lit(1.0).alias("backoff")),
        F.struct(F.col("context").alias("gram"), F.lit(0.0).alias("mass"), "backoff"),
    )
    return (
        weighted.select(F.inline(entries))
        .groupBy("gram")
        .agg(F.max("mass").alias("mass"), F.min("backoff").alias("backoff"))
    )


def score_perplexity(
    docs: DataFrame, trusted: DataFrame, order: int = 4, shard_bytes: int = 24 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and per-byte ``perplexity`` for each row.

    The model is trained on all rows whose ``doc_id`` is in ``trusted``. Training and scoring reuse
    the same shuffle of the texts. A null language is replaced with "". Null or empty text has null
    perplexity. Without any trusted text, the model falls back to a uniform distribution.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must lie between 2 and 7")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        "text",
    )
    sharded, _ = shards.assign_shards(texts, shard_bytes)
    docs_by_shard = sharded.groupBy("shard")

    def count_trusted_grams(shard_docs: pa.Table, trusted_ids: pa.Table) -> pa.Table:
        is_trusted = pc.is_in(shard_docs["doc_id"], trusted_ids["doc_id"])
        grams, counts = _count_grams(shard_docs["text"].filter(is_trusted), order)
        return pa.table({"gram": grams, "count": counts})

    def list_required_grams(shard_docs: pa.Table) -> pa.Table:
        full_grams, _ = _count_grams(shard_docs["text"], order)
        grams = np.concatenate(
            [_gram_suffix(full_grams, length) for length in range(1, order + 1)]
        )
        grams = np.union1d(grams, grams >> 8)
        return pa.table(
            {"shard": pa.repeat(shard_docs["shard"][0], len(grams)), "gram": grams}
        )

    def score_shard(shard_docs: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("gram")
        # Append a sentinel entry for n-grams missing from the model.
        model_grams = np.append(entries["gram"].to_numpy(), np.iinfo(np.int64).max)
        masses = np.append(entries["mass"].to_numpy(), 0.0)
        backoffs = np.append(entries["backoff"].to_numpy(), 1.0)

        def lookup_indices(grams: np.ndarray) -> np.ndarray:
            positions = np.searchsorted(model_grams, grams)
            return np.where(model_grams[positions] == grams, positions, -1)

        perplexities = []
        for grams, indices, offsets in _iter_grams_by_block(shard_docs["text"], order):
            probability = 1 / N_SYMBOLS
            for length in range(1, order + 1):
                suffix = _gram_suffix(grams, length)
                probability *= backoffs[lookup_indices(suffix >> 8)]
                probability += masses[lookup_indices(suffix)]
            neg_log_prob = np.where(grams % 256 == START, 0.0, -np.log(probability))
            n_predicted = np.diff(offsets) - (order - 1)
            cross_entropy = (
                np.add.reduceat(neg_log_prob[indices], offsets[:-1]) / n_predicted
            )
            perplexities.append(pa.array(np.exp(cross_entropy), mask=n_predicted == 1))
        scored = shard_docs.select(["doc_id", "lang"])
        return scored.append_column("perplexity", pa.concat_arrays(perplexities))

    # Alias the columns to avoid ambiguous references between the two sides of the cogroup.
    training_ids = (
        sharded.filter(F.col("text") != "")
        .select(F.col("doc_id").alias("doc_id"), F.col("shard").alias("shard"))
        .join(trusted, "doc_id", "left_semi")
    )
    counts = docs_by_shard.cogroup(training_ids.groupBy("shard")).applyInArrow(
        count_trusted_grams, "gram long, count long"
    )
    required_grams = docs_by_shard.applyInArrow(
        list_required_grams, "shard long, gram long"
    )
    entries_by_shard = required_grams.join(
        estimate_model(counts, order), "gram"
    ).groupBy("shard")
    return docs_by_shard.cogroup(entries_by_shard).applyInArrow(
        score_shard, "doc_id long, lang string, perplexity double"
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 4,
    margin: float = 2.0,
    pool_untrusted: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and a ``keep`` flag for each row.

    ``trusted`` holds the ``doc_id`` of each training row. A language's threshold is ``margin``
    times the median perplexity of all its documents, with exact duplicates counted once. Unlike a
    fixed rejection rate, this can keep a clean corpus intact. Unlike a quartile, the median is
    robust to one source or cluster of near-duplicates making up a third of the documents, however
    high or low it scores. It assumes that fewer than half of a language's distinct texts are low
    quality, and that fewer than half score far below its typical text.

    A language with no trusted text may be entirely low quality, like the unidentified texts in a
    crawl. It uses the pooled threshold of the languages that have trusted text. Disable
    ``pool_untrusted`` if the corpus contains valid languages missing from the training data.

    Null or empty text is rejected, and long texts are scored without truncation. A null language
    is replaced with "". Without any trusted text, all non-empty texts are kept. The threshold is
    inclusive. Duplicate rows and rows with a null id each produce an output row. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    scores = shards.checkpoint_and_release(score_perplexity(docs, trusted, order))

    # Rounding bounds the number of distinct values that the exact median has to count. The
    # checkpoint lets Spark see that the thresholds are small enough to broadcast, or else split
    # the skewed join on language.
    log_perplexities = scores.select(
        "lang", F.round(F.log("perplexity"), 12).alias("surprise")
    ).distinct()
    threshold = (margin * F.exp(F.median(F.round("surprise", 3)))).alias("threshold")
    thresholds = log_perplexities.groupBy("lang").agg(threshold)
    if pool_untrusted:
        trusted_scores = scores.filter(F.col("perplexity").isNotNull()).join(
            trusted, "doc_id", "left_semi"
        )
        trusted_langs = (
            trusted_scores.select("lang", F.lit(True).alias("is_known"))
            .distinct()
            .checkpoint()
        )
        pooled_threshold = (
            log_perplexities.join(trusted_langs, "lang", "left_semi")
            .agg(threshold)
            .first()
            .threshold
        )
        fallback = F.when(
            F.col("is_known").isNull(), F.lit(pooled_threshold).cast("double")
        )
        thresholds = thresholds.join(trusted_langs, "lang", "left").select(
            "lang", F.coalesce(fallback, "threshold").alias("threshold")
        )
    thresholds = thresholds.checkpoint()
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return scores.join(thresholds, "lang").select(
        "doc_id", "lang", "perplexity", "threshold", keep.alias("keep")
    )


def _gram_suffix(gram: Column | np.ndarray, length: int) -> Column | np.ndarray:
    """Return the encoded n-gram for the last ``length`` bytes of ``gram``."""
    return gram % 256**length + 256**length


def _iter_grams_by_block(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's distinct n-grams, the n-gram index at each position, and the text offsets.

    N-grams that cross into the next text end in ``START``, which is never predicted.
    """
    for block in arrays.iter_text_blocks(texts, BLOCK_BYTES):
        words = arrays.split_words(block)
        pair_starts = arrays.window_starts(words.offsets, 2)
        pair_starts = pair_starts[
            words.hashes[pair_starts] == words.hashes[pair_starts + 1]
        ]
        symbols = np.frombuffer(
            bytearray(words.data).translate(DIGITS_AS_ZERO), np.uint8
        )
        symbols[words.ends[pair_starts]] = DITTO
        content = arrays.to_binary_array(symbols, words.byte_offsets)

        padding = bytes([START] * (order - 1))
        data, offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise(padding, content, bytes([END]), b"")
        )
        values = arrays.sliding_uint64_view(data, START) >> 64 - 8 * order
        encoded = pa.array(values.view(np.int64)).dictionary_encode()
        yield encoded.dictionary.to_numpy() + 256**order, encoded.indices.to_numpy(), offsets


def _count_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct highest-order n-grams in ``texts`` and their counts."""
    block_counts = [
        (grams, np.bincount(indices))
        for grams, indices, _ in _iter_grams_by_block(texts, order)
    ]
    grams, counts = np.hstack([np.zeros((2, 0), np.int64), *block_counts])
    grams, indices = np.unique(grams, return_inverse=True)
    is_predicted = grams % 256 != START
    return (
        grams[is_predicted],
        np.bincount(indices, counts).astype(np.int64)[is_predicted],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document, training on those with a quality of 1 in ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return classify_quality(docs, labels.filter(F.col("quality") == 1))
