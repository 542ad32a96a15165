"""Detect benchmark contamination in training data, and remove the matching spans or documents.

The benchmark's normalised word n-grams are broadcast as a hash index. Tasks hash every n-gram in
their documents, look it up, and verify each match against the n-gram's text. The corpus is never
shuffled. A benchmark too large for one broadcast is split into shards, with one scan per shard.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import arrays
from ebbtide.sources.storage import ensure_checkpoint_dir

# After lowercasing A-Z, every non-alphanumeric ASCII character is a word separator.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

BLOCK_BYTES = 2**18
# Broadcast overhead per n-gram (hash, offsets and prefilter), excluding its text and item id.
ENTRY_BYTES = 56


class BenchmarkIndex(NamedTuple):
    """Distinct benchmark n-grams sorted by hash. ``sieve`` is a Bloom-style lookup prefilter."""

    sieve: np.ndarray
    hashes: np.ndarray
    phrases: pa.Array
    item_ids: pa.Array
    lengths: list[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to each document.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or all of a shorter item.
    ``hit_words`` holds the indexes of words covered by any match, and ``item_ids`` lists the
    matching items as sorted strings. A document with matches is contaminated if they cover at least
    ``min_percent`` of its words.

    Documents with null text or no words are clean, and such items match nothing. Items with a null
    id still match but are not listed; ids are deduplicated. Each row is evaluated independently and
    keeps its columns, except that the four above are overwritten. Long texts and items are not
    truncated. An empty benchmark leaves all documents clean, and an empty corpus gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    ngrams_df = (
        benchmark.select("item_id", words.alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            F.col("item_id").cast("string"),
            F.array_join(F.slice("words", F.col("start"), window_words), " ").alias(
                "phrase"
            ),
        )
        .distinct()
    )
    entry_bytes = F.octet_length(F.concat_ws("", "item_id", "phrase")) + ENTRY_BYTES
    n_shards = (
        ngrams_df.agg(F.sum(entry_bytes)).first()[0] or 0
    ) // max_broadcast_bytes + 1

    scanned_df = docs.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard_id in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item_id", "phrase"), F.lit(n_shards)) == shard_id
        # Checkpoint to end the stage, so that no task holds two benchmark shards at once.
        scanned_df = scanned_df.checkpoint() if shard_id else scanned_df
        scanned_df = _add_hits(
            scanned_df, _build_benchmark_index(ngrams_df.filter(in_shard).toArrow())
        )

    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return scanned_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    flagged_df = find_contamination(wrapped_df, benchmark, **options)
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def cut_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the word spans matched by ``find_contamination`` from ``text``, keeping all rows.

    Texts without matches, including nulls, and all other columns are unchanged. Long texts are
    scanned in full, duplicate rows are treated identically, and empty input gives an empty result.
    """

    @F.arrow_udf("string")
    def remove_matched_spans(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        words = arrays.split_words(texts, SEPARATORS)
        hits = np.repeat(words.offsets[:-1], hit_words.value_lengths().to_numpy())
        hits += hit_words.flatten().to_numpy()
        starts, ends = arrays.merge_spans(hits, hits + 1, words.offsets)
        spans = words.starts[starts], words.ends[ends - 1]
        return arrays.remove_spans(words.data, words.byte_offsets, *spans).view(
            pa.string()
        )

    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    has_hits = F.size("hit_words") > 0
    cleaned_text = F.when(
        has_hits, remove_matched_spans(F.when(has_hits, F.col("text")), "hit_words")
    )
    return (
        find_contamination(wrapped_df, benchmark, **options)
        .select(
            F.col("row")
            .withField("text", F.coalesce(cleaned_text, "text"))
            .alias("row")
        )
        .select("row.*")
    )


def _build_benchmark_index(ngrams: pa.Table) -> BenchmarkIndex:
    """Index a size-bounded table of ``phrase`` and ``item_id``, hashing it the same as documents."""
    distinct_ngrams = ngrams.group_by("phrase").aggregate([("item_id", "distinct")])
    words = arrays.split_words(distinct_ngrams["phrase"], SEPARATORS)
    hashes = arrays.hash_windows(words.hashes, words.offsets[:-1], words.offsets[1:])
    prefilter = np.zeros(16 << len(hashes).bit_length(), bool)
    prefilter[hashes & len(prefilter) - 1] = True
    order = np.argsort(hashes)
    return BenchmarkIndex(
        sieve=prefilter,
        hashes=hashes[order],
        phrases=distinct_ngrams["phrase"]
        .combine_chunks()
        .cast(pa.binary())
        .take(order),
        item_ids=distinct_ngrams["item_id_distinct"].combine_chunks().take(order),
        lengths=np.unique(np.diff(words.offsets)).tolist(),
    )


def _add_hits(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Scan documents against one benchmark shard and merge the matches with earlier results."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))

    @F.arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(*broadcast_index.value)
        for texts in batches:
            for block in arrays.iter_text_blocks(texts, BLOCK_BYTES):
                yield _scan_block(block, index)

    # Store the intermediate struct in an output column to avoid overwriting any other column.
    scan_result = F.col("n_words")
    return docs.withColumn("n_words", scan("text")).withColumns(
        {
            "n_words": scan_result.n_words,
            "hit_words": F.sort_array(
                F.array_union("hit_words", scan_result.hit_words)
            ),
            "item_ids": F.sort_array(F.array_union("item_ids", scan_result.item_ids)),
        }
    )


def _scan_block(texts: pa.Array, index: BenchmarkIndex) -> pa.Array:
    """Return each text's word count, word indexes of verified matches, and matching item ids."""
    words = arrays.split_words(texts, SEPARATORS, lower=True)
    # Words alternate with separators, so word ``w`` is at index ``2 * w``.
    segment_offsets = np.append(
        np.column_stack([words.starts, words.ends]), len(words.data)
    )
    segments = arrays.to_binary_array(words.data, segment_offsets)

    is_hit = np.zeros(len(words.hashes), bool)
    item_ids = [set() for _ in range(len(texts))]
    for length in index.lengths:
        starts = arrays.window_starts(words.offsets, length)
        hashes = arrays.hash_windows(words.hashes, starts, starts + length)
        is_candidate = index.sieve[hashes & len(index.sieve) - 1]
        lower_bounds = np.searchsorted(index.hashes, hashes[is_candidate])
        n_matches = (
            np.searchsorted(index.hashes, hashes[is_candidate], side="right")
            - lower_bounds
        )
        starts, entries = np.repeat(
            starts[is_candidate], n_matches
        ), arrays.concat_ranges(lower_bounds, n_matches)

        ngram_words = [segments.take(2 * (starts + offset)) for offset in range(length)]
        phrases = pc.binary_join_element_wise(*ngram_words, b" ")
        is_exact_match = np.asarray(pc.equal(phrases, index.phrases.take(entries)))
        starts, entries = starts[is_exact_match], entries[is_exact_match]
        is_hit[starts[:, None] + np.arange(length)] = True
        bounds = np.searchsorted(starts, words.offsets)
        for row in np.flatnonzero(np.diff(bounds)):
            matched_ids = index.item_ids.take(
                np.unique(entries[bounds[row] : bounds[row + 1]])
            )
            item_ids[row].update(matched_ids.flatten().unique().to_pylist())

    hits = np.flatnonzero(is_hit)
    bounds = np.searchsorted(hits, words.offsets)
    hits -= np.repeat(words.offsets[:-1], np.diff(bounds))
    columns = {
        "n_words": np.diff(words.offsets),
        "hit_words": pa.ListArray.from_arrays(bounds, hits.astype(np.int32)),
        "item_ids": pa.array(map(list, item_ids), pa.list_(pa.string())),
    }
    return pa.record_batch(columns).to_struct_array()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, benchmark match summary and contamination flag."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
