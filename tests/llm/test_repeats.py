"""Test word-level and byte-level substring deduplication against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest

from ebbtide.llm import substrings, suffixes
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df, generate_overlapping_rows


def compute_removal_masks(rows: list[tuple], width: int) -> list[list[bool]]:
    """For each (id, sequence) row, flag elements in a window that also occurs under a lower id."""
    rows = [
        (float("inf") if doc_id is None else doc_id, items) for doc_id, items in rows
    ]
    min_id_by_window = {}
    for doc_id, items in sorted(rows, key=lambda row: row[0]):
        for start in range(len(items) - width + 1):
            min_id_by_window.setdefault(items[start : start + width], doc_id)
    masks = [[False] * len(items) for _, items in rows]
    for (doc_id, items), mask in zip(rows, masks):
        for start in range(len(items) - width + 1):
            if min_id_by_window[items[start : start + width]] < doc_id:
                mask[start : start + width] = [True] * width
    return masks


def compute_expected_removals(rows: list[tuple], width: int) -> Counter:
    """Return a multiset of the expected (id, length, kept elements, removed spans) tuples."""
    expected = Counter()
    for (doc_id, items), mask in zip(rows, compute_removal_masks(rows, width)):
        runs = [
            list(run)
            for removed, run in groupby(range(len(mask)), mask.__getitem__)
            if removed
        ]
        kept = tuple(item for item, removed in zip(items, mask) if not removed)
        expected[
            doc_id, len(items), kept, tuple((run[0], run[-1] + 1) for run in runs)
        ] += 1
    return expected


def as_words(rows: list[tuple]) -> list[tuple]:
    return [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]


def as_bytes(rows: list[tuple]) -> list[tuple]:
    return [(doc_id, (text or "").encode()) for doc_id, text in rows]


@pytest.mark.parametrize("window, first", [(50, 13), (7, 1), (4, 9)])
def test_word_dedup_matches_brute_force(spark, window, first):
    rows = generate_overlapping_rows(seed=window)

    result = substrings.remove_repeated_passages(
        make_documents_df(spark, rows), window, first, 20_000
    )

    assert compute_expected_removals(as_words(rows), window) == Counter(
        (doc_id, n_words, tuple(text.encode().split()), tuple(spans))
        for doc_id, text, n_words, spans in result.collect()
    )


def test_word_dedup_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\n\nb c\td  e\nb c d\n"), (3, "p q r p q r")]
    result = substrings.remove_repeated_passages(
        make_documents_df(spark, rows), window_words=3
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        rows[0],
        (2, " a\n\ne\n"),
        rows[2],
    ]


@pytest.mark.parametrize("width", [50, 2, 13])
def test_byte_dedup_matches_brute_force(spark, width):
    rng = random.Random(width)
    common_line = "one line that most of the documents have in it"
    rows = generate_overlapping_rows(seed=width) + [
        (1_000 + n, f"{rng.randrange(30):06} {common_line} {rng.randrange(30):06}")
        for n in range(400)
    ]

    result = suffixes.remove_repeated_bytes(
        make_documents_df(spark, rows), width, 20_000, hot_docs=30
    )

    assert compute_expected_removals(as_bytes(rows), width) == Counter(
        (doc_id, n_bytes, tuple(kept), tuple(spans))
        for doc_id, kept, n_bytes, spans in result.collect()
    )


def test_byte_dedup_handles_periodic_text_spanning_multiple_runs(spark):
    long_text = "z" * (2 * suffixes.MAX_SUFFIXES_PER_RUN + 7)
    rows = [(1, "z" * 50), (2, f"<{long_text}>"), (3, "z" * 49)]
    result = suffixes.remove_repeated_bytes(make_documents_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (1, b"z" * 50),
        (2, b"<>"),
        (3, b"z" * 49),
    ]


@pytest.mark.parametrize("n_runs", [1, 2, 5, 16, 23])
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(n_runs):
    rng = random.Random(n_runs)
    runs = [
        sorted(bytes(rng.choices(b"\0a\xff", k=6)) for _ in range(rng.randrange(40)))
        for _ in range(n_runs)
    ]

    def compute_lcp_array(strings: list[bytes]) -> list[int]:
        return [len(commonprefix(pair)) for pair in pairwise([b"", *strings])]

    front_coded_runs = [
        (
            bytes(compute_lcp_array(run)),
            b"".join(s[n:] for s, n in zip(run, compute_lcp_array(run))),
        )
        for run in runs
    ]
    run_indices, lcp_array = suffixes.merge_runs(front_coded_runs, width=6)

    run_iterators = [iter(run) for run in runs]
    merged = [next(run_iterators[run_index]) for run_index in run_indices]
    assert merged == sorted(sum(runs, []))
    assert lcp_array == compute_lcp_array(merged)


@pytest.mark.parametrize(
    "cut", [substrings.remove_repeated_passages, suffixes.remove_repeated_bytes]
)
def test_handles_empty_table_and_empty_texts(spark, cut):
    assert cut(make_documents_df(spark, [])).collect() == []
    result = cut(make_documents_df(spark, [(1, None), (2, "")]))
    assert collect_sorted_rows(result, "doc_id", "removed_spans") == [(1, []), (2, [])]


def test_dedup_jobs_match_brute_force_on_sample_corpus(spark, small_corpus_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{small_corpus_dir}/documents.parquet"), "doc_id", "text"
    )

    assert collect_sorted_rows(substrings.substring_dedup(spark, small_corpus_dir)) == [
        (doc_id, size, size - len(kept), sha256(b" ".join(kept)).hexdigest())
        for doc_id, size, kept, _ in compute_expected_removals(as_words(rows), 50)
    ]
    assert collect_sorted_rows(
        suffixes.suffix_array_dedup(spark, small_corpus_dir)
    ) == [
        (doc_id, size, size - len(kept), len(spans), sha256(bytes(kept)).hexdigest())
        for doc_id, size, kept, spans in compute_expected_removals(as_bytes(rows), 50)
    ]
