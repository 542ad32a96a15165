import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import jaccard
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, edited, generate_words


def brute_force_jaccard_clusters(
    rows: list[tuple], shingle_words: int, min_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        n_windows = max(len(words) - shingle_words + 1, bool(words))
        shingles[doc_id] = {
            words[start : start + shingle_words] for start in range(n_windows)
        }
    roots, n_links = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(shingles, 0)
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        ):
            n_links[left_id] += 1
            n_links[right_id] += 1
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], n_links[doc_id])
        for doc_id in shingles
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate chained, clustered and templated near-duplicates, plus exact copies and unrelated texts."""
    rng = random.Random(seed)
    chain = [generate_words(rng, 90)]
    for _ in range(110):
        chain.append(chain[-1][3:] + generate_words(rng, 3))
    cluster_centre = generate_words(rng, 120)
    long_text = generate_words(rng, 20_000)
    texts = chain + [edited(rng, cluster_centre, rng.randrange(7)) for _ in range(60)]
    texts += [long_text, edited(rng, long_text, 30)] + [
        generate_words(rng, n) for n in range(1, 20)
    ]
    for template in (generate_words(rng, 12), generate_words(rng, 80)):
        texts += [[*template[:6], f"id{rng.random()}", *template[6:]] for _ in range(5)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    texts += [text and text.upper() for text in rng.sample(texts, 10)] + rng.sample(
        texts, 30
    )
    return list(zip(rng.sample(range(-99, 999), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, sizes", [(3, 90, {"leaf_size": 12, "part_size": 16}), (5, 80, {})]
)
def test_clusters_and_link_counts_match_brute_force(spark, width, percent, sizes):
    rows = generate_near_duplicates(seed=percent)
    result = jaccard.similarity_classes(
        make_documents_df(spark, rows), width, percent, **sizes
    )
    assert collect_sorted_rows(result) == brute_force_jaccard_clusters(
        rows, width, percent
    )


def test_pivot_partitioning_splits_oversized_region_without_losing_matches(
    spark, monkeypatch
):
    def assign_single_region(sets, min_percent):
        return sets.select(
            F.lit("all").alias("region"),
            "doc_id",
            "n_shingles",
            F.lit(0.0).alias("distance"),
            F.array().cast("array<long>").alias("earlier_pivots"),
            F.lit(0).cast("long").alias("guest_levels"),
        )

    monkeypatch.setattr(jaccard, "_first_regions", assign_single_region)
    # Sliding windows over one text vary along one dimension, so regions can be split recursively.
    starts = random.Random(3).sample(range(500), 300)
    rows = [
        (start * 7 % 500, " ".join(map(str, range(start, start + 400))))
        for start in starts
    ]
    leaf_dfs = []
    original_leaf_regions = jaccard._leaf_regions

    def spy_leaf_regions(*args):
        leaf_dfs.append(original_leaf_regions(*args))
        return leaf_dfs[-1]

    monkeypatch.setattr(jaccard, "_leaf_regions", spy_leaf_regions)

    result = jaccard.similarity_classes(
        make_documents_df(spark, rows), 1, 99, leaf_size=8
    )

    assert collect_sorted_rows(result) == brute_force_jaccard_clusters(rows, 1, 99)
    assignments = collect_sorted_rows(leaf_dfs[0], "region", "guest_levels")
    assert max(region.count("/") for region, _ in assignments) >= 2
    assert any(guest_levels for _, guest_levels in assignments)


@pytest.fixture
def tile_plans(monkeypatch) -> list:
    """Capture the tile assignments of each similarity join run during the test."""
    plans, original_tiles = [], jaccard._tiles

    def spy_tiles(*args):
        plans.append(original_tiles(*args))
        return plans[-1]

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    return plans


def make_text_variants(edit_counts: list[int]) -> list[tuple]:
    """Build variants of a text of 100 distinct words, replacing the given number of words in each."""
    rng, texts = random.Random(5), []
    for i, n_edits in enumerate(edit_counts):
        edit_positions = rng.sample(range(100), n_edits)
        texts.append(
            " ".join(
                f"new{i}.{n}" if n in edit_positions else f"w{n}" for n in range(100)
            )
        )
    texts += rng.sample(texts, 20)
    return list(zip(rng.sample(range(-99, 999), len(texts)), texts))


def test_dense_cluster_is_compared_only_with_outliers(spark, tile_plans):
    # Two variants with five edits each always match. One with seven to twelve may or may not.
    rows = make_text_variants([1, 2, 3, 4, 5] * 60 + [7, 8, 9, 10, 11, 12])

    result = jaccard.similarity_classes(
        make_documents_df(spark, rows), 1, 80, part_size=10
    )

    assert collect_sorted_rows(result) == brute_force_jaccard_clusters(rows, 1, 80)
    # The outliers fit into one part, and every tile has that part on one side.
    assert collect_sorted_rows(tile_plans[0].select("low_part").distinct()) == [(0,)]


def test_variants_matching_original_skip_tiles_when_link_counts_are_disabled(
    spark, tile_plans
):
    # A variant with eleven edits still matches the original, but rarely another variant.
    rows = make_text_variants([0] + [9, 10, 11] * 60)

    docs = make_documents_df(spark, rows)
    result = jaccard.similarity_classes(docs, 1, 80, count_links=False, part_size=10)

    assert collect_sorted_rows(result) == [
        row[:3] for row in brute_force_jaccard_clusters(rows, 1, 80)
    ]
    assert tile_plans[0].isEmpty()


def test_superset_document_is_not_replicated_to_regions_of_its_subsets(
    spark, tile_plans
):
    rng = random.Random(4)
    texts = [generate_words(rng, 40, vocabulary=10**6) for _ in range(300)]
    texts += [[*words, "more"] for words in texts[:10]]
    all_words = [word for words in texts for word in words]
    rows = list(
        enumerate(
            map(" ".join, [all_words, *texts, all_words[:2_000] + all_words[2_040:]])
        )
    )

    result = collect_sorted_rows(
        jaccard.similarity_classes(make_documents_df(spark, rows), 3, 90)
    )

    assert result == brute_force_jaccard_clusters(rows, 3, 90)
    # Each shingle set with a match is assigned to exactly one tile; unmatched sets get none.
    assert collect_sorted_rows(tile_plans[0], "doc_id") == [
        (row[0],) for row in result if row[3]
    ]


def test_finds_matches_across_size_band_boundaries(spark):
    # Each text is a prefix of the next, with lengths chosen to fall on either side of the threshold.
    sizes = [*range(1, 60), 66, 73, 81, 90, 100, 112, 124, 137]
    rows = [(size * 37 % 139, " ".join(map(str, range(size)))) for size in sizes]
    result = jaccard.similarity_classes(make_documents_df(spark, rows), 1, 90)
    assert collect_sorted_rows(result) == brute_force_jaccard_clusters(rows, 1, 90)


def test_pivot_distance_prunes_candidates_sharing_only_a_passage(spark, tile_plans):
    def make_text(prefix: str, n_shared: int) -> str:
        return " ".join(
            f"shared{n}" if n < n_shared else f"{prefix}{n}" for n in range(100)
        )

    # The filler texts raise the frequency of the other words, so the shared words are the rarest.
    rows = [
        (1, make_text("a", 60)),
        (2, make_text("b", 60)),
        (3, make_text("c", 30)),
        (4, make_text("c", 29)),
    ]
    filler = " ".join(make_text(prefix, 0) for prefix in "abc")
    rows += [(doc_id, filler) for doc_id in range(10, 20)]

    result = jaccard.similarity_classes(make_documents_df(spark, rows), 1, 90)

    assert collect_sorted_rows(result) == brute_force_jaccard_clusters(rows, 1, 90)
    assert {doc_id for doc_id, in collect_sorted_rows(tile_plans[0], "doc_id")} == {
        3,
        4,
    }


def test_clusters_without_link_counts_match_brute_force(spark):
    rows = generate_near_duplicates(seed=7)
    result = jaccard.similarity_classes(
        make_documents_df(spark, rows), count_links=False, part_size=4
    )
    assert collect_sorted_rows(result) == [
        row[:3] for row in brute_force_jaccard_clusters(rows, 5, 80)
    ]


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(5, " ".join(words)), (3, " ".join(words[:9])), (4, " ".join(words[2:]))]
    rows += [rows[0], (4, "zzz"), (None, rows[0][1])]
    result = jaccard.similarity_classes(
        make_documents_df(spark, rows), shingle_words=1, min_percent=90
    )
    assert collect_sorted_rows(result) == [(3, 9, 3, 1), (4, 8, 4, 0), (5, 10, 3, 1)]


def test_empty_table(spark):
    assert jaccard.similarity_classes(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, small_corpus_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{small_corpus_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        jaccard.jaccard_join(spark, small_corpus_dir)
    ) == brute_force_jaccard_clusters(rows, 3, 90)
