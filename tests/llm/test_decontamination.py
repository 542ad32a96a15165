import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import decontamination
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, edited, generate_words

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize_words(text: str | None) -> tuple:
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = set()
        item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids.update(map(str, matched_ids - {None}))
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        results.append(
            (doc_id, len(words), sorted(hits), sorted(item_ids), contaminated)
        )
    return results


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 4_000])
def test_hits_match_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in (1, 3, 12, 13, 14, 40)]
    items = [(7 + i, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        (100, items[-1][1]),
        items[1],
        (None, "lone item"),
        (1, None),
        (2, "?!"),
        (3, "É"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A lone, ITEM.",
        " ".join(generate_words(rng, 80_000) + passages[-1]),
    ]
    texts += [" ".join(["pad"] * n_words + passages[3]) for n_words in (247, 248)]
    for _ in range(60):
        words = generate_words(rng, rng.randrange(300)) + edited(
            rng, rng.choice(passages), rng.randrange(3)
        )
        texts.append(rng.choice([" ", "-", ".\n"]).join(words).title())
    rows = [(None, texts[-1]), *enumerate(texts), (len(texts) - 1, texts[-1])]

    result = decontamination.find_contamination(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )

    columns = ["doc_id", "n_words", "hit_words", "item_ids", "contaminated"]
    assert collect_sorted_rows(result, *columns) == brute_force_contamination(
        rows, items
    )


def test_hash_collision_is_not_a_match():
    original_index = decontamination._build_benchmark_index(
        pa.table({"phrase": ["red fox"], "item_id": ["1"]})
    )
    colliding_index = original_index._replace(phrases=pa.array([b"blue jay"]))
    for index, expected_hits in ((original_index, [1, 2]), (colliding_index, [])):
        result = decontamination._scan_block(pa.array(["the red fox"]), index)
        assert np.array_equal(result.field("hit_words").flatten(), expected_hits)


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = spark.createDataFrame([(1, "Red fox")], ITEM_SCHEMA)
    rows = [
        (1, "Thé RED, fox ran; red fox."),
        (2, None),
        (3, "red"),
        (4, "red fox" + " a" * 50),
    ]
    docs = make_documents_df(spark, rows)

    filtered_df = decontamination.drop_contaminated(docs, benchmark)
    redacted_df = decontamination.cut_benchmark_spans(docs, benchmark)

    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(docs)[1:]
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, "Thé  ran; ."),
        *rows[1:3],
        (4, " a" * 50),
    ]


def test_empty_tables(spark):
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    assert (
        decontamination.drop_contaminated(
            make_documents_df(spark, [(1, "a")]), empty_benchmark
        ).count()
        == 1
    )
    benchmark = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert (
        decontamination.find_contamination(
            make_documents_df(spark, []), benchmark
        ).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    items = collect_sorted_rows(spark.read.parquet(f"{sample_dir}/benchmark.parquet"))
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hits, ids, contaminated in brute_force_contamination(
            rows, items
        )
    ]
    assert (
        collect_sorted_rows(decontamination.benchmark_overlap(spark, sample_dir))
        == expected
    )
    assert any(row[-1] for row in expected)
