import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from ebbtide.llm import arrays, fingerprints
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, edited, generate_words


def fingerprint_byte_by_byte(text: str | None) -> str:
    data = (text or "").encode()
    counts = [0] * 128
    for start in range(len(data)):
        window = data[start : start + 5].ljust(5, b"\xff")
        for offsets in combinations(range(1, 5), 2):
            triplet = sum(
                window[offset] << 8 * (4 - offset) for offset in (0, *offsets)
            )
            counts[triplet * arrays.MIX_MULTIPLIER_1 % 2**64 >> 57] += 1
    quartiles = [sorted(counts)[index] for index in (31, 63, 95)]
    body = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    ratios = [15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    return f"{int(math.log(1 + len(data), 1.1)):02x}{ratios[0]:x}{ratios[1]:x}{int(body, 4):064x}"


def reference_fingerprint_distance(left: str, right: str) -> int:
    distance = 0
    for field in (slice(0, 2), slice(2, 3), slice(3, 4)):
        delta = abs(int(left[field], 16) - int(right[field], 16))
        distance += delta and 1 + 6 * (delta - 1)
    for shift in range(0, 256, 2):
        distance += [0, 1, 2, 6][
            abs((int(left, 16) >> shift & 3) - (int(right, 16) >> shift & 3))
        ]
    return min(distance, 300)


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(rng, n_words)) for n_words in (2, 30, 400, 12_000, 9)
    ]
    rows = [(None, "no id"), *enumerate(texts)]
    result = fingerprints.fingerprint_texts(make_documents_df(spark, rows))
    expected = [(doc_id, fingerprint_byte_by_byte(text)) for doc_id, text in rows]
    assert collect_sorted_rows(result, "doc_id", "fingerprint") == expected
    assert fingerprints.fingerprint_texts(make_documents_df(spark, [])).collect() == []


def test_distance_is_bounded_symmetric_and_increases_with_edits(spark):
    rng = random.Random(2)
    words = generate_words(rng, 300)
    texts = [" ".join(edited(rng, words, n_edits)) for n_edits in (0, 3, 150)]
    digests = [
        fingerprint_byte_by_byte(text) for text in [*texts, "".join(words)[::-1], ""]
    ]
    pairs = [(left, right) for left in digests for right in digests]
    pairs_df = spark.createDataFrame([*pairs, (None, digests[0])], "a string, b string")

    scores = pairs_df.select(
        fingerprints.fingerprint_distance(F.col("a"), F.col("b")),
        fingerprints.fingerprint_similarity(F.col("a"), F.col("b")),
    ).collect()

    assert [row[0] for row in scores] == [
        *(reference_fingerprint_distance(*p) for p in pairs),
        None,
    ]
    identical, few_edits, many_edits, unrelated, empty = (row[1] for row in scores[:5])
    assert 1 == identical > few_edits > many_edits > unrelated >= empty == 0
