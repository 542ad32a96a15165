import pytest
from pyspark.sql import functions as F

from ebbtide.llm import neighbours
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.llm.test_fingerprints import (
    reference_fingerprint_distance,
    fingerprint_byte_by_byte,
)

ROWS = [
    (n * n - 9, text)
    for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 3_000, *EDGE_CASE_TEXTS])
]
ROWS += [ROWS[3], (ROWS[4][0], "same id"), (None, "no id")]


@pytest.mark.parametrize("rows", [[], ROWS[:1], ROWS], ids=["none", "one", "odd"])
def test_compares_each_row_with_preceding_row_in_id_order(spark, monkeypatch, rows):
    monkeypatch.setattr(neighbours, "DOCUMENTS_PER_RANGE", 2)

    paired_df = neighbours.with_next_document(make_documents_df(spark, rows))
    result = neighbours.compare_edits(
        paired_df.withColumn("edited", F.left("text", F.lit(5)))
    )

    sorted_rows = sorted((doc_id is None, doc_id, text or "") for doc_id, text in rows)
    expected = []
    for (_, doc_id, text), (*_, neighbour_text) in zip(
        sorted_rows, sorted_rows[-1:] + sorted_rows
    ):
        digest, *other_digests = map(
            fingerprint_byte_by_byte, (text, text[:5], neighbour_text)
        )
        similarities = [
            1 - reference_fingerprint_distance(digest, other) / 300
            for other in other_digests
        ]
        expected.append((doc_id, text, neighbour_text, *similarities))
    actual = collect_sorted_rows(
        result, "doc_id", "text", "next_text", "near_edited", "near_next"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
