from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import compression
from tests.helpers import collect_sorted_rows
from tests.llm.embeddings import (
    make_embeddings_df,
    generate_edge_case_vectors,
    quantize_vectors,
)


def reference_product_quantization(
    quantized_rows: list[tuple], n_parts: int, n_entries: int, n_rounds: int
) -> tuple:
    """Compute the codebooks and each row's (id, code, error) in pure Python."""
    quantized_rows = sorted(
        quantized_rows, key=lambda row: (row[0] is None, row[0], row[1])
    )
    subvector_dim = len(quantized_rows[0][1]) // n_parts

    def find_nearest_entry(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(subvector, entry)) for entry in codebook
        ]
        return distances.index(min(distances)), min(distances)

    codebooks, assignments = [], []
    for offset in range(0, n_parts * subvector_dim, subvector_dim):
        subvectors = [row[1][offset : offset + subvector_dim] for row in quantized_rows]
        codebook = subvectors[:n_entries]
        for _ in range(n_rounds):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_entry(subvector, codebook)[0]].append(subvector)
            for index, members in clusters.items():
                codebook[index] = [
                    sum(components) // len(members) for components in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_entry(subvector, codebook) for subvector in subvectors]
        )
    encoded = [
        (
            row[0],
            bytes(index for index, _ in row_assignments),
            sum(error for _, error in row_assignments),
        )
        for row, row_assignments in zip(quantized_rows, zip(*assignments))
    ]
    return codebooks, encoded


@pytest.mark.parametrize("n_rounds, step", [(0, 0.125), (4, 0.125), (2, 2.0**17)])
def test_salted_codebook_training_matches_reference(spark, n_rounds, step):
    rows = generate_edge_case_vectors(seed=1, n_rows=300, n_dims=7, step=step)
    rows += [rows[1], (rows[2][0], rows[4][1]), (None, rows[5][1])]
    embeddings = make_embeddings_df(spark, rows)

    codebooks = compression.train_codebooks(embeddings, 3, 5, n_rounds, task_cells=400)
    encoded = compression.encode_vectors(embeddings, codebooks)

    entries, expected = reference_product_quantization(
        quantize_vectors(rows, 256, 9), 3, 5, n_rounds
    )
    assert codebooks.entries.tolist() == entries
    assert Counter(collect_sorted_rows(encoded, "vec_id", "code", "error")) == Counter(
        expected
    )
    assert encoded.columns == embeddings.columns


def test_only_reassigned_subvectors_change_partition(spark, monkeypatch):
    layouts = []
    original_update = compression._updated_entries

    def record_layout_and_update(assignments, entries):
        rows = collect_sorted_rows(
            assignments.select(
                F.spark_partition_id(), *compression.PARTITION_KEYS, "members"
            )
        )
        key_placements = {row[:4] for row in rows}
        assert len(key_placements) == len(
            {placement[1:] for placement in key_placements}
        )
        subvector_rows = [
            (*row[:4], *subvector)
            for row in rows
            for subvector in np.reshape(row[4], (-1, 4))
        ]
        layouts.append(Counter(subvector_rows))
        return original_update(assignments, entries)

    monkeypatch.setattr(compression, "_updated_entries", record_layout_and_update)
    embeddings = make_embeddings_df(
        spark, generate_edge_case_vectors(seed=2, n_rows=600, n_dims=8)
    )
    compression.train_codebooks(embeddings, 2, 6, n_rounds=2, task_cells=1_000)

    before, after = layouts
    assert len({salt for _, _, _, salt, *_ in before}) > 1
    removed, added = before - after, after - before
    assert 0 < removed.total() == added.total() < before.total() / 2
    old_entries = {
        (position, *subvector): entry for _, position, entry, _, *subvector in removed
    }
    assert all(
        old_entries[position, *subvector] != entry
        for _, position, entry, _, *subvector in added
    )


def test_vectors_matching_codebook_entries_round_trip(spark, output_dir):
    rows = [(1, [0.5, -0.25, 1.0, 0.0]), (2, [-1.0, 0.75, 0.0, 0.125])]
    compression.compress_vectors(make_embeddings_df(spark, rows), output_dir, n_parts=2)
    codebooks = compression.load_codebooks(spark, output_dir)
    encoded = spark.read.parquet(f"{output_dir}/codes").select(
        "vec_id", "code", "error"
    )
    null_codes = spark.createDataFrame([(3, None, None)], encoded.schema)

    *decoded, null_row = collect_sorted_rows(
        compression.decode_vectors(encoded.union(null_codes), codebooks)
    )

    assert [row[1:3] for row in decoded] == [(b"\0\0", 0), (b"\1\1", 0)] and null_row[
        3
    ] is None
    assert np.allclose(
        [row[3] for row in decoded], [row[1] for row in rows], atol=1 / 256
    )
    with pytest.raises(ValueError, match="shorter"):
        compression.encode_vectors(
            make_embeddings_df(spark, [(1, [0.0] * 5)]), codebooks
        )


def test_job_sums_errors_by_label_including_null_group(spark, tmp_path):
    rows = [
        (*row, [None, 1, 1, 2][n % 4])
        for n, row in enumerate(generate_edge_case_vectors(3, 150, 32))
    ]
    make_embeddings_df(spark, rows, "label int").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    result = compression.vector_codes(spark, str(tmp_path))

    entries, encoded = reference_product_quantization(
        quantize_vectors(rows, 256, 32), 16, 64, 2
    )
    digest = sha256(",".join(map(str, np.ravel(entries))).encode()).hexdigest()
    labels = {vec_id: label for vec_id, _, label in rows}
    error_by_label = Counter()
    for vec_id, _, error in encoded:
        error_by_label[labels[vec_id]] += error
    assert error_by_label[None] > 0
    assert collect_sorted_rows(result) == [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in encoded
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_job_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    make_embeddings_df(spark, rows, "label int").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert compression.vector_codes(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_on_sample_embeddings(spark, small_corpus_dir):
    embeddings = spark.read.parquet(f"{small_corpus_dir}/embeddings.parquet")
    quantized_rows = quantize_vectors(
        collect_sorted_rows(embeddings, "vec_id", "embedding"), 256, 64
    )
    result = compression.vector_codes(spark, small_corpus_dir)
    _, encoded = reference_product_quantization(quantized_rows, 16, 64, 2)
    assert collect_sorted_rows(result, "vec_id", "code", "error") == [
        (vec_id, code.hex(), error) for vec_id, code, error in encoded
    ]
