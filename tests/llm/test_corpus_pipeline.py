import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df, edited, generate_words


def write_corpus(
    spark, data_dir, rows: list[tuple], benchmark_items: list[tuple]
) -> str:
    docs = make_documents_df(spark, rows, "lang string, source string, n_chars long")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(
        [(row[0], 1) for row in rows[:10]], "doc_id long, quality int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_rows(
    spark, tmp_path, output_dir
):
    rng = random.Random(1)
    words_by_id = {doc_id: generate_words(rng, 400, 80) for doc_id in range(20)}
    passage = generate_words(rng, 30, 80)
    # Fake credential generated for this test.
    secret = sha256(b"made up").hexdigest()[:24]
    words_by_id |= {
        20: generate_words(rng, 50_000, 80),
        21: [*generate_words(rng, 900, 80), f"token={secret}"],
        30: ["$$$", "###"] * 50,
        31: [],
        40: words_by_id[3],
        41: edited(rng, words_by_id[4], 3),
        50: generate_words(rng, 200, 80) + passage,
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    edge_case_rows = [
        (None, "no id", None, None, None),
        rows[0],
        (32, None, "en", "web", None),
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows + edge_case_rows, [(1, " ".join(passage))]
    )

    result = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        docs.columns == corpus_pipeline.DOCUMENT_COLUMNS for docs in stage_dfs[:-1]
    )
    ids = [
        [doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")]
        for docs in stage_dfs
    ]
    assert ids[0] == [None, 0, *range(22), 40, 41, 50]
    assert ids[1] == [None, *range(22), 50]
    assert ids[2] == ids[3] == ids[4] == [None, *range(22)]
    masked = texts[21].replace(secret, "<SECRET>")
    assert collect_sorted_rows(stage_dfs[3]) == [
        edge_case_rows[0],
        *rows[:21],
        (21, masked, "en", "web", len(masked)),
    ]
    assert all(
        n_tokens > 0 and round_trips
        for n_tokens, round_trips in collect_sorted_rows(
            result, "n_tokens", "round_trips"
        )
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = write_corpus(spark, tmp_path, [(1, "text", "en", "web", 4)], [])
    calls, failing_stages = [], {"c"}

    def make_stage(name: str):
        def append_name(spark, docs, sf_dir):
            calls.append(name)
            if name in failing_stages:
                docs.write.mode("overwrite").parquet(f"{output_dir}/{name}")
                raise InterruptedError
            return docs.withColumn("text", F.concat("text", F.lit(name)))

        return name, append_name

    def run_pipeline() -> tuple[list, str]:
        calls.clear()
        return collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir, output_dir), "text"
        ), "".join(calls)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage(name) for name in "abcde"]
    )
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing_stages.clear()

    assert run_pipeline() == ([("textabcde",)], "cde")
    assert run_pipeline() == ([("textabcde",)], "")
    new_labels = spark.createDataFrame([(2, 1)], "doc_id long, quality int")
    new_labels.write.mode("append").parquet(f"{data_dir}/labels.parquet")
    assert run_pipeline() == ([("textabcde",)], "abcde")


def test_does_not_overwrite_unrelated_directory(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    (tmp_path / "quality").mkdir()
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, data_dir)


# Document IDs that each stage is expected to return in the test below.
RETAINED_IDS = {
    "quality": [None, 1, 1, 2, 3],
    "near_duplicates": [None, 1, 2, 3, 4, 5],
    "decontamination": [None, 1, 1, 2, 3, 4, 5],
    "secrets": [None, 1, 1, 2, 3, 4, 5],
    "tokens": [None, 1, 1, 2, 3, 4, 5],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=list(RETAINED_IDS))
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, name, stage
):
    rng = random.Random(2)
    short_text, other_text, long_text = (
        " ".join(generate_words(rng, n_words, 80)) for n_words in (300, 300, 60_000)
    )
    rows = [(1, short_text, "en", "web", 1)] * 2 + [
        (2, long_text, "en", None, None),
        (3, other_text, None, "", 0),
    ]
    rows += [
        (4, None, None, None, None),
        (5, "", "en", "web", 0),
        (None, other_text, "en", "web", 2),
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(1, "a question"), (2, None), (3, "")]
    )

    result = stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)

    retained_rows = collect_sorted_rows(result, *corpus_pipeline.DOCUMENT_COLUMNS)
    assert [row[0] for row in retained_rows] == RETAINED_IDS[name] and Counter(
        retained_rows
    ) <= Counter(rows)
    if name == "tokens":
        for text, n_tokens, round_trips in collect_sorted_rows(
            result, "text", "n_tokens", "round_trips"
        ):
            assert round_trips and (n_tokens > 0) == bool(text)
