import math
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import quality
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df, edited, generate_words


def extract_byte_ngrams(text: str, order: int) -> list[bytes]:
    words = text.encode().split(b" ")
    prefixed_words = [
        (b"\xfd" if word == prev else b" ") + word
        for prev, word in zip(words, words[1:])
    ]
    data = (
        b"\xff" * (order - 1)
        + re.sub(b"[0-9]", b"0", words[0] + b"".join(prefixed_words))
        + b"\xfe"
    )
    return [data[start : start + order] for start in range(len(data) - order + 1)]


def fit_reference_kneser_ney(texts: list[str], order: int):
    """Fit a recursive modified Kneser-Ney model and return a function for P(last byte | context)."""
    counts = {
        order: Counter(
            ngram for text in texts for ngram in extract_byte_ngrams(text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        for k in (1, 2, 3):
            scale = count_of_counts[1] / max(
                count_of_counts[1] + 2 * count_of_counts[2], 1
            )
            estimate = (
                count_of_counts[k]
                and k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
            )
            discounts[length, k] = estimate if 0 < estimate < k else k / 2
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        if ngram[:-1] not in counts_by_context:
            return backoff_prob
        count = counts[len(ngram)][ngram]
        context_counts = counts_by_context[ngram[:-1]]
        backoff_mass = sum(discounts[len(ngram), min(c, 3)] for c in context_counts)
        discounted_count = count - discounts.get((len(ngram), min(count, 3)), 0)
        return (discounted_count + backoff_mass * backoff_prob) / sum(context_counts)

    return probability


@pytest.mark.parametrize("order", [4, 7])
def test_perplexity_matches_reference_kneser_ney(spark, order):
    rng = random.Random(order)
    training_texts = {
        lang: [" ".join(generate_words(rng, 60, vocab_size)) for _ in range(5)]
        for lang, vocab_size in [("a", 9), ("b", 900)]
    }
    training_rows = [
        (99, text, lang) for lang, texts in training_texts.items() for text in texts
    ]
    texts = [
        " ".join(generate_words(rng, 40, 50)),
        "x",
        "漢 漢 漢 \0",
        training_texts["a"][0],
    ]
    rows = [(n, texts[n % 4], "abc"[n // 4]) for n in range(12)]

    docs = make_documents_df(spark, rows + training_rows, "lang string")
    scored_df = quality.score_perplexity(
        docs, docs.filter(F.col("doc_id") == 99), order
    )

    expected = []
    probability = fit_reference_kneser_ney(
        training_texts["a"] + training_texts["b"], order
    )
    for _, text, _ in rows:
        ngrams = extract_byte_ngrams(text, order)
        expected.append(
            math.exp(
                -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)
            )
        )
        continuations = [ngrams[-1][:-1] + bytes([byte]) for byte in range(255)]
        assert sum(map(probability, continuations)) == pytest.approx(1)
    perplexities = [
        row[1] for row in collect_sorted_rows(scored_df, "doc_id", "perplexity")
    ]
    assert perplexities[: len(rows)] == pytest.approx(expected)


def test_predicts_held_out_labels(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labelled_df = docs.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    is_held_out = F.xxhash64("text") % 2 == 0
    training_df = labelled_df.filter(~is_held_out & (F.col("quality") == 1))

    predictions = quality.classify_quality(docs, training_df).join(
        labelled_df.filter(is_held_out), "doc_id"
    )

    keep_rate = dict(
        collect_sorted_rows(
            predictions.groupBy("quality").agg(F.avg(F.col("keep").cast("int")))
        )
    )
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.1


@pytest.mark.parametrize("pooled", [False, True])
def test_classifies_edge_cases_and_many_low_quality_duplicates(spark, pooled):
    rng = random.Random(1)
    clean = [(n, " ".join(generate_words(rng, 300, 60)), "en") for n in range(30)]
    clean += [
        clean[0],
        (None, clean[1][1], "en"),
        (30, " ".join(generate_words(rng, 400_000, 60)), "en"),
    ]
    other_languages = [
        (40, "no language", None),
        (41, "unseen ###", "xx"),
        (42, "language", "xx"),
    ]
    low_quality = [(50, None, "en"), (51, "", None), (52, None, "yy")]
    low_quality += [(100 + n, "$$$ ### !!!", "en") for n in range(40)]
    docs = make_documents_df(
        spark, clean + other_languages + low_quality, "lang string"
    )

    predictions = quality.classify_quality(
        docs, docs.filter(F.col("doc_id") < 15), 4, 2.0, pooled
    )

    assert Counter(collect_sorted_rows(predictions, "doc_id", "keep")) == Counter(
        [(row[0], True) for row in clean]
        + [(row[0], not pooled) for row in other_languages]
        + [(row[0], False) for row in low_quality]
    )


def test_job_matches_reference_model_and_median_thresholds(spark, tmp_path):
    rng = random.Random(2)
    vocab_sizes = {"en": 20, "de": 90}
    langs = [*vocab_sizes] * 15
    rows = [
        (n, " ".join(generate_words(rng, 80, vocab_sizes[lang])), lang)
        for n, lang in enumerate(langs)
    ]
    # Synthetic low-quality texts, which account for most rows with a null language.
    low_quality = ["".join(rng.choices("#$%&qxz ", k=200)) for _ in range(9)]
    rows += [(30 + n, text, None if n else "en") for n, text in enumerate(low_quality)]
    rows += [(40, rows[0][1], None), *[(41 + n, rows[2][1], "en") for n in range(9)]]
    make_documents_df(spark, rows, "lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(n, int(n < 12)) for n in (*range(12), 30)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    probability = fit_reference_kneser_ney([text for _, text, _ in rows[:12]], 4)
    cross_entropy = {
        text: -statistics.fmean(
            math.log(probability(ngram)) for ngram in extract_byte_ngrams(text, 4)
        )
        for _, text, _ in rows
    }

    def compute_threshold(*langs: str) -> float:
        texts = {row[1:] for row in rows if row[2] in langs}
        return 2 * math.exp(
            statistics.median(round(cross_entropy[text], 3) for text, _ in texts)
        )

    thresholds = {
        "en": compute_threshold("en"),
        "de": compute_threshold("de"),
        None: compute_threshold("en", "de"),
    }
    result = collect_sorted_rows(quality.quality_scores(spark, str(tmp_path)))
    for (_, text, lang), (_, _, *metrics, keep) in zip(rows, result, strict=True):
        assert metrics == pytest.approx(
            [math.exp(cross_entropy[text]), thresholds[lang]]
        )
        assert keep == (text not in low_quality)


@pytest.mark.parametrize("copied", ["junk", "trusted"])
def test_rejects_low_quality_text_when_a_third_of_rows_are_near_duplicates(
    spark, copied
):
    rng = random.Random(1)
    # Synthetic test data: a repetitive boilerplate notice, and prose corrupted with symbols.
    notice = "all rights reserved by the publisher".split() * 50
    clean = [notice] + [generate_words(rng, 300, 60) for _ in range(53)]
    low_quality = [generate_words(rng, 300, 60) for _ in range(6)]
    for words in low_quality:
        words[::4] = rng.choices("#$%&", k=75)
    original, target_group = (
        (low_quality[0], low_quality) if copied == "junk" else (notice, clean)
    )
    target_group.extend(edited(rng, original, 5) for _ in range(30))
    rows = [(n, " ".join(words), "en") for n, words in enumerate(clean + low_quality)]
    docs = make_documents_df(spark, rows, "lang string")

    predictions = quality.classify_quality(docs, docs.filter(F.col("doc_id") < 20))

    assert collect_sorted_rows(predictions, "doc_id", "keep") == [
        (n, n < len(clean)) for n in range(90)
    ]


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    untrained_result = quality.classify_quality(
        make_documents_df(spark, [(1, "#", "en")], "lang string"), empty_df
    )
    assert collect_sorted_rows(untrained_result, "perplexity", "keep") == [
        (pytest.approx(255), True)
    ]
    assert quality.classify_quality(empty_df, empty_df).collect() == []
