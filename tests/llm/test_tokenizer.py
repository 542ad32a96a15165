import base64
import random
from hashlib import sha256
from unicodedata import category

import pytest
import tiktoken

from ebbtide.llm import tokenizer
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module")
def vocabulary() -> tokenizer.Vocabulary:
    return tokenizer.load_vocabulary()


def build_tiktoken_encoding(vocabulary: tokenizer.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "expected",
        pat_str=tokenizer.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def assert_matches_tiktoken(spark, texts: list[str | None], vocabulary) -> None:
    encoded_df = tokenizer.encode_texts(
        make_documents_df(spark, list(enumerate(texts))), vocabulary
    )
    result = collect_sorted_rows(
        tokenizer.decode_tokens(encoded_df, vocabulary),
        "doc_id",
        "token_ids",
        "decoded",
    )
    reference_encoding = build_tiktoken_encoding(vocabulary)
    assert len(result) == len(texts)
    for (_, token_ids, decoded), text in zip(result, texts):
        ids_match = token_ids == reference_encoding.encode_ordinary(text or "")
        assert ids_match and decoded == (text or "").encode(), ascii(text)[:200]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    alphabet = " \t\n\r\x1c\x85\xa0 'sStdeé漢字ع٣²Ⅷ1.!-_🙂́﻿\0"
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> it's I'LL  they've\n\n\n x"]
    texts += ["a" * 20_001, " " * 3_000 + "b"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(200)]
    texts += [
        "".join(rng.choices("etaoin", k=length))
        for length in (4, 5, 511, 512, 513, 9_000)
    ]
    assert_matches_tiktoken(spark, texts, vocabulary)


def test_tokenization_matches_tiktoken_for_assigned_unicode_characters(
    spark, vocabulary
):
    characters = [
        c for c in map(chr, range(0xF0000)) if category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "'s".join(characters[start : start + 64])
        for start in range(0, len(characters), 63)
    ]
    assert_matches_tiktoken(spark, texts, vocabulary)


def test_supports_ranks_not_in_merge_order(spark, tmp_path):
    rng = random.Random(2)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randrange(2, 6))) for _ in range(90)}
    )
    rng.shuffle(merged_tokens)
    tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
    lines = [
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    ]
    (tmp_path / "ranks.tiktoken").write_bytes(b"\n".join(lines))

    texts = [
        "".join(rng.choices("aabc", k=length))
        for length in [*range(60), 600, 700, 3_000]
    ]
    texts += [token.decode() for token in merged_tokens]
    shuffled_vocabulary = tokenizer.load_vocabulary(str(tmp_path / "ranks.tiktoken"))
    assert_matches_tiktoken(spark, texts, shuffled_vocabulary)


def test_null_and_unknown_ids_decode_to_null(spark, vocabulary):
    valid_id = int(vocabulary.byte_ids[ord("a")])
    rows = [
        (1, None),
        (2, []),
        (3, [valid_id, None]),
        (4, [-1]),
        (5, [10**6]),
        (6, [valid_id]),
    ]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded = collect_sorted_rows(
        tokenizer.decode_tokens(encoded_df, vocabulary), "doc_id", "decoded"
    )
    assert [value for _, value in decoded] == [None, b"", None, None, None, b"a"]


def test_handles_empty_table_and_empty_texts(spark, vocabulary):
    assert_matches_tiktoken(spark, [], vocabulary)
    assert_matches_tiktoken(spark, [None, ""], vocabulary)


def test_round_trip_job_matches_tiktoken_on_sample_corpus(
    spark, small_corpus_dir, vocabulary
):
    docs_df = spark.read.parquet(f"{small_corpus_dir}/documents.parquet")
    reference_encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text"):
        ids = reference_encoding.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(tokenizer.bpe_round_trip(spark, small_corpus_dir))
        == expected
    )


def test_encode_and_verify_returns_same_ids_in_single_udf_pass(spark):
    docs_df = make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    vocabulary = tokenizer.load_vocabulary()

    verified_df = tokenizer.encode_and_verify(docs_df, vocabulary)

    encoded_rows = collect_sorted_rows(
        tokenizer.encode_texts(docs_df, vocabulary), "doc_id", "token_ids"
    )
    assert collect_sorted_rows(verified_df, "doc_id", "token_ids", "round_trips") == [
        (*r, True) for r in encoded_rows
    ]
    assert (
        verified_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    # This split pattern drops spaces and preserves every other character.
    lossy_df = tokenizer.encode_and_verify(docs_df, vocabulary, "[^ ]+")
    for text, round_trips in collect_sorted_rows(lossy_df, "text", "round_trips"):
        assert round_trips == (" " not in (text or ""))
