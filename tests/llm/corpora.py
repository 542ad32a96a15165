"""Synthetic test documents: random text, near-duplicates and edge-case rows."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "shard bucket count gram words row n_words region root start end kind part".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ü ß 漢字 🙂",
    "a\0b \0 c",
    "x",
    "ONE one One",
]


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 400
) -> list[str]:
    """Generate random words of varying length, some with non-ASCII characters."""
    word_ids = [rng.randrange(vocabulary) for _ in range(n_words)]
    return [
        f"{'wörd'[: word_id % 5]}{word_id}{'ending' * (word_id % 7 // 5)}"
        for word_id in word_ids
    ]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary=6
        )
    return words


def generate_overlapping_rows(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate rows with shared passages of varying length, duplicate or null ids and periodic text."""
    rng = random.Random(seed)
    passages = [generate_words(rng, length) for length in (5, 12, 49, 50, 51, 130)]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 400,
        "la " * 60,
        "ab" * 900,
        "ab" * 30 + "\0" * 70,
        "\0" * 55,
    ]
    texts += [
        " ".join(passages[-1] * 2),
        " ".join(generate_words(rng, 30_000) + passages[-1]),
    ]
    for _ in range(70):
        parts = [edited(rng, rng.choice(passages), rng.randrange(3)) for _ in range(2)]
        words = (
            generate_words(rng, rng.randrange(4))
            + parts[0]
            + generate_words(rng, rng.randrange(60))
            + parts[1]
        )
        texts.append(rng.choice([" ", " ", "\n", " \t"]).join(words))
    texts += rng.sample(texts, 10)
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[20],
        (rows[21][0], texts[22]),
        (None, texts[23]),
        (2**62, texts[24]),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_columns`` and name-collision columns."""
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, {extra_columns}".rstrip(", ")
    )
    return docs.coalesce(2).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )
