"""Turn raw documents into token ids for training: filter, deduplicate, clean, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage
writes Parquet that the next stage reads. All stages but the last return only the ``documents``
columns. Texts are never truncated, and empty input produces empty output.

Rerunning an interrupted job with the same directories resumes from the first incomplete stage.
If any input file has changed in the meantime, all stages run again.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.credentials import find_secrets, redact_secrets
from ebbtide.llm.decontamination import drop_contaminated
from ebbtide.llm.jaccard import similarity_classes
from ebbtide.llm.quality import classify_quality
from ebbtide.llm.stages import hash_file_metadata, run_stages
from ebbtide.llm.tokenizer import encode_and_verify, load_vocabulary
from ebbtide.sources.storage import new_output_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
INPUT_TABLES = ["documents", "labels", "benchmark"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and high-perplexity texts, scored by a model of those labelled high quality.

    If any row is rejected, all rows with its id are dropped. Rows with a null id are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    positive_labels = labels.filter(F.col("quality") == 1)
    rejected_docs = classify_quality(docs, positive_labels).filter(~F.col("keep"))
    return docs.join(rejected_docs, "doc_id", "left_anti")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity of five-word shingles; keep each cluster's lowest id.

    Rows that share an id are deduplicated to the first in text order. Rows with a null id or no
    words are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    clusters = similarity_classes(
        docs, shingle_words=5, min_percent=80, count_links=False
    )
    duplicates = clusters.filter(F.col("doc_id") != F.col("component_id"))
    id_window = Window.partitionBy("doc_id").orderBy(
        *map(F.asc_nulls_last, DOCUMENT_COLUMNS[1:])
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .join(duplicates, "doc_id", "left_anti")
        .withColumn("place", F.row_number().over(id_window))
        .filter(F.col("place") == 1)
        .drop("place")
        .unionByName(docs.filter(F.col("doc_id").isNull()))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which benchmark passages make up at least 5% of the words.

    Each row is evaluated independently, regardless of its id. Null and empty texts are kept.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Rows without secrets are unchanged, including their nulls.
    """
    redacted = redact_secrets(find_secrets(docs.select(DOCUMENT_COLUMNS)))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    No rows are dropped. A null or empty text has no tokens.
    """
    encoded = encode_and_verify(docs.select(DOCUMENT_COLUMNS), load_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(*DOCUMENT_COLUMNS, "token_ids", n_tokens, "round_trips")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run incomplete stages, write each to a directory named after it, and return the result."""
    output_dir = output_dir or new_output_dir(spark, "corpus")
    input_hash = hash_file_metadata(
        spark, [f"{sf_dir}/{table}.parquet" for table in INPUT_TABLES]
    )
    input_fingerprint = f"{input_hash} {os.environ.get('TOKENIZER_DIR')}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return run_stages(spark, STAGES, docs, sf_dir, output_dir, input_fingerprint)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    run(session, arguments.data_dir, arguments.output_dir)
