"""Compare each document with its neighbour by id, avoiding a single-partition sort."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.fingerprints import fingerprint_similarity, fingerprint_texts

DOCUMENTS_PER_RANGE = 64
MAX_RANGES = 200_000
MAX_DOC_ID = 2**63 - 1


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``fingerprint``, plus the neighbour's text and fingerprint.

    The neighbour has the next smaller id, wrapping around to the largest. Ids are range-partitioned
    using a bounded sample as boundaries. Each boundary document is replicated to the following
    range, so a window partitioned by range finds every neighbour.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last, and
    duplicate ids are ordered by text. A single row is its own neighbour. Other columns are ignored,
    and empty input produces empty output.
    """
    docs = fingerprint_texts(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )
    keyed = docs.withColumn("key", F.coalesce("doc_id", F.lit(MAX_DOC_ID)))
    n_docs, max_key = keyed.agg(F.count("*"), F.max("key")).first()
    n_ranges = min(n_docs // DOCUMENTS_PER_RANGE, MAX_RANGES)
    sample = (
        keyed.select("key").orderBy(F.xxhash64("key")).limit(n_ranges).toArrow()["key"]
    )
    boundaries = np.union1d(sample.to_numpy(), np.array([max_key or 0], np.int64))

    @F.arrow_udf("range long, is_cut boolean")
    def assign_range(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(boundaries, keys.to_numpy())
        columns = {
            "range": range_ids,
            "is_cut": boundaries[range_ids] == keys.to_numpy(),
        }
        return pa.record_batch(columns).to_struct_array()

    range_window = Window.partitionBy("range").orderBy(F.desc("lent"), "key", "text")
    return (
        keyed.withColumn("place", assign_range("key"))
        .withColumn(
            "lent", F.explode(F.sequence(F.lit(0), F.col("place.is_cut").cast("int")))
        )
        .withColumn("range", (F.col("place.range") + F.col("lent")) % len(boundaries))
        .withColumn("next_text", F.lag("text").over(range_window))
        .withColumn("next_fingerprint", F.lag("fingerprint").over(range_window))
        .filter(F.col("lent") == 0)
        .select("doc_id", "text", "fingerprint", "next_text", "next_fingerprint")
    )


def compare_edits(neighbours: DataFrame) -> DataFrame:
    """Score each document's similarity to its ``edited`` text and to the next document.

    Expects the output of ``with_next_document`` plus an ``edited`` column. Adds
    ``edited_fingerprint`` and the scores ``near_edited`` and ``near_next``, both in [0, 1].
    A null edit is treated as empty. All other columns are preserved.
    """
    fingerprint = F.col("fingerprint")
    return fingerprint_texts(neighbours, "edited", "edited_fingerprint").withColumns(
        {
            "near_edited": fingerprint_similarity(
                fingerprint, F.col("edited_fingerprint")
            ),
            "near_next": fingerprint_similarity(fingerprint, F.col("next_fingerprint")),
        }
    )
