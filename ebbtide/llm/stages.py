"""Run a resumable pipeline of stages that each write their output to storage.

A completed stage writes a marker file to its directory. The marker name contains a fingerprint of
the input files and the names of all stages up to that point, so output is reused only if the same
stages produced it from the same input. Any other output in a stage directory is incomplete or
stale and is overwritten. Code changes are not detected: rename the stage or use a new directory.
"""

from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.sources.storage import create_marker, find_paths

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def hash_file_metadata(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and mtime of all files at or under ``paths`` without opening them."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    n_files, combined_hash = files.agg(F.count("*"), F.bit_xor(file_hash)).first()
    return f"{n_files}:{combined_hash}"


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    docs: DataFrame,
    data_dir: str,
    output_dir: str,
    fingerprint: str,
) -> DataFrame:
    """Run the stages in order, each on the previous stage's saved output, and return the result.

    Each stage writes to ``<output_dir>/<name>``. ``fingerprint`` identifies all pipeline inputs;
    completed stages are skipped as long as it is unchanged. Once a stage runs, all downstream
    stages run too. Directories that the pipeline did not create are never overwritten.
    """
    is_resuming = True
    for name, stage in stages:
        fingerprint = sha256(f"{fingerprint}/{name}".encode()).hexdigest()
        stage_dir = f"{output_dir}/{name}"
        marker = f"{stage_dir}/_FINISHED_{fingerprint[:32]}"
        is_resuming = is_resuming and bool(find_paths(spark, marker))
        if not is_resuming:
            _claim_stage_dir(spark, output_dir, name)
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(stage_dir)
            create_marker(spark, marker)
        docs = spark.read.parquet(stage_dir)
    return docs


def _claim_stage_dir(spark: SparkSession, output_dir: str, name: str) -> None:
    """Mark a stage directory as safe to overwrite, or raise if it already exists unmarked."""
    ownership_marker = f"{output_dir}/_begun/{name}"
    if not find_paths(spark, ownership_marker):
        if find_paths(spark, f"{output_dir}/{name}"):
            raise FileExistsError(
                f"{output_dir}/{name} exists, and is not the output of a stage"
            )
        create_marker(spark, ownership_marker)
