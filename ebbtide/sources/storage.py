"""Shared directory helpers and file writes that can be interrupted at any point and safely rerun.

Every stored table is expected to have one writer at a time.
"""

import secrets
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's default JSON format would truncate timestamps to milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure the session for ``DataFrame.checkpoint`` and return the checkpoint directory.

    On a cluster, set ``spark.checkpoint.dir`` to shared storage. A temporary directory is used as
    a fallback only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="ebbtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no output path set."""
    return f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob on any Hadoop file system.

    Spark reads an empty path list as an empty DataFrame, which suits tables that may not exist yet.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(match.getPath().toString() for match in matches or [])


def append_once(df: DataFrame, log_dir: str, date_column: str, keys: list[str]) -> None:
    """Idempotently append rows to a date-partitioned JSON log, deduplicating on date and ``keys``.

    Existing data is never rewritten, and only partitions for the incoming dates are read. Each file
    is committed atomically, so rerunning an interrupted append adds exactly the missing rows.
    """
    spark = df.sparkSession
    keys = [date_column, *keys]
    new_rows = df.dropDuplicates(keys)

    partition_dirs = {
        path.rpartition("=")[2]: path for path in find_paths(spark, f"{log_dir}/*=*")
    }
    if partition_dirs:
        incoming_dates = [
            str(row[0]) for row in df.select(date_column).distinct().collect()
        ]
        matching_dirs = [
            partition_dirs[day] for day in incoming_dates if day in partition_dirs
        ]
        if matching_dirs:
            existing = (
                spark.read.schema(df.schema)
                .option("basePath", log_dir)
                .json(matching_dirs)
            )
            join_condition = [
                new_rows[name].eqNullSafe(existing[name]) for name in keys
            ]
            new_rows = new_rows.join(existing, join_condition, "left_anti")

    (
        new_rows.hint("rebalance", date_column)
        .write.mode("append")
        # With the default attempt id, this job would also commit task files left in the directory
        # by a killed job, duplicating their rows.
        .option("mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30))
        .partitionBy(date_column)
        .json(log_dir, timestampFormat=JSON_TIMESTAMP_FORMAT)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path)
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)


def find_latest_version(spark: SparkSession, folder: str) -> list[str]:
    """Return the latest path committed by ``write_version``, as a list of at most one element."""
    success_markers = find_paths(spark, f"{folder}/version-*/_SUCCESS")
    return [path.removesuffix("/_SUCCESS") for path in success_markers[-1:]]


def write_version(df: DataFrame, folder: str) -> None:
    """Atomically replace a small table by writing a new version alongside the previous ones."""
    version_dirs = find_paths(df.sparkSession, f"{folder}/version-*")
    next_version = int(version_dirs[-1].rpartition("-")[2]) + 1 if version_dirs else 1
    df.write.parquet(f"{folder}/version-{next_version:08d}")


def write_partitions(
    df: DataFrame, table_dir: str, partitions: list[str], sort_by: list[str]
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    (
        df.sortWithinPartitions(*partitions, *sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(table_dir)
    )


def replace_partitions(
    df: DataFrame,
    table_dir: str,
    partitions: list[str],
    sort_by: list[str],
    partition_dirs: Iterable[str] = (),
) -> None:
    """Replace the partitions present in ``df``, which may be derived from the table itself.

    Those in ``partition_dirs``, such as ``month=2026-03-01``, are emptied if absent from ``df``.

    Spark's dynamic overwrite drops a partition before it moves the new files in, so a crash in
    between would lose data. The rows are therefore staged in full first, and the staged
    copy is kept until it has been published. See ``publish_staged_partitions``.
    """
    spark = df.sparkSession
    staging_dir = f"{table_dir}/_staged/{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(staging_dir).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    for partition_dir in partition_dirs:
        file_system.mkdirs(hadoop_path(f"{staging_dir}/{partition_dir}"))
    writer = (
        df.hint("rebalance", *partitions).write.mode("append").partitionBy(*partitions)
    )
    writer.parquet(staging_dir)
    publish_staged_partitions(spark, table_dir, partitions, sort_by)

    # Delete the success marker first so a partially deleted copy is never treated as complete.
    file_system.delete(hadoop_path(f"{staging_dir}/_SUCCESS"), False)
    file_system.delete(hadoop_path(staging_dir), True)


def publish_staged_partitions(
    spark: SparkSession, table_dir: str, partitions: list[str], sort_by: list[str]
) -> None:
    """Publish rows that were fully staged but not yet written to the table.

    A merge calls this before reading the table, to recover from any interrupted merge.
    """
    for staging_dir in _find_unpublished_dirs(spark, table_dir):
        staged = spark.read.parquet(staging_dir)
        write_partitions(staged, table_dir, partitions, sort_by)
        for partition_dir in find_paths(spark, staging_dir + "/*=*" * len(partitions)):
            if not find_paths(spark, f"{partition_dir}/*.parquet"):
                empty_df = staged.drop(*partitions).limit(0)
                empty_df.write.mode("overwrite").parquet(
                    table_dir + partition_dir.removeprefix(staging_dir)
                )
        create_marker(spark, f"{staging_dir}/_PUBLISHED")


def read_table(
    spark: SparkSession, table_dir: str, schema: str, partitions: list[str]
) -> DataFrame:
    """Read a partitioned table with unpublished staged changes applied; a missing table is empty.

    Partitions that an interrupted merge may have dropped or partly written are read from staging.
    """
    table = spark.read.schema(schema).parquet(*find_paths(spark, table_dir))
    for staging_dir in _find_unpublished_dirs(spark, table_dir):
        partition_dirs = find_paths(spark, staging_dir + "/*=*" * len(partitions))
        path_segments = [
            F.concat(F.lit(f"/{name}="), F.col(name).cast("string"))
            for name in partitions
        ]
        is_staged = F.concat(*path_segments).isin(
            [path.removeprefix(staging_dir) for path in partition_dirs]
        )
        table = table.filter(~is_staged).unionByName(
            spark.read.schema(schema).parquet(staging_dir)
        )
    return table


def _find_unpublished_dirs(spark: SparkSession, table_dir: str) -> list[str]:
    success_markers = find_paths(spark, f"{table_dir}/_staged/*/_SUCCESS")
    staging_dirs = [path.removesuffix("/_SUCCESS") for path in success_markers]
    return [
        path for path in staging_dirs if not find_paths(spark, f"{path}/_PUBLISHED")
    ]
