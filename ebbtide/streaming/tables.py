"""Merge-on-read upserts from ``foreachBatch`` into plain Parquet.

Each batch writes its changed rows to a ``batch_id=<n>`` directory, and the latest row per key is
the current one. Upsert cost is therefore proportional to the change, and a replayed batch just
overwrites its own directory. Periodically a batch compacts the table by writing a full copy of the
current rows, after which earlier directories are no longer read.

Tables that grow with history are also partitioned by month. A batch then reads only the months it
requests, and each month is compacted independently once it has changed often enough. An index of
live directories is written at the same interval, so no batch has to list all earlier ones.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.sources.storage import find_paths, find_latest_version, write_version

BATCHES_PER_FULL_COPY = 50
# The directories that were live before a given batch, relative to the table root.
LIVE_INDEX_SCHEMA = "before_batch bigint, folders array<string>"


def _find_committed_batches(
    spark: SparkSession, table_dir: str, batch_ids: Iterable
) -> dict[int, str]:
    """Map each committed batch in ``batch_ids`` to its directory. The id ``*`` matches all."""
    patterns = [f"{table_dir}/batch_id={batch_id}/_SUCCESS" for batch_id in batch_ids]
    batch_dirs = [
        path.rpartition("/")[0]
        for pattern in patterns
        for path in find_paths(spark, pattern)
    ]
    return {int(batch_dir.rpartition("=")[2]): batch_dir for batch_dir in batch_dirs}


def read_row_versions(
    spark: SparkSession, table_dir: str, schema: str, before_batch: int | None = None
) -> DataFrame:
    """Read the rows of all committed batches from the last compaction on, with their ``batch_id``.

    ``before_batch`` reads the table as of the start of that batch. A missing table is empty.
    """
    if before_batch is None:
        before_batch = (
            max(_find_committed_batches(spark, table_dir, ["*"]), default=-1) + 1
        )
    base_batch_id = (
        max(before_batch - 1, 0) // BATCHES_PER_FULL_COPY * BATCHES_PER_FULL_COPY
    )
    batch_dirs = list(
        _find_committed_batches(
            spark, table_dir, range(base_batch_id, before_batch)
        ).values()
    )

    reader = spark.read.schema(f"{schema}, batch_id bigint")
    return (
        reader.option("basePath", table_dir).parquet(*batch_dirs)
        if batch_dirs
        else reader.parquet()
    )


def get_latest_rows(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row for each key from the output of ``read_row_versions``."""
    value_columns = [
        name for name in versions.columns if name not in (*keys, "batch_id")
    ]
    return versions.groupBy(*keys).agg(
        *[F.max_by(name, "batch_id").alias(name) for name in value_columns]
    )


def upsert_batch(
    changed: DataFrame, batch_id: int, table_dir: str, keys: list[str]
) -> None:
    """Upsert a batch's changed rows, one per key. Every batch must call this, even with no rows."""
    if batch_id > 0 and batch_id % BATCHES_PER_FULL_COPY == 0:
        schema = changed.schema.toNullable().toDDL()
        existing = read_row_versions(changed.sparkSession, table_dir, schema, batch_id)
        versions = existing.unionByName(changed.withColumn("batch_id", F.lit(batch_id)))
        changed = get_latest_rows(versions, keys)
    changed.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def _list_folders_by_month(
    spark: SparkSession, table_dir: str, before_batch: int | None
) -> tuple[dict[date, list[str]], int]:
    """List each month's committed directories, starting from its last compaction.

    Also returns the number of batches that had to be listed because the index did not cover them.
    """
    if before_batch is None:
        before_batch = (
            max(_find_committed_batches(spark, table_dir, ["*"]), default=-1) + 1
        )
    first_unindexed_batch, rel_paths = 0, []
    if index_paths := find_latest_version(spark, f"{table_dir}/_live"):
        index = spark.read.schema(LIVE_INDEX_SCHEMA).parquet(*index_paths).first()
        first_unindexed_batch, rel_paths = (
            index if index.before_batch <= before_batch else (0, [])
        )
    for batch_dir in _find_committed_batches(
        spark, table_dir, range(first_unindexed_batch, before_batch)
    ).values():
        partition_dirs = find_paths(spark, f"{batch_dir}/month=*/holds=*")
        rel_paths += ["/".join(path.split("/")[-3:]) for path in partition_dirs]

    dirs_by_month = defaultdict(list)
    for rel_path in rel_paths:
        _, month, write_type = (part.partition("=")[2] for part in rel_path.split("/"))
        month = date.fromisoformat(month)
        dirs_by_month[month] = (
            [rel_path] if write_type == "all" else [*dirs_by_month[month], rel_path]
        )
    return dirs_by_month, before_batch - first_unindexed_batch


def read_monthly_versions(
    spark: SparkSession,
    table_dir: str,
    schema: str,
    months: Collection[date] | None = None,
    before_batch: int | None = None,
) -> DataFrame:
    """Like ``read_row_versions``, but read only the given ``months`` of a month-partitioned table."""
    dirs_by_month, _ = _list_folders_by_month(spark, table_dir, before_batch)
    months = dirs_by_month if months is None else months
    paths = [
        f"{table_dir}/{rel_path}"
        for month in months
        for rel_path in dirs_by_month[month]
    ]
    reader = spark.read.schema(f"{schema}, batch_id bigint, month date")
    versions = (
        reader.option("basePath", table_dir).parquet(*paths)
        if paths
        else reader.parquet()
    )
    return versions.drop("holds")


def upsert_monthly(
    changed: DataFrame, batch_id: int, table_dir: str, keys: list[str]
) -> None:
    """Upsert changed rows, one per key and ``month``. Only compaction rewrites other months."""
    spark = changed.sparkSession
    dirs_by_month, n_unindexed = _list_folders_by_month(spark, table_dir, batch_id)
    if n_unindexed >= BATCHES_PER_FULL_COPY:
        live_dirs = [path for paths in dirs_by_month.values() for path in paths]
        index = spark.createDataFrame([(batch_id, live_dirs)], LIVE_INDEX_SCHEMA)
        write_version(index.coalesce(1), f"{table_dir}/_live")
    months_to_compact = [
        month
        for month, paths in dirs_by_month.items()
        if len(paths) >= BATCHES_PER_FULL_COPY
    ]
    if months_to_compact:
        schema = changed.drop("month").schema.toNullable().toDDL()
        existing = read_monthly_versions(
            spark, table_dir, schema, months_to_compact, batch_id
        )
        versions = existing.unionByName(changed.withColumn("batch_id", F.lit(batch_id)))
        changed = get_latest_rows(versions, [*keys, "month"])
    (
        changed.withColumn(
            "holds",
            F.when(F.col("month").isin(months_to_compact), "all").otherwise("changes"),
        )
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month", "holds")
        .parquet(f"{table_dir}/batch_id={batch_id}")
    )
